"""Corpus-wide removal of duplicate and near-duplicate lines.

This is an exact set-similarity self-join of the distinct lines. Each line's tokens are sorted rarest first, and two
lines are a candidate pair only if their prefixes in that order share a token. Length, position and bitmap filters
prune most candidates inside the join, and the Jaccard similarity of the rest is verified on the unhashed tokens.
Only built-in Spark functions are used.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linkpace.llm.arrays import temp_column_name
from linkpace.llm.scratch import (
    Materializer,
    broadcast_if_small,
    join_materialized,
    keep,
    scratch_tables,
)
from linkpace.llm.similarity import JaccardThreshold
from linkpace.session import get_core_count, overridden

_DOC_KEYS = ("doc_id", "version")
_PAIR_COLUMNS = ("a", "a_size", "b", "b_size", "gap")

# A token's rank is its frequency class followed by this many bits of its hash.
_HASH_BITS = 32
_CLASSES_PER_DOUBLING = 2

# A hot group (`crowd`) is at least this many similar-sized lines that share a prefix token. Hot groups only affect
# how work is ordered and distributed, so their sizes are estimated from a sample of the lines.
_HOT_TOKEN_THRESHOLD = 64
_SUBGROUP_SIZE = 8
_MAX_INITIAL_CANDIDATES = 4

# A token that appears in more prefixes than this is salted to reduce join skew.
_LINES_PER_PIECE = 20_000

# A line's prefix length and required prefix overlap both grow by one per this many tokens.
_WORDS_PER_EXTRA_PREFIX_TOKEN = 48

_TOKEN_COUNT_CONF = {
    # Every token in the corpus updates a counter, so all counters should fit in the aggregation's fast hash map.
    "spark.sql.codegen.aggregate.map.vectorized.enable": "true",
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    # Rows of token hashes are wide, so the default batch size would cause GC pressure.
    "spark.sql.inMemoryColumnarStorage.batchSize": "500",
}


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, rarity_slots: int = 2**20
) -> DataFrame:
    """Remove lines that match an earlier line from each `text`, and add `n_lines` and `n_lines_removed`.

    Lines are split on line feeds and ordered by `doc_id`, then by line number. A line's tokens are its distinct
    lower-cased words, split on spaces, tabs and carriage returns. Two lines match if the Jaccard similarity of their
    tokens is at least `similarity`, even if the earlier one is itself removed. Token frequencies are counted over
    all distinct lines in `rarity_slots` hash slots, which must be a power of two and affects only performance.

    Blank lines are always kept. A null text stays null and has no lines. A null `doc_id` sorts first, different
    texts with the same id are ordered by hash, and rows with the same id and text get the same result. Existing
    output columns are overwritten, and all other columns pass through.
    """
    threshold = JaccardThreshold(similarity)
    join_key = temp_column_name()
    retained_col = temp_column_name()
    doc_key = struct(col("doc_id"), F.hash("text").alias("version"))
    with scratch_tables(docs.sparkSession) as store:
        lines = store(
            _distinct_lines(docs.select(doc_key.alias("doc"), "text")),
            compression="snappy",
        )
        prefixes = _materialize_prefixes(lines, threshold, rarity_slots, store)
        duplicate_ids = _lines_with_earlier_match(lines, prefixes, threshold, store)
        retained_lines = prefixes.join(
            broadcast_if_small(duplicate_ids), "id", "left_anti"
        ).select("place.doc.*", "place.number")
        grouped_df = (
            retained_lines.repartition(*_DOC_KEYS)
            .groupBy(*_DOC_KEYS)
            .agg(collect_list("number").alias(retained_col))
        )
        retained_by_doc = keep(
            grouped_df.select(struct(*_DOC_KEYS).alias(join_key), retained_col)
        )
    joined_df = docs.withColumn(join_key, doc_key).join(
        retained_by_doc.hint("shuffle_hash"), join_key, "left"
    )
    return _rebuild_texts(joined_df, retained_col).drop(join_key)


def _materialize_prefixes(
    lines: DataFrame, threshold: JaccardThreshold, num_slots: int, store: Materializer
) -> DataFrame:
    """Tokenize the lines once, count token frequencies, and materialize the output of `_build_prefixes`."""
    with overridden(lines.sparkSession, _TOKEN_COUNT_CONF):
        hashed_df = _hash_tokens(lines).persist(StorageLevel.DISK_ONLY)
        try:
            # Each task builds, and later loads, a full table of counters, so fewer, larger tasks are faster.
            tokens = hashed_df.coalesce(2 * get_core_count(lines.sparkSession))
            return store(
                _build_prefixes(
                    tokens, _frequency_classes(tokens, num_slots), num_slots, threshold
                )
            )
        finally:
            hashed_df.unpersist(blocking=True)


def _lines_with_earlier_match(
    lines: DataFrame,
    prefixes: DataFrame,
    threshold: JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Return the ids of lines that match an earlier line.

    One match is enough, so the likeliest pairs are verified first and the rest only for lines still unmatched.
    """
    sample_df = _explode_hot_tokens(
        prefixes.filter(pmod(F.hash("id"), lit(_SUBGROUP_SIZE)) == 0)
    )
    hot_groups = sample_df.groupBy("crowd", F.hash("rank").alias("word")).agg(
        count("*").alias("circles")
    )
    hot_groups = store(
        hot_groups.filter(col("circles") >= _HOT_TOKEN_THRESHOLD // _SUBGROUP_SIZE)
    )
    pairs = store(
        _generate_hot_token_pairs(
            join_materialized(_explode_hot_tokens(prefixes), hot_groups, ["crowd"]),
            threshold,
        )
    )
    hot_duplicates = store(
        _find_verified_duplicates(
            pairs, store(_get_lines_for_pairs(pairs, lines, store)), threshold
        )
    )
    flagged_df = prefixes.join(
        broadcast_if_small(hot_duplicates.withColumn("removed", lit(True))),
        "id",
        "left",
    )
    num_salts = (
        ceil(F.sum("circles") * _SUBGROUP_SIZE / _LINES_PER_PIECE)
        .cast("int")
        .alias("pieces")
    )
    skewed_tokens = store(
        hot_groups.groupBy("word").agg(num_salts).filter("pieces > 1")
    )
    pairs = store(
        _generate_candidate_pairs(
            flagged_df.fillna(False, ["removed"]), threshold, skewed_tokens
        )
    )
    candidate_lines = store(_get_lines_for_pairs(pairs, lines, store))
    initial_pairs = pairs.filter("NOT b_removed").unionByName(
        _select_top_candidates(pairs.filter("b_removed"))
    )
    initial_duplicates = store(
        _find_verified_duplicates(initial_pairs, candidate_lines, threshold)
    )
    remaining_pairs = pairs.filter("b_removed").join(
        broadcast_if_small(initial_duplicates.toDF("a")), "a", "left_anti"
    )
    return store(
        hot_duplicates.union(initial_duplicates).union(
            _find_verified_duplicates(remaining_pairs, candidate_lines, threshold)
        )
    )


def _hash_tokens(lines: DataFrame) -> DataFrame:
    """Convert each line's tokens to 64-bit hashes, which are all that the filters need."""
    hashes = transform(split("line", " "), lambda word: xxhash64(word))
    return lines.select(
        "id", "place", array_except(hashes, array(xxhash64(lit("")))).alias("hashes")
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with an `id` and its first occurrence (`place`).

    Case and whitespace characters are normalized after deduplication.
    """
    lines = docs.select("doc", posexplode(split("text", "\n")).alias("number", "line"))
    first_occurrences = (
        lines.filter(~_is_blank(col("line")))
        .groupBy("line")
        .agg(F.min(struct("doc", "number")).alias("place"))
    )
    normalized_line = F.expr(
        r"lower(if(contains(line, '\t') OR contains(line, '\r'), translate(line, '\t\r', '  '), line))"
    )
    return first_occurrences.select(
        normalized_line.alias("line"),
        "place",
        monotonically_increasing_id().alias("id"),
    )


def _is_blank(line: Column) -> Column:
    return (F.ascii(line) <= ord(" ")) & line.rlike(r"^[ \t\r]*+\z")


def _frequency_classes(tokens: DataFrame, num_slots: int) -> Column:
    """Return a binary literal with one byte per hash slot, holding the slot's log-scaled token count."""
    hashes = tokens.select(explode("hashes").alias("hash"))
    counts = hashes.groupBy(col("hash").bitwiseAND(num_slots - 1).alias("slot")).count()
    encoded_df = counts.selectExpr(
        "slot", f"slot * 100L + int({_CLASSES_PER_DOUBLING} * log2(count)) AS code"
    )
    chunks = encoded_df.groupBy(F.expr("slot % 64")).agg(
        array_join(collect_list("code").cast("array<string>"), " ")
    )
    # An array literal would create one object per slot in the query plan and in every task.
    frequency_classes = bytearray(num_slots)
    for _, chunk in chunks.collect():
        for code in map(int, chunk.split()):
            frequency_classes[code // 100] = code % 100
    return lit(bytes(frequency_classes))


def _extra_prefix_length(size: Column) -> Column:
    return floor(size / _WORDS_PER_EXTRA_PREFIX_TOKEN).cast("int")


def _build_prefixes(
    tokens: DataFrame,
    frequency_classes: Column,
    num_slots: int,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Compute each line's token count, the ranks of its rarest tokens, and a bitmap where each token flips one bit."""

    def rank_token(token: Column) -> Column:
        # The token's slot, as a negative index from the end.
        slot_index = token.bitwiseOR(-num_slots).cast("int")
        frequency_class = F.ascii(substring(frequency_classes, slot_index, 1)).cast(
            "long"
        )
        return shiftleft(frequency_class, _HASH_BITS).bitwiseOR(
            shiftrightunsigned(token, 64 - _HASH_BITS)
        )

    size = F.size("hashes")
    ranks = sort_array(transform("hashes", rank_token))
    return tokens.select(
        "id",
        "place",
        size.cast("long").alias("size"),
        F.slice(
            ranks, 1, threshold.prefix_length(size) + _extra_prefix_length(size)
        ).alias("prefix"),
        F.expr(
            "aggregate(hashes, 0L, (bits, token) -> bits ^ shiftleft(1L, int(token & 63))) AS bitmap"
        ),
    )


def _explode_hot_tokens(prefixes: DataFrame) -> DataFrame:
    """Return one row per line and prefix token frequent enough to form a hot group, keyed by `crowd`."""
    min_hot_rank = (
        _CLASSES_PER_DOUBLING * (_HOT_TOKEN_THRESHOLD.bit_length() - 1)
    ) << _HASH_BITS
    scaled_df = prefixes.selectExpr(
        "id",
        "place",
        "size",
        "bitmap",
        "prefix",
        "explode(array(4 * ln(size))) AS scale",
    )
    prefix_tokens = scaled_df.withColumn("rank", explode("prefix")).filter(
        col("rank") >= min_hot_rank
    )
    # Offset the size buckets per token so that similar sizes are not always split by the same boundary.
    return prefix_tokens.withColumn(
        "crowd", F.expr("xxhash64(rank, floor(scale + (rank & 63) / 64))")
    )


def _generate_hot_token_pairs(
    group_members: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Pair each line in a hot group with a few likely earlier matches.

    Each group is hashed into small subgroups, differently for each token, and a line's candidates are the earliest
    lines of its subgroups. This resolves a cluster of near-duplicates in linear time.
    """
    size = col("size")
    subgroup_window = Window.partitionBy(
        F.expr("crowd ^ pmod(xxhash64(id, crowd), circles)")
    )
    earliest_line = F.min(struct("place", "id", "size", "bitmap")).over(subgroup_window)
    pairs = group_members.withColumn("first", earliest_line)
    max_overlap = _overlap_upper_bound(
        col("bitmap"), col("first.bitmap"), size, col("first.size")
    )
    candidates = pairs.filter(
        threshold.reached(max_overlap, size, col("first.size"))
        & (col("id") != col("first.id"))
    )
    scored_pairs = candidates.selectExpr(
        "id", "size", "first.id", "first.size", "bit_count(bitmap ^ first.bitmap)"
    )
    return _select_top_candidates(scored_pairs.toDF(*_PAIR_COLUMNS).distinct())


def _select_top_candidates(pairs: DataFrame) -> DataFrame:
    """For each `a`, keep the few pairs with the smallest Hamming distance between bitmaps."""
    rank = row_number().over(Window.partitionBy("a").orderBy("gap", "b"))
    return (
        pairs.withColumn("place", rank)
        .filter(col("place") <= _MAX_INITIAL_CANDIDATES)
        .drop("place")
    )


def _overlap_upper_bound(
    bitmap: Column, other_bitmap: Column, size: Column, other_size: Column
) -> Column:
    """Return an upper bound on two lines' token overlap. Each differing bit implies at least one unshared token."""
    return shiftright(size + other_size - bit_count(bitmap.bitwiseXOR(other_bitmap)), 1)


def _explode_prefixes(prefixes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per line and prefix token (`word`), with the maximum size of a match on that token (`limit`)."""
    size = col("size")
    exploded_df = prefixes.select(
        "*",
        _extra_prefix_length(size).alias("extra"),
        posexplode("prefix").alias("position", "rank"),
    )
    # Position filter: if this is one of the first few shared tokens, its position bounds the total overlap.
    max_match_size = threshold.largest_partner(
        F.expr("least(size, size - position + extra)"), size
    ).alias("limit")
    return exploded_df.select(
        F.hash("rank").alias("word"), "id", "size", max_match_size, "removed", "bitmap"
    ).fillna(0)


def _generate_candidate_pairs(
    prefixes: DataFrame, threshold: JaccardThreshold, skewed_tokens: DataFrame
) -> DataFrame:
    """Return the id pairs that pass every filter. Lines already `removed` are indexed but not used as probes."""
    prefix_tokens = _explode_prefixes(prefixes, threshold)
    # When both lines are probes, the smaller one is matched on the index side, where a shorter prefix is enough.
    is_probe = ~col("removed")
    is_indexed = F.expr("removed OR limit >= size")
    has_skew = not skewed_tokens.isEmpty()
    unskewed_df = (
        join_materialized(prefix_tokens, skewed_tokens, ["word"], "left_anti")
        if has_skew
        else prefix_tokens
    ).repartition("word")
    token_matches = _join_on_prefix_tokens(
        _filter_without_pushdown(unskewed_df, is_probe),
        _filter_without_pushdown(unskewed_df, is_indexed),
        ["word"],
        threshold,
    )
    if has_skew:
        skewed_df = join_materialized(prefix_tokens, skewed_tokens, ["word"])
        probe_df = skewed_df.filter(is_probe).withColumn(
            "salt", F.expr("explode(sequence(0, pieces - 1))")
        )
        index_df = skewed_df.filter(is_indexed).withColumn(
            "salt", F.expr("int(pmod(xxhash64(id), pieces))")
        )
        token_matches = token_matches.unionByName(
            _join_on_prefix_tokens(probe_df, index_df, ["word", "salt"], threshold)
        )
    return (
        token_matches.groupBy(token_matches.columns)
        .count()
        .filter(col("count") > _extra_prefix_length(least("a_size", "b_size")))
        .drop("count")
    )


def _join_on_prefix_tokens(
    probe_df: DataFrame,
    index_df: DataFrame,
    join_keys: list[str],
    threshold: JaccardThreshold,
) -> DataFrame:
    """Return one row per line pair and shared prefix token that passes the length, position and bitmap filters."""
    sizes = col("a.size"), col("b.size")
    return (
        probe_df.alias("a")
        .join(index_df.alias("b"), join_keys)
        .filter("b.size <= a.limit AND a.size <= b.limit")
        .filter(
            threshold.reached(
                _overlap_upper_bound(col("a.bitmap"), col("b.bitmap"), *sizes), *sizes
            )
        )
        .filter("b.removed OR b.size < a.size OR (b.size = a.size AND b.id < a.id)")
        .selectExpr(
            "a.id",
            "a.size",
            "b.id",
            "b.size",
            "bit_count(a.bitmap ^ b.bitmap)",
            "b.removed",
        )
        .toDF(*_PAIR_COLUMNS, "b_removed")
    )


def _filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, so that both sides of a join can reuse the same shuffle."""
    return df.withColumn("wanted", explode(when(condition, array(lit(True))))).drop(
        "wanted"
    )


def _get_lines_for_pairs(
    pairs: DataFrame, lines: DataFrame, store: Materializer
) -> DataFrame:
    line_ids = store(pairs.selectExpr("explode(array(a, b)) AS id").distinct())
    return lines.join(broadcast_if_small(line_ids), "id", "left_semi")


def _find_verified_duplicates(
    pairs: DataFrame, lines: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the `id` of the later line in each pair whose exact Jaccard similarity meets the threshold."""
    for side in ("a", "b"):
        pairs = pairs.join(
            lines.selectExpr(
                f"id AS {side}", f"line AS {side}_line", f"place AS {side}_place"
            ),
            side,
        )
    overlap = F.expr(
        "bigint(size(array_remove(array_intersect(split(a_line, ' '), split(b_line, ' ')), '')))"
    )
    matches = pairs.filter(threshold.reached(overlap, col("a_size"), col("b_size")))
    return matches.selectExpr("if(a_place > b_place, a, b) AS id").distinct()


def _rebuild_texts(docs: DataFrame, retained_col: str) -> DataFrame:
    """Rebuild each text from its blank lines and the lines whose numbers are listed in `retained_col`."""
    lines_col = temp_column_name()
    result_col = temp_column_name()
    blank_line_numbers = transform(
        lines_col, lambda line, line_number: when(_is_blank(line), line_number)
    )
    line_numbers = sort_array(
        concat(
            coalesce(retained_col, array().cast("array<int>")),
            array_compact(blank_line_numbers),
        )
    )
    output_exprs = {
        "text": array_join(
            transform(retained_col, lambda line_number: get(lines_col, line_number)),
            "\n",
        ),
        "n_lines": coalesce(array_size(lines_col), lit(0)).cast("long"),
        "n_lines_removed": coalesce(
            array_size(lines_col) - array_size(retained_col), lit(0)
        ).cast("long"),
    }
    # Without `explode`, Spark would inline these expressions into later filters and re-split the text for every line.
    result_struct = explode(
        array(struct(*[expr.alias(name) for name, expr in output_exprs.items()]))
    )
    rebuilt_df = (
        docs.withColumn(lines_col, split("text", "\n"))
        .withColumn(retained_col, line_numbers)
        .withColumn(result_col, result_struct)
    )
    return rebuilt_df.withColumns(
        {name: col(result_col)[name] for name in output_exprs}
    ).drop(lines_col, retained_col, result_col)

"""Exact Jaccard similarity join on word n-grams (shingles), implemented as a blocked sparse matrix product.

With documents as rows and shingles as columns, the pairwise overlaps are the product of the incidence matrix and its
transpose. The product is computed in three stages, each of which prunes candidates using set size bounds:

1. Compute document frequencies by shuffling counts between row blocks and column blocks. Drop shingles that occur in
   only one document, since they add no overlap, and rows with too few shingles left. Deduplicate identical rows.
2. Generate candidates by prefix filtering, accumulating partial overlaps over each row's rarest shingles. Keep a pair
   only if its remaining shingles could bring it up to the threshold.
3. Verify the candidates by computing their exact overlaps in tiles of bounded size.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    size,
    xxhash64,
)

from linkpace.llm.arrays import (
    BLOCK_BYTES,
    lengths_to_offsets,
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from linkpace.llm.components import find_local_roots, find_component_roots
from linkpace.llm.scratch import (
    Materializer,
    broadcast_if_small,
    join_materialized,
    keep,
    scratch_tables,
)
from linkpace.llm.similarity import JaccardThreshold

# Shingles in up to this many documents are self-joined. Rows sharing a more frequent one go straight to verification.
_RARE_SHINGLE_THRESHOLD = 16
_CLASSES_PER_DOUBLING = 2

_ENTRIES_PER_TILE_ROW = 1024
_PANEL_CELLS = 2**22
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SPARSE_ROW_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared array<long>, n_light long"
)


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    similarity: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (the smallest id in its connected component).

    Each document is represented by its set of `words`-word shingles; a shorter text forms a single shingle.
    Text is split on ASCII whitespace, only A to Z are lowercased, and shingles are compared by their 64-bit hashes.
    Two documents are linked if their Jaccard similarity is at least `similarity`. `block_bytes` sets the amount of
    text per row block and `tile_rows` limits the rows per tile side; neither affects the result.

    Null or blank texts have an empty shingle set and are never linked. Rows with a null `doc_id` are never linked
    and get a null component. Rows with duplicate ids are all returned and belong to the same component. Other
    columns are ignored.
    """
    threshold = JaccardThreshold(similarity)
    with scratch_tables(docs.sparkSession) as materialize:
        texts = docs.select(col("doc_id").cast("long"), "text")
        sparse_rows = materialize(
            _build_sparse_rows(texts, words, threshold, block_bytes)
        )
        agg_exprs = [
            any_value(name).alias(name) for name in ("n_shingles", "shared", "n_light")
        ]
        shingle_sets = materialize(
            sparse_rows.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("id"), *agg_exprs)
        )
        candidates = _find_rare_shingle_candidates(shingle_sets, threshold).unionByName(
            _find_frequent_shingle_candidates(shingle_sets, threshold, materialize)
        )
        duplicate_edges = join_materialized(
            sparse_rows.select("doc_id", "digest"),
            shingle_sets.select("digest", "id"),
            ["digest"],
        )
        duplicate_edges = duplicate_edges.selectExpr("doc_id AS a", "id AS b")
        roots = _cluster_candidates(
            materialize(candidates.distinct()),
            shingle_sets,
            duplicate_edges,
            threshold,
            tile_rows,
            materialize,
        )
        labelled = sparse_rows.join(
            broadcast_if_small(roots.withColumnRenamed("node", "doc_id")),
            "doc_id",
            "left",
        )
        return keep(
            labelled.selectExpr(
                "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, with all its columns, and drop duplicate rows."""
    duplicate_ids = (
        jaccard_components(docs, words, similarity)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    ).dropDuplicates(["doc_id", "text"])


def _hash_shingles(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row block's distinct (row index, shingle hash) pairs as two arrays, in ascending hash order."""
    tokens = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.combine_chunks().fill_null(""))
    )
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    is_word = pc.binary_length(encoded.dictionary).to_numpy()[encoded.indices] > 0
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices
    ][is_word]
    lengths = np.bincount(
        pc.list_parent_indices(tokens).to_numpy()[is_word], minlength=len(texts)
    )
    offsets = lengths_to_offsets(lengths)
    shingle_counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    rows = np.repeat(np.arange(len(texts)), shingle_counts)
    ends = offsets[1:][rows]
    hashes = np.zeros(len(rows), np.uint64)
    for position in range(shingle_size):
        hashes = (
            hashes
            + word_hashes.take(starts + position, mode="clip")
            * (starts + position < ends)
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    unique_hashes, columns = np.unique(hashes, return_inverse=True)
    cells = np.sort(columns << 32 | rows)
    cells = cells[run_start_mask(cells)]
    return cells & 0xFFFFFFFF, unique_hashes[cells >> 32]


def _frequency_class(doc_frequency: np.ndarray | int) -> np.ndarray:
    return np.ceil(_CLASSES_PER_DOUBLING * np.log2(doc_frequency)).astype(np.int8)


def _build_sparse_rows(
    texts: DataFrame, shingle_size: int, threshold: JaccardThreshold, block_bytes: int
) -> DataFrame:
    """Return each document's shingle count and, if it could match another, its `shared` shingles, rarest first."""
    n_rows, total_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_row_blocks = max(1, math.ceil((total_bytes + 16 * n_rows) / block_bytes))
    n_column_blocks = math.ceil(n_row_blocks / 2)

    def count_shingles(block: pa.Table) -> pa.Table:
        _, hashes = _hash_shingles(block["text"], shingle_size)
        run_starts = np.flatnonzero(run_start_mask(hashes))
        columns = hashes[run_starts]
        counts = np.diff(run_starts, append=len(hashes))
        column_block_ids = ((columns >> 32) * n_column_blocks >> 32).astype(np.int64)
        offsets = np.append(
            np.flatnonzero(run_start_mask(column_block_ids)), len(column_block_ids)
        )
        # Hashes are truncated to 32 bits within a column block. Collisions only overestimate document frequency.
        return pa.table(
            {
                "row_block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                "column_block": column_block_ids[offsets[:-1]],
                "columns": to_list_array(columns.astype(np.int32), offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )

    def aggregate_frequencies(block: pa.Table) -> pa.Table:
        columns, offsets = flatten_lists(block["columns"])
        _, inverse = np.unique(columns, return_inverse=True)
        classes = _frequency_class(
            np.bincount(inverse, flatten_lists(block["counts"])[0])
        )
        return block.select(["row_block", "column_block"]).append_column(
            "classes", to_list_array(classes[inverse], offsets)
        )

    def build_row_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        rows, hashes = _hash_shingles(block["text"], shingle_size)
        classes = flatten_lists(frequencies.sort_by("column_block")["classes"])[0][
            np.cumsum(run_start_mask(hashes)) - 1
        ]
        sizes = np.bincount(rows, minlength=len(block))
        shared_counts = np.bincount(rows[classes > 0], minlength=len(block))
        can_match = (
            (shared_counts > 0)
            & threshold.within_reach(shared_counts, sizes)
            & block["doc_id"].is_valid().to_numpy()
        )
        shared_idx = np.flatnonzero(can_match[rows] & (classes > 0))
        columns = hashes[
            shared_idx[np.lexsort((classes[shared_idx], rows[shared_idx]))]
        ].view(np.int64)
        rare_counts = np.bincount(
            rows[
                (classes > 0) & (classes <= _frequency_class(_RARE_SHINGLE_THRESHOLD))
            ],
            minlength=len(block),
        )
        hash_sums = np.zeros(len(block), np.uint64)
        np.add.at(hash_sums, rows, hashes)
        offsets = lengths_to_offsets(shared_counts * can_match)
        digests = [
            xxhash.xxh3_128_digest(columns[start:end], seed) if end > start else None
            for start, end, seed in zip(offsets, offsets[1:], hash_sums.tolist())
        ]
        arrays = [
            block["doc_id"],
            sizes,
            pa.array(digests, pa.binary()),
            to_list_array(columns, offsets),
            rare_counts,
        ]
        return pa.table(arrays, ["doc_id", "n_shingles", "digest", "shared", "n_light"])

    def group_by_row_block():
        return texts.withColumn(
            "block", pmod(xxhash64("doc_id", "text"), lit(n_row_blocks))
        ).groupBy("block")

    key_schema = "row_block long, column_block long"
    counts = group_by_row_block().applyInArrow(
        count_shingles, f"{key_schema}, columns array<int>, counts array<int>"
    )
    frequencies = counts.groupBy("column_block").applyInArrow(
        aggregate_frequencies, f"{key_schema}, classes array<tinyint>"
    )
    return (
        group_by_row_block()
        .cogroup(frequencies.groupBy("row_block"))
        .applyInArrow(build_row_block, _SPARSE_ROW_SCHEMA)
    )


def _shared_prefix_length(threshold: JaccardThreshold) -> Column:
    """Return a row's prefix length, excluding the shingles that are unique to it."""
    return threshold.prefix_length(col("n_shingles")) - (
        col("n_shingles") - size("shared")
    )


def _find_rare_shingle_candidates(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Self-join on rare prefix shingles and emit both ids of each candidate pair, with the smaller as `leader`."""
    # Extend the prefix slightly to prune pairs that only share a few shingles by chance.
    prefix_length = least(
        "n_light", _shared_prefix_length(threshold) + 2 + floor(col("n_shingles") / 64)
    ).cast("int")
    suffix_length = (size("shared") - prefix_length).alias("rest")
    postings = shingle_sets.select(
        "id",
        "n_shingles",
        suffix_length,
        explode(F.slice("shared", 1, prefix_length)).alias("gram"),
    )
    sizes = col("a.n_shingles"), col("b.n_shingles")
    join_condition = expr("a.gram = b.gram AND a.id < b.id") & threshold.within_reach(
        least(*sizes), greatest(*sizes)
    )
    pairs = (
        postings.alias("a")
        .join(postings.alias("b"), join_condition)
        .selectExpr(
            "a.id AS leader",
            "b.id AS other",
            "a.n_shingles AS size",
            "b.n_shingles AS other_size",
            "greatest(a.rest, b.rest) AS rest",
        )
    )
    overlaps = pairs.groupBy(pairs.columns).count()
    candidates = overlaps.filter(
        threshold.reached(expr("count + rest"), col("size"), col("other_size"))
    )
    return candidates.selectExpr("leader", "explode(array(leader, other)) AS id")


def _find_frequent_shingle_candidates(
    shingle_sets: DataFrame, threshold: JaccardThreshold, materialize: Materializer
) -> DataFrame:
    """Group rows that share a frequent prefix shingle, using each group's smallest id as its `leader`."""
    n_frequent = greatest(
        _shared_prefix_length(threshold) - col("n_light"), lit(0)
    ).cast("int")
    postings = shingle_sets.select(
        "id",
        explode(F.slice("shared", expr("int(n_light + 1)"), n_frequent)).alias("gram"),
    )
    leaders = (
        postings.groupBy("gram")
        .agg(F.min("id").alias("leader"), count("*").alias("count"))
        .filter("count > 1")
    )
    return join_materialized(postings, materialize(leaders), ["gram"]).select(
        "leader", "id"
    )


def _cluster_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    duplicate_edges: DataFrame,
    threshold: JaccardThreshold,
    tile_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Compute connected components from `duplicate_edges` and the verified links within each candidate group.

    Large groups are split into blocks, and each block is first verified together with only the leader. Rows connected
    to the leader need no further comparison with each other, so a group of near-duplicates takes linear time.
    """
    row_cost = greatest(size("shared"), lit(_ENTRIES_PER_TILE_ROW)).alias("load")
    candidates = materialize(candidates.join(shingle_sets.select("id", row_cost), "id"))

    def count_blocks(predicate: str = "true") -> Column:
        return expr(
            f"int(ceil(sum(if({predicate}, load, 0)) / {tile_rows * _ENTRIES_PER_TILE_ROW}))"
        )

    def verify_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.select("leader", "i", "j", "id").join(
            shingle_sets.select("id", "n_shingles", "shared"), "id"
        )
        return tiles.groupBy("leader", "i", "j").applyInArrow(
            _make_tile_verifier(threshold), "a long, b long"
        )

    candidates = join_materialized(
        candidates,
        materialize(candidates.groupBy("leader").agg(count_blocks().alias("blocks"))),
        ["leader"],
    )
    block_id = expr(
        "explode(if(id = leader, sequence(0, blocks - 1), array(pmod(hash(id), blocks))))"
    )
    first_pass_edges = verify_tiles(
        candidates.withColumn("i", block_id).withColumn("j", col("i"))
    )
    roots = find_component_roots(
        duplicate_edges.unionByName(first_pass_edges), materialize
    )

    split_groups = candidates.filter("blocks > 1")
    for column in ("id", "leader"):
        split_groups = join_materialized(
            split_groups, roots.toDF(column, f"{column}_root"), [column], "left"
        )
    split_groups = materialize(
        split_groups.selectExpr(
            "leader",
            "id",
            "load",
            "nvl(id_root, id) != nvl(leader_root, leader) AS apart",
        )
    )
    if split_groups.filter("apart").isEmpty():
        return roots
    layout = split_groups.groupBy("leader").agg(
        count_blocks("apart").alias("outer"), count_blocks("NOT apart").alias("inner")
    )
    assignments = (
        join_materialized(
            split_groups, materialize(layout.filter("outer > 0")), ["leader"]
        )
        .withColumn(
            "own",
            expr("if(apart, pmod(hash(id), outer), outer + pmod(hash(id), inner))"),
        )
        .withColumn(
            "other", expr("explode(sequence(0, if(apart, outer + inner, outer) - 1))")
        )
        .withColumns({"i": least("own", "other"), "j": greatest("own", "other")})
    )
    return find_component_roots(
        roots.toDF("a", "b").unionByName(verify_tiles(assignments)), materialize
    )


def _make_tile_verifier(threshold: JaccardThreshold) -> Callable[[pa.Table], pa.Table]:
    def verify_tile(tile: pa.Table) -> pa.Table:
        """Compute a tile's pairwise overlaps, one column panel at a time, and link each row to its component root."""
        shingles, offsets = flatten_lists(tile["shared"])
        order = np.argsort(shingles)
        is_run_start = run_start_mask(shingles[order])
        is_shared = ~(is_run_start & np.roll(is_run_start, -1))
        rows = offsets_to_segment_ids(offsets)[order][is_shared]
        columns = np.cumsum(is_run_start[is_shared]) - 1
        overlaps = np.zeros((len(tile), len(tile)), np.int32)
        panel_width = max(1, _PANEL_CELLS // len(tile))
        for first_column in range(0, columns.max(initial=-1) + 1, panel_width):
            start, end = np.searchsorted(
                columns, [first_column, first_column + panel_width]
            )
            panel = np.zeros(
                (len(tile), columns[end - 1] - first_column + 1), np.float32
            )
            panel[rows[start:end], columns[start:end] - first_column] = 1
            overlaps += (panel @ panel.T).astype(np.int32)
        sizes = tile["n_shingles"].to_numpy()
        ids = tile["id"].to_numpy()
        is_match = threshold.reached(overlaps.astype(np.int64), sizes[:, None], sizes)
        return pa.table(
            {
                "a": ids,
                "b": ids[
                    find_local_roots(len(tile), *np.nonzero(np.triu(is_match, 1)))
                ],
            }
        )

    return verify_tile

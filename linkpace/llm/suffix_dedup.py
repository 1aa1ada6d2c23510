"""Exact substring deduplication using suffix arrays over a partitioned corpus.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its minimizer, so identical
windows have anchors at the same offset and consecutive windows usually share one. The bytes starting at an anchor
form its key. Only text around anchors with duplicate keys is shuffled. For each key, the forward and backward
suffixes at its anchors are sorted. A window is a duplicate if and only if another anchor shares a long enough
prefix with its anchor in both directions.

Hot keys that are too frequent for one task are reprocessed with longer keys after deduplicating identical fragments.
The final pass uses the whole window as the key, so every window is eventually resolved.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from linkpace.llm.arrays import (
    to_binary_array,
    iter_blocks,
    lengths_to_offsets,
    flatten_bytes,
    to_list_array,
    run_start_mask,
    temp_column_name,
    with_arrow_columns,
)
from linkpace.llm.scratch import Materializer, join_materialized, keep, scratch_tables
from linkpace.llm.suffix_sort import sort_suffixes
from linkpace.operators.skew import lookup_join

_SCAN_BYTES = 2**18
_SORT_BYTES = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_DOC_KEYS = ("id", "version")
_ANCHOR_RUN_SCHEMA = "id long, piece long, key long, first int, windows int, anchor int"
_RANGE_SCHEMA = "id long, version long, start long, end long, data binary"
_RESULT_SCHEMA = "kept binary, removed array<struct<start: long, end: long>>"


def dedup_substrings(
    docs: DataFrame,
    min_length: int = 400,
    hot_key_threshold: int = 2048,
    piece_bytes: int = 2**18,
) -> DataFrame:
    """Remove duplicate substrings from each full `text`, adding the `kept` UTF-8 bytes and `removed` byte ranges.

    A byte is removed if it lies in a `min_length`-byte substring that also occurs elsewhere in the same or another
    document, including overlapping occurrences. All copies are removed, including the first. `removed` lists the
    maximal ranges in order (zero-based, end-exclusive); they may split a multi-byte character. Keys with more than
    `hot_key_threshold` anchors are split, and texts are scanned in chunks of `piece_bytes`; neither affects the result.

    Null text is treated as empty. Each row is a separate document regardless of `doc_id`, so duplicate rows match
    each other. Other columns are preserved, but existing `kept` and `removed` columns are overwritten.
    """
    if min_length < 1:
        raise ValueError("a repeat has at least one byte")
    key_col = temp_column_name()
    spans_col = temp_column_name()
    data = col("text").cast("binary")
    doc_keys = [
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text").alias("version"),
    ]
    with scratch_tables(docs.sparkSession) as materialize:
        chunks = _split_into_chunks(
            docs.select(*doc_keys, data.alias("data")), min_length, piece_bytes
        )
        duplicates = reduce(
            DataFrame.unionByName,
            _find_duplicate_ranges(chunks, min_length, hot_key_threshold, materialize),
        )
        sorted_spans = sort_array(collect_set(struct("start", "end"))).alias(spans_col)
        spans_by_doc = keep(
            duplicates.groupBy(struct(*_DOC_KEYS).alias(key_col)).agg(sorted_spans)
        )
    docs_with_spans = docs.withColumn(key_col, struct(*doc_keys)).join(
        spans_by_doc.hint("merge"), key_col, "left"
    )
    input_col = struct(data.alias("data"), col(spans_col).alias("spans"))
    return with_arrow_columns(
        docs_with_spans, input_col, _RESULT_SCHEMA, _remove_spans
    ).drop(key_col, spans_col)


def _split_into_chunks(docs: DataFrame, length: int, piece_bytes: int) -> DataFrame:
    """Split documents into overlapping chunks so that each window is fully contained in exactly one chunk."""
    starts = expr(
        f"explode(sequence(0L, octet_length(data) - {length}L, {piece_bytes}L))"
    )
    exploded = docs.filter(octet_length("data") >= length).withColumn("start", starts)
    return exploded.withColumn(
        "data", expr(f"substring(data, start + 1, {piece_bytes + length - 1})")
    )


def _find_duplicate_ranges(
    chunks: DataFrame, length: int, hot_key_threshold: int, materialize: Materializer
) -> Iterator[DataFrame]:
    """Yield DataFrames of byte ranges whose union covers exactly the duplicate windows."""
    for key_length in sorted({max(1, length * 3 // 8), length - length // 25, length}):
        ranges = materialize(
            _sort_by_key(chunks, length, key_length, hot_key_threshold, materialize)
        )
        yield ranges.filter("data IS NULL").drop("data")
        hot_fragments = ranges.filter("data IS NOT NULL")
        if hot_fragments.isEmpty():
            return
        deduped = hot_fragments.groupBy("data").agg(
            F.min(struct(*_DOC_KEYS, "start")).alias("one"), count("*").alias("count")
        )
        deduped = materialize(deduped)
        yield lookup_join(
            hot_fragments,
            deduped.filter("count > 1").select("data"),
            ["data"],
            "left_semi",
        ).drop("data")
        chunks = deduped.select("one.*", "data")


def _sort_by_key(
    chunks: DataFrame,
    length: int,
    key_length: int,
    hot_key_threshold: int,
    materialize: Materializer,
) -> DataFrame:
    """Return confirmed duplicate ranges (null `data`) and unresolved hot-key ranges (with their `data`)."""
    # Only this column distinguishes documents with a shared or missing id, so it needs all 64 bits of the text hash.
    chunks = chunks.withColumn("piece", col("version").bitwiseXOR(col("start")))
    scan_anchors = partial(_iter_anchor_runs, length=length, key_length=key_length)
    runs = materialize(
        chunks.select("id", "piece", "data").mapInArrow(
            scan_anchors, _ANCHOR_RUN_SCHEMA
        )
    )
    keyed_runs = runs.filter("key IS NOT NULL")
    duplicate_keys = (
        keyed_runs.groupBy("key")
        .count()
        .filter("count > 1")
        .select("key", (col("count") > hot_key_threshold).alias("crowded"))
    )
    candidate_runs = join_materialized(
        keyed_runs, materialize(duplicate_keys), ["key"]
    ).unionByName(runs.filter("key IS NULL").withColumn("crowded", lit(False)))
    run_struct = struct("key", "crowded", "first", "windows", "anchor")
    runs_by_chunk = materialize(
        candidate_runs.groupBy("id", "piece").agg(collect_set(run_struct).alias("runs"))
    )
    chunks_with_runs = chunks.join(runs_by_chunk.hint("merge"), ["id", "piece"])
    fragments = chunks_with_runs.select(
        *_DOC_KEYS, "start", "data", inline("runs")
    ).selectExpr(
        *_DOC_KEYS,
        "start + first AS start",
        f"start + first + windows + {length - 1} AS end",
        f"if(key IS NULL, NULL, substring(data, first + 1, windows + {length - 1})) AS data",
        "if(crowded, NULL, key) AS key",
        "anchor",
    )
    sorted_fragments = fragments.repartition(_shuffle_key()).sortWithinPartitions("key")
    return sorted_fragments.mapInArrow(
        partial(_find_duplicates_in_partition, length=length), _RANGE_SCHEMA
    )


def _shuffle_key() -> Column:
    """Return a partition key that co-locates equal keys and evenly spreads null keys, which need no sorting."""
    return coalesce("key", xxhash64(*_DOC_KEYS, "start"))


def _find_minimizers(data: np.ndarray, length: int, key_length: int) -> np.ndarray:
    """Return the minimum-hash position in each window of `data`, among positions where a full key fits."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    ngrams = np.ndarray(len(data), "<u8", padded, strides=(1,)) << (
        8 * max(0, 8 - key_length)
    )
    minima = (ngrams ^ _HASH_MULTIPLIER) * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(data), dtype=np.uint64
    )
    width, num_candidates = 1, length - key_length + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima[: len(data) - length + 1].astype(np.int32)


def _iter_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, key_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that share an anchor, with the anchor's key. A null key marks a known duplicate."""
    for block in (
        block for batch in batches for block in iter_blocks(batch, _SCAN_BYTES)
    ):
        data, offsets = flatten_bytes(block["data"])
        anchors = _find_minimizers(data, length, key_length)
        start_limits = offsets[1:] - length + 1
        boundaries = np.union1d(
            np.flatnonzero(run_start_mask(anchors)),
            np.concatenate((offsets[:-1], start_limits)),
        )
        chunk_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        in_chunk = boundaries[:-1] < start_limits[chunk_idx]
        starts = boundaries[:-1][in_chunk]
        ends = boundaries[1:][in_chunk]
        chunk_idx = chunk_idx[in_chunk]
        text, run_anchors = data.tobytes(), anchors[starts]
        keys = np.array(
            [
                xxhash.xxh3_64_intdigest(text[i : i + key_length])
                for i in run_anchors.tolist()
            ],
            np.uint64,
        )

        # Periodic text produces one run per period. Merge identical consecutive runs and mark them as duplicates.
        equals_prev = np.zeros(len(keys) + 1, bool)
        for i in np.flatnonzero(
            (keys[1:] == keys[:-1]) & (chunk_idx[1:] == chunk_idx[:-1])
        ).tolist():
            equals_prev[i + 1] = (
                text[starts[i] : ends[i] + length - 1]
                == text[ends[i] : ends[i + 1] + length - 1]
            )
        periodic_first, periodic_last = (
            np.flatnonzero(np.diff(equals_prev)).reshape(-1, 2).T
        )
        keyed_runs = np.flatnonzero(~equals_prev[:-1])
        first_run = np.concatenate((keyed_runs, periodic_first))
        last_run = np.concatenate((keyed_runs, periodic_last))
        yield pa.record_batch(
            {
                "id": block["id"].take(chunk_idx[first_run]),
                "piece": block["piece"].take(chunk_idx[first_run]),
                "key": pa.array(
                    keys[first_run].view(np.int64), mask=first_run != last_run
                ),
                "first": (starts[first_run] - offsets[chunk_idx[first_run]]).astype(
                    np.int32
                ),
                "windows": (ends[last_run] - starts[first_run]).astype(np.int32),
                "anchor": (run_anchors[first_run] - starts[first_run]).astype(np.int32),
            }
        )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Pass through null-key fragments and find duplicates among the rest in batches of complete key groups."""
    pending = None
    for batch in batches:
        yield _to_range_batch(batch.filter(batch["key"].is_null()))
        for block in iter_blocks(batch.filter(batch["key"].is_valid()), _SORT_BYTES):
            block = block if pending is None else pa.concat_batches([pending, block])
            last_group_start = np.flatnonzero(run_start_mask(block["key"].to_numpy()))[
                -1
            ]
            if last_group_start:
                yield _find_duplicates_in_batch(
                    block.slice(0, last_group_start), length
                )
            pending = block.slice(last_group_start)
    if pending is not None:
        yield _find_duplicates_in_batch(pending, length)


def _find_duplicates_in_batch(fragments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return the range covered by each fragment's duplicate windows (at most one, as they all contain its anchor)."""
    encoded = fragments["data"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    data, data_offsets = flatten_bytes(encoded.dictionary)
    bytes_before = fragments["anchor"].to_numpy()[first_rows].astype(np.int64)
    anchors = data_offsets[:-1] + bytes_before
    bytes_after = np.diff(data_offsets) - bytes_before
    group_offsets = np.append(
        np.flatnonzero(run_start_mask(fragments["key"].to_numpy()[first_rows])),
        len(first_rows),
    )

    # Row n represents the windows starting n bytes before their anchors. Identical windows get the same label.
    offsets = np.arange(bytes_before.max() + 1)[:, None]
    labels = np.zeros((len(offsets), len(first_rows)), np.int64)
    forward = (data, anchors, bytes_after)
    backward = (data[::-1], len(data) - anchors, bytes_before)
    for suffixes, min_lcp in ((forward, length - offsets), (backward, offsets)):
        order, lcp = sort_suffixes(*suffixes, group_offsets)
        labels = labels << 21 | np.cumsum(lcp < min_lcp, axis=1).take(
            np.argsort(order), axis=1
        )
    labels = np.sort(labels << 21 | np.arange(len(first_rows)), axis=1)
    match_rows, match_cols = np.nonzero((labels[:, 1:] ^ labels[:, :-1]) < 2**21)
    is_duplicate = (
        (counts > 1) & (offsets <= bytes_before) & (length - offsets <= bytes_after)
    )
    for cols in (match_cols, match_cols + 1):
        is_duplicate[match_rows, labels[match_rows, cols] & (2**21 - 1)] = True

    min_offsets = is_duplicate.argmax(axis=0)
    max_offsets = len(offsets) - 1 - is_duplicate[::-1].argmax(axis=0)
    anchor_positions = fragments["start"].to_numpy() + bytes_before[codes]
    starts = anchor_positions - max_offsets[codes]
    ends = anchor_positions - min_offsets[codes] + length
    columns = [
        fragments["id"],
        fragments["version"],
        starts,
        ends,
        pa.nulls(len(codes), fragments["data"].type),
    ]
    return pa.record_batch(columns, schema=_to_range_batch(fragments).schema).filter(
        is_duplicate.any(axis=0)[codes]
    )


def _to_range_batch(fragments: pa.RecordBatch) -> pa.RecordBatch:
    return fragments.drop_columns(["key", "anchor"])


def _remove_spans(docs: pa.StructArray) -> list[pa.Array]:
    """Merge each document's sorted `spans` that overlap or touch, and return the remaining bytes and merged spans."""
    data, offsets = flatten_bytes(docs.field("data"))
    spans = pc.list_flatten(docs.field("spans"))
    doc_idx = np.repeat(
        np.arange(len(docs)), pc.list_value_length(docs.field("spans")).fill_null(0)
    )
    starts = spans.field("start").to_numpy() + offsets[doc_idx]
    running_max_end = np.maximum.accumulate(
        spans.field("end").to_numpy() + offsets[doc_idx]
    )
    is_new_span = run_start_mask(doc_idx) | (starts > np.roll(running_max_end, 1))
    doc_idx = doc_idx[is_new_span]
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)]
    segment_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(data)
    )
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    span_offsets = np.searchsorted(doc_idx, np.arange(len(docs) + 1))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
    )
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    return [
        to_binary_array(kept_bytes, kept_offsets).cast(pa.binary()),
        to_list_array(removed_spans, span_offsets),
    ]

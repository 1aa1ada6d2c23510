"""Approximate nearest neighbour search by inner product, using an LSH forest.

Each tree hashes vectors to random-hyperplane bit signatures and stores them in a sorted array. A query descends
each tree to its longest matching prefix, and then all trees ascend together, one bit at a time, until enough
candidates have been collected. The candidates are scored exactly.

Rows are hash-partitioned into shards of bounded size, each with its own forest, and every block of queries searches
every shard. The number of candidates is tuned on the data itself by measuring recall against brute force.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    row_number,
)

from linkpace.llm.arrays import concat_ranges
from linkpace.llm.scratch import keep, scratch_tables
from linkpace.llm.vectors import sample_vectors, to_matrix, select_valid_vectors
from linkpace.session import get_core_count

# The fractions of a shard's rows to try as candidate set sizes. The last is brute force.
_CANDIDATE_FRACTIONS = (1 / 256, 1 / 64, 1 / 16, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 1.0)

_HASH_BITS = 48
_QUERY_BATCH_SIZE = 64

# Rebuilding a shard's forest is not worthwhile for fewer queries than this, even if cores are idle.
_MIN_BLOCK_SIZE = 2_048


@dataclass(frozen=True)
class LSHForestConfig:
    """Index layout and recall tuning parameters.

    The search uses the smallest candidate fraction that reaches `min_recall` on a sample of `audit_queries` queries.
    Each task holds about `shard_rows` rows and up to about `block_queries` queries. Block size does not affect the
    result.
    """

    trees: int = 128
    shard_rows: int = 16_384
    block_queries: int = 16_384
    audit_queries: int = 200
    min_recall: float = 0.95
    seed: int = 0


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return the approximate top `k` rows of `embeddings` by inner product for each query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The result has `query_id`, one-based `rank`,
    `vec_id`, the exact `score` in double precision, and the `audited_recall` of the whole search. Ties go to the
    smaller id. A query never matches its own id, and gets all candidates if there are fewer than `k`. Rows with a
    null id or a null, zero or non-finite vector are dropped, rows are deduplicated by id, and vectors of different
    dimensions are not compared.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with scratch_tables(embeddings.sparkSession) as store:
        vectors, queries = store(select_valid_vectors(embeddings)), store(
            select_valid_vectors(queries)
        )
        audit_results = _search(
            vectors,
            store(sample_vectors(queries, forest.audit_queries, forest.seed)),
            k,
            _CANDIDATE_FRACTIONS,
            forest,
        )
        fraction, recall = _choose_candidate_fraction(audit_results, forest.min_recall)
        neighbours = _search(vectors, queries, k, [fraction], forest)
        return keep(neighbours.drop("share").withColumn("audited_recall", lit(recall)))


def _choose_candidate_fraction(
    audit_results: DataFrame, min_recall: float
) -> tuple[float, float]:
    """Return the smallest candidate fraction that reaches `min_recall` against brute force, and its recall."""
    fractions_by_pair = audit_results.groupBy("query_id", "vec_id").agg(
        collect_list("share").alias("shares")
    )
    true_positives = fractions_by_pair.filter(array_contains("shares", 1.0)).select(
        explode("shares").alias("share")
    )
    hit_counts = dict(true_positives.groupBy("share").count().collect())
    recalls = [
        (fraction, count / hit_counts[1.0])
        for fraction, count in sorted(hit_counts.items())
    ]
    return next(
        ((fraction, recall) for fraction, recall in recalls if recall >= min_recall),
        (1.0, 1.0),
    )


def _choose_block_count(
    queries: int, shards: int, cores: int, forest: LSHForestConfig
) -> int:
    """Return the fewest query blocks needed to fit in memory and keep the cores busy.

    Each additional block shuffles and indexes every shard again.
    """
    blocks_for_parallelism = min(
        math.ceil(2 * cores / shards), math.ceil(queries / _MIN_BLOCK_SIZE)
    )
    return max(1, blocks_for_parallelism, math.ceil(queries / forest.block_queries))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    fractions: Sequence[float],
    forest: LSHForestConfig,
) -> DataFrame:
    """Return each query's ranked neighbours for each candidate fraction."""
    num_shards = max(1, math.ceil(vectors.count() / forest.shard_rows))
    num_blocks = _choose_block_count(
        queries.count(), num_shards, get_core_count(vectors.sparkSession), forest
    )

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partitioned_df = df.withColumn(
            partition_col, expr(f"int(pmod(xxhash64(vec_id), {num_partitions}))")
        )
        replicated_df = partitioned_df.withColumn(
            replica_col, expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        return replicated_df.groupBy("dimensions", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [
            (np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        ]
        if len(shard) and len(block):
            index = _ShardIndex(shard.sort_by("vec_id"), forest)
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                results += index.search(
                    block.slice(start, _QUERY_BATCH_SIZE), k, fractions
                )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["share", "query_id", "vec_id", "score"],
        )

    tiles = group_by_tile(vectors, "shard", num_shards, "block", num_blocks).cogroup(
        group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    )
    neighbours = tiles.applyInArrow(
        search_tile, "share double, query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("share", "query_id").orderBy(desc("score"), "vec_id")
    )
    return neighbours.select(
        "share", "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class _ShardIndex:
    """LSH forest over one shard. All trees share one sorted array, with each signature prefixed by its tree id."""

    def __init__(self, shard: pa.Table, forest: LSHForestConfig):
        self.ids = shard["vec_id"].to_numpy()
        self.vectors = to_matrix(shard["embedding"])
        shape = (forest.trees, self.vectors.shape[1] + 1, _HASH_BITS)
        self.planes = np.random.default_rng(forest.seed).standard_normal(
            shape, np.float32
        )
        # Add a coordinate that gives all vectors the same norm, so a larger inner product means a smaller angle.
        scaled = self.vectors / np.abs(self.vectors).max()
        squared_norms = np.square(scaled).sum(axis=1)
        signatures = self._strings(
            np.column_stack((scaled, np.sqrt(squared_norms.max() - squared_norms)))
        )
        order = np.argsort(signatures, axis=1)
        self.strings = np.take_along_axis(signatures, order, axis=1).ravel()
        self.rows = order.astype(np.int32).ravel()

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        packed = np.zeros((len(self.planes), len(vectors), 8), np.uint8)
        for tree, planes in enumerate(self.planes):
            packed[tree, :, : _HASH_BITS // 8] = np.packbits(
                vectors @ planes > 0
            ).reshape(len(vectors), -1)
        return (
            packed.view("<i8")[..., 0]
            | np.arange(len(self.planes))[:, None] << _HASH_BITS
        )

    def search(
        self, queries: pa.Table, k: int, fractions: Sequence[float]
    ) -> list[tuple[np.ndarray, ...]]:
        """Return the top `k` per candidate fraction and query, as (fraction, query id, vector id, score) columns."""
        vectors = to_matrix(queries["embedding"])
        results = []
        signatures = self._strings(
            np.pad(
                vectors / np.abs(vectors).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )
        for fraction in fractions:
            candidate_masks = self._candidates(
                signatures, max(k + 1, math.ceil(fraction * len(self.ids)))
            )
            for query_id, vector, mask in zip(
                queries["vec_id"].to_numpy(), vectors, candidate_masks
            ):
                row_indices, scores = self._best(
                    vector, np.flatnonzero(mask & (self.ids != query_id)), k
                )
                results.append(
                    (
                        np.full(len(row_indices), fraction),
                        np.full(len(row_indices), query_id),
                        self.ids[row_indices],
                        scores,
                    )
                )
        return results

    def _candidates(self, signatures: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a mask per query selecting at least `min_candidates` rows with the longest matching prefixes."""
        candidate_masks = np.full(
            (signatures.shape[1], len(self.ids)), min_candidates >= len(self.ids)
        )
        low = np.searchsorted(self.strings, signatures)
        high = low.copy()
        min_xor = np.minimum(
            *(
                self.strings.take(low + offset, mode="clip") ^ signatures
                for offset in (-1, 0)
            )
        )
        needs_candidates = ~candidate_masks[:, 0]
        for dropped_bits in range(
            min(int(min_xor.min()).bit_length(), _HASH_BITS), _HASH_BITS + 1
        ):
            if not needs_candidates.any():
                break
            tree_indices, query_indices = active = np.nonzero(
                (min_xor >> dropped_bits == 0) & needs_candidates
            )
            prefixes = signatures[tree_indices, query_indices] >> dropped_bits
            new_low, new_high = (
                np.searchsorted(self.strings, prefixes + offset << dropped_bits)
                for offset in (0, 1)
            )
            for starts, ends in ((new_low, low[active]), (high[active], new_high)):
                candidate_masks[
                    np.repeat(query_indices, ends - starts),
                    self.rows[concat_ranges(starts, ends - starts)],
                ] = True
            low[active], high[active] = new_low, new_high
            for query_index in np.flatnonzero(
                needs_candidates & ((high - low).sum(axis=0) >= min_candidates)
            ):
                needs_candidates[query_index] = (
                    np.count_nonzero(candidate_masks[query_index]) < min_candidates
                )
        return candidate_masks

    def _best(
        self, query: np.ndarray, row_indices: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(row_indices) > k:
            approx_scores = self.vectors.take(row_indices, axis=0) @ query
            row_indices = row_indices[
                ~(
                    approx_scores
                    < np.partition(approx_scores, -k)[-k]
                    - 1e-9 * np.abs(approx_scores).max()
                )
            ]
        # Sum left to right so that identical vectors tie exactly, regardless of their position in the matrix.
        scores = np.cumsum(self.vectors[row_indices] * query, axis=1)[:, -1]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return row_indices[top_k], scores[top_k]

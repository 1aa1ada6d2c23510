"""Tests for approximate nearest neighbour search against brute-force scoring."""

from collections import Counter

import numpy as np
import pyarrow as pa

from linkpace.llm.jobs import embedding_neighbours, read_table
from linkpace.llm.neighbours import (
    LSHForestConfig,
    _choose_block_count,
    _ShardIndex,
    nearest_neighbours,
)
from tests.llm.samples import (
    INVALID_VECTORS,
    make_embeddings_df,
    generate_nearby_vector,
    with_extra_columns,
)
from tests.support import assert_rows


def check_against_brute_force(result_df, rows, k=20):
    vectors = {row[0]: np.array(row[1], float) for row in rows}
    result_rows = result_df.orderBy("query_id", "rank").collect()
    hits = 0
    query_ids = [n for n in vectors if n % 20 == 0]
    assert Counter(row.query_id for row in result_rows) == dict.fromkeys(query_ids, k)
    for query_id in query_ids:
        scores = {
            n: vector @ vectors[query_id]
            for n, vector in vectors.items()
            if n != query_id
        }
        neighbours = [row for row in result_rows if row.query_id == query_id]
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert np.allclose(
            [row.score for row in neighbours],
            [scores[row.vec_id] for row in neighbours],
            rtol=1e-12,
        )
        hits += len(
            {row.vec_id for row in neighbours}
            & set(sorted(scores, key=lambda n: (-scores[n], n))[:k])
        )
    assert hits / len(result_rows) >= 0.9


def test_job_meets_recall_target(spark, small_dir):
    rows = read_table(spark, small_dir, "embeddings").collect()
    check_against_brute_force(embedding_neighbours(spark, small_dir), rows)


def test_sharded_search_handles_varying_norms_and_heavily_duplicated_vector(spark):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    rows = [(n - 100, vector, 0) for n, vector in enumerate(vectors)]
    df = make_embeddings_df(spark, rows)
    config = LSHForestConfig(
        trees=32, shard_rows=1000, block_queries=70, audit_queries=60
    )
    check_against_brute_force(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), forest=config), rows
    )


def test_uses_smaller_blocks_only_when_cores_would_be_idle():
    assert (
        _choose_block_count(queries=0, shards=1, cores=8, forest=LSHForestConfig()) == 1
    )
    assert (
        _choose_block_count(
            queries=8_192, shards=10, cores=4_000, forest=LSHForestConfig()
        )
        == 4
    )
    assert (
        _choose_block_count(
            queries=1_638_400, shards=2_000, cores=4_000, forest=LSHForestConfig()
        )
        == 100
    )


def test_block_size_does_not_affect_result(spark):
    vectors = np.random.default_rng(2).normal(size=(600, 8)).astype(np.float32)
    df = make_embeddings_df(spark, enumerate(vectors))
    single_block_df, multi_block_df = (
        nearest_neighbours(
            df,
            df.filter("vec_id % 20 = 0"),
            forest=LSHForestConfig(trees=16, block_queries=block_size),
        )
        for block_size in (100, 7)
    )
    assert sorted(single_block_df.collect()) == sorted(multi_block_df.collect())


def test_small_candidate_fraction_finds_neighbours_in_clustered_data():
    rng = np.random.default_rng(1)
    vectors = [
        generate_nearby_vector(rng, centre, 0.5)
        for centre in rng.normal(size=(200, 32))
        for _ in range(10)
    ]
    shard = pa.table(
        {
            "vec_id": np.arange(2000),
            "embedding": [vector / np.linalg.norm(vector) for vector in vectors],
        }
    )
    results = _ShardIndex(shard, LSHForestConfig()).search(
        shard.take(np.arange(0, 2000, 40)), 9, [1 / 64]
    )
    assert (
        np.mean(
            [
                neighbour_ids // 10 == query_ids // 10
                for _, query_ids, neighbour_ids, _ in results
            ]
        )
        >= 0.95
    )


def test_handles_ties_edge_case_rows_and_column_name_collisions(spark):
    ones = [1.0] * 16
    rows = [
        (0, ones),
        (3, ones),
        (3, ones),
        (2, ones),
        (1, [-2.0] * 16),
        (None, ones),
        (40, [1.0]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(INVALID_VECTORS, 5)]
    df = with_extra_columns(
        make_embeddings_df(spark, rows), "score", "rank", "shard", "row", "dimensions"
    )
    result_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"))
    assert_rows(
        result_df, [(0, 1, 2, 16.0, 1.0), (0, 2, 3, 16.0, 1.0), (0, 3, 1, -32.0, 1.0)]
    )
    assert (
        nearest_neighbours(df, df.limit(0)).isEmpty()
        and nearest_neighbours(df.limit(0), df).isEmpty()
    )

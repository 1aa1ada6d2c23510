"""Test embedding deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from linkpace.llm.embedding_dedup import GraphIndexConfig, dedup_embeddings
from linkpace.llm.jobs import embedding_duplicates, read_table
from tests.llm.samples import (
    INVALID_VECTORS,
    make_embeddings_df,
    generate_nearby_vector,
    find_connected_components,
    with_extra_columns,
)
from tests.support import assert_rows


def brute_force(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return {
        vec_id: (count, roots[vec_id], vec_id == roots[vec_id])
        for vec_id, count in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    }


@pytest.fixture(scope="module")
def planted():
    """Generate singletons, pairs above and below the threshold, tight and loose clusters, and exact duplicates."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(900, 64)).astype(np.float32)
    vectors = [
        *centres,
        *[
            3 * generate_nearby_vector(rng, centre, rng.uniform(0.1, 0.23))
            for centre in centres[:600]
        ],
    ]
    vectors += [
        generate_nearby_vector(rng, centres[i], distance)
        for i, distance in [(0, 0.08)] * 500 + [(1, 0.15)] * 200
    ]
    vectors += [centres[2]] * 100
    return [
        (int(vec_id), vector, int(rng.random() < 0.2))
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]


@pytest.mark.parametrize("large", [False, True])
def test_dedup_has_high_recall_and_no_false_positives(spark, planted, request, large):
    if large:
        request.getfixturevalue("nothing_is_small")
    expected = brute_force(planted)
    index_config = GraphIndexConfig(shard_rows=128 if large else 1024)
    rows = dedup_embeddings(
        make_embeddings_df(spark, planted), index=index_config
    ).collect()
    assert len(rows) == len(expected)
    assert all(row.n_links <= expected[row.vec_id][0] for row in rows)
    assert all(expected[row.component_id][1] == expected[row.vec_id][1] for row in rows)
    assert sum(row.n_links for row in rows) >= 0.99 * sum(
        count for count, *_ in expected.values()
    )
    assert np.mean([row[2:4] == expected[row.vec_id][1:] for row in rows]) >= 0.995
    assert rows[0].audited_recall >= 0.97


def test_audit_widens_search_when_recall_is_low(spark, planted, caplog):
    narrow_config = GraphIndexConfig(
        shard_rows=64, degree=6, beam=2, margin=1.0, min_recall=0.99
    )
    assert (
        dedup_embeddings(make_embeddings_df(spark, planted[:1500]), index=narrow_config)
        .first()
        .audited_recall
        >= 0.99
    )
    assert "search 1 of 4 found 0." in caplog.text


def test_embedding_duplicates_match_brute_force(spark, tiny_dir):
    expected = brute_force(read_table(spark, tiny_dir, "embeddings").collect())
    assert {
        row.vec_id: row[1:4] for row in embedding_duplicates(spark, tiny_dir).collect()
    } == expected


def test_handles_edge_cases_and_column_name_collisions(spark):
    ones = [1.0] * 16
    singletons = [
        *[(vec_id, vector, 0) for vec_id, vector in enumerate(2 * INVALID_VECTORS, 10)],
        (None, ones, 0),
        (30, [1.0], 0),
    ]
    singletons += [(31, ones, None), (32, ones, None), (33, ones, 1)]
    duplicates = [(-1, ones, 0), (2, ones, 0), (2, ones, 0), (3, [3e38] * 16, 0)]
    result = dedup_embeddings(
        with_extra_columns(
            make_embeddings_df(spark, singletons + duplicates),
            "cluster",
            "copies",
            "kept",
            "row",
        )
    )
    expected = [(vec_id, 0, vec_id, True, 1.0) for vec_id, *_ in singletons] + [
        (vec_id, 2, -1, vec_id == -1, 1.0) for vec_id, *_ in duplicates
    ]
    assert_rows(result, expected)
    assert dedup_embeddings(make_embeddings_df(spark, [])).isEmpty()

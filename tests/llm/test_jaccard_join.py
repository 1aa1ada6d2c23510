"""Test the n-gram Jaccard join and its connected components step against brute-force references."""

import random
from itertools import combinations, pairwise

import duckdb
import pytest

from linkpace.llm.components import find_component_roots
from linkpace.llm.jaccard_join import drop_near_duplicates, jaccard_components
from linkpace.llm.jobs import SIMILAR_DOCUMENTS_SQL, similar_documents
from linkpace.llm.scratch import scratch_tables
from tests.llm.samples import (
    make_docs_df,
    apply_random_edits,
    generate_words,
    find_connected_components,
    with_extra_columns,
)
from tests.support import assert_rows, frame


def brute_force(texts, ngram_size, threshold_percent):
    ngram_sets = [
        {
            tuple(words[start : start + ngram_size])
            for start in range(max(1, len(words) - ngram_size + 1))
        }
        for words in map(str.split, texts)
    ]
    pairs = combinations(enumerate(ngram_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    return [
        (doc_id, len(ngram_sets[doc_id]), root)
        for doc_id, root in find_connected_components(
            range(len(ngram_sets)), edges
        ).items()
    ]


@pytest.mark.parametrize(
    "width, percent, tile_rows", [(3, 90, 1024), (5, 80, 8), (1, 70, 16)]
)
def test_components_match_brute_force_near_threshold(spark, width, percent, tile_rows):
    rng, texts = random.Random(width), []
    shared_passage = generate_words(rng, 80)
    for length, num_copies in [
        (150, 120),
        (3000, 5),
        *[(rng.choice([1, 2, 4, 30, 100, 300]), 5) for _ in range(50)],
    ]:
        original = generate_words(rng, length) + shared_passage * (rng.random() < 0.4)
        max_edits = 1 + len(original) * (100 - percent) // (100 * width)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, max_edits)))
            for _ in range(num_copies)
        ]
    rng.shuffle(texts)
    result = jaccard_components(
        make_docs_df(spark, enumerate(texts)), width, percent / 100, 30_000, tile_rows
    )
    expected = brute_force(texts, width, percent)
    assert 50 < len({root for *_, root in expected}) < 300
    assert_rows(result, expected)


def test_similar_documents_match_sql_on_large_scale_code_paths(
    spark, tiny_dir, nothing_is_small
):
    connection = duckdb.connect()
    connection.read_parquet(f"{tiny_dir}/documents.parquet").create_view("documents")
    assert_rows(
        similar_documents(spark, tiny_dir),
        connection.sql(SIMILAR_DOCUMENTS_SQL).fetchall(),
    )


def test_handles_ties_edge_cases_and_column_name_collisions(spark):
    long_text = " ".join(f"w{n}" for n in range(100_002))
    cases = [
        *[(1, None, 0, 1), (2, "", 0, 2), (3, " \n", 0, 3), (None, "a b", 1, None)],
        *[(4, " A\x0b\tb\n", 1, 4), (5, "a b", 1, 4), (5, "a b", 1, 4)],
        *[(6, "a\u00a0b", 1, 6), (7, "É", 1, 7), (8, "é", 1, 8)],
        (-9, "1 2 3 4 5 6 7 8 9 10 11", 9, -9),
        (10, "1 2 3 4 5 6 7 8 9 10 11 12", 10, -9),
        (11, "1 2 3 4 5 6 7 8 9 10", 8, 11),
        *[(12, long_text, 100_000, 12), (13, long_text + " end", 100_001, 12)],
    ]
    docs = with_extra_columns(
        make_docs_df(spark, [case[:2] for case in cases]),
        "block",
        "id",
        "component_id",
        "root",
    )
    assert_rows(
        jaccard_components(docs, 3, 0.9),
        [(doc_id, size, root) for doc_id, _, size, root in cases],
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    docs = with_extra_columns(
        make_docs_df(spark, [(1, "a"), (1, "a"), (2, "A"), (3, None), (None, "b")]),
        "component_id",
    )
    assert_rows(
        drop_near_duplicates(docs).select("doc_id", "component_id"),
        [(1, "mine"), (3, "mine"), (None, "mine")],
    )
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()


def test_finds_component_roots_in_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *[(2000, n) for n in range(1000, 1300)],
        (5000, 5000),
        (2000, 1000),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark) as store:
        roots = find_component_roots(frame(spark, "a long, b long", edges), store)
        assert_rows(
            roots, [(node, root) for node, root in expected.items() if node != root]
        )

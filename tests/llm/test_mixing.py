"""Tests for token budget allocation against hand-computed values, and for sampling documents to fill the budgets."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from linkpace.llm import mixing
from linkpace.llm.mixing import ANY, MixtureConfig, allocate_leaf_budgets, mix_sources
from tests.llm.samples import make_docs_df, with_extra_columns
from tests.support import assert_rows, frame

LEAVES = [
    ("web", "en", "a", 1000),
    ("web", "en", "small", 50),
    ("web", "de", "a", 1000),
    ("books", "en", "b", 400),
]
WEIGHTS = {("web",): 3, ("books",): 1, (ANY, "en"): 9, ("web", "en"): 2}


@pytest.mark.parametrize(
    "total, weights, budgets",
    [
        (120, {}, [30, 30, 30, 30]),
        (1200, {}, [550, 50, 300, 300]),
        (2000, {}, [1000, 50, 550, 400]),
        (9000, {}, [1000, 50, 1000, 400]),
        (300, {("books",): 0, (ANY, ANY, "small"): 0}, [200, None, 100, None]),
    ],
    ids=[
        "enough",
        "shortage stays among siblings",
        "shortage moves up",
        "everything is used",
        "weight zero",
    ],
)
def test_allocates_leaf_budgets(spark, total, weights, budgets):
    leaves_df = frame(
        spark, "domain string, lang string, source string, tokens long", LEAVES
    )
    result_df = allocate_leaf_budgets(
        leaves_df, MixtureConfig(WEIGHTS | weights, total_tokens=total, max_epochs=1)
    )
    assert_rows(
        result_df,
        [
            (*leaf, budget)
            for leaf, budget in zip(LEAVES, budgets)
            if budget is not None
        ],
    )


def test_fills_leaf_budget_with_full_epochs_then_shortest_prefix(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(mixing, "_BAND_BITS", 3)
    rng = random.Random(2)
    docs_df = make_docs_df(
        spark,
        [
            (n, "w " * rng.randint(1, 20), "en", "hot" if n % 10 else "rare")
            for n in range(600)
        ],
    )
    sampling_keys = [
        mixing._lot(xxhash64("doc_id", "text"), lit(epoch), 7) for epoch in range(3)
    ]
    rows = docs_df.withColumn("lots", array(*sampling_keys)).collect()
    expected = []
    for source in ("hot", "rare"):
        remaining_tokens = 1500
        for epoch, _, row in sorted(
            (e, row.lots[e], row)
            for e in range(3)
            for row in rows
            if row.source == source
        ):
            if remaining_tokens > 0:
                expected.append((row.doc_id, epoch))
                remaining_tokens -= len(row.text.split())
    assert max(epoch for _, epoch in expected) == 2
    assert_rows(
        mix_sources(
            docs_df, MixtureConfig(total_tokens=3000, max_epochs=3, seed=7)
        ).select("doc_id", "epoch"),
        expected,
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_docs_df(spark, [(n, "a b", "en", "s", 5) for n in range(100)])
    config = MixtureConfig(total_tokens=250)
    samples = [
        {
            row.doc_id
            for row in mix_sources(
                df, replace(config, seed=seed), col("n_chars")
            ).collect()
        }
        for df, seed in ((docs_df, 0), (docs_df.repartition(7), 0), (docs_df, 1))
    ]
    assert (
        samples[0] == samples[1] != samples[2]
        and len(samples[0]) == len(samples[2]) == 50
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "a b"),
        (1, None, "en", "s"),
        (2, " ", "en", "s"),
        (3, "w " * 200_000, None, "s"),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, [*rows, *[(4, "a", "en", None)] * 2]),
        "epoch",
        "domain",
        "tokens",
        "epochs",
    )
    mixed_rows = mix_sources(docs_df, MixtureConfig(corpus_share=5)).collect()
    row_counts = Counter(
        (row.doc_id, row.n_tokens, row.domain, row.epochs) for row in mixed_rows
    )
    assert row_counts == {
        (None, 2, "web", "mine"): 2,
        (3, 200_000, "web", "mine"): 2,
        (4, 1, "web", "mine"): 4,
    }
    assert mix_sources(make_docs_df(spark, []), MixtureConfig()).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig({("web",): -1})

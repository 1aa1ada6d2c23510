"""Tests for line deduplication against a brute-force reference that compares each line with all earlier ones."""

import random

import pytest

from linkpace.llm.jobs import deduplicated_lines, read_table
from linkpace.llm.line_dedup import dedup_lines
from tests.llm.samples import (
    make_docs_df,
    apply_random_edits,
    generate_words,
    with_extra_columns,
)
from tests.support import assert_rows


def brute_force(docs, threshold_percent=80):
    seen_word_sets, results = [], []
    for doc_id, text in sorted(docs):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(line.lower().split())
            if not words or not any(
                100 * len(words & other) >= threshold_percent * len(words | other)
                for other in seen_word_sets
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def run_line_dedup(docs_df, **options):
    return dedup_lines(docs_df, rarity_slots=4096, **options).select(
        "doc_id", "text", "n_lines", "n_lines_removed"
    )


@pytest.mark.parametrize("percent, large", [(80, False), (50, True)])
def test_deduplicates_clusters_of_near_duplicate_lines(
    spark, request, monkeypatch, percent, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr("linkpace.llm.line_dedup._LINES_PER_PIECE", 50)
    rng, lines = random.Random(percent), []
    for length, num_copies in [
        (20, 300),
        (400, 30),
        *[(rng.choice([1, 3, 5, 9, 30, 70, 150]), 8) for _ in range(100)],
    ]:
        original, max_edits = (
            generate_words(rng, length),
            2 + length * (100 - percent) // 100,
        )
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randint(0, max_edits)))
            for _ in range(num_copies)
        ]
    rng.shuffle(lines)
    docs = [(n - 40, "\n".join(lines[n::150])) for n in range(150)]
    assert_rows(
        run_line_dedup(make_docs_df(spark, docs), similarity=percent / 100),
        brute_force(docs, percent),
    )


def test_job_matches_brute_force(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    assert_rows(deduplicated_lines(spark, tiny_dir), brute_force(docs))


def test_handles_ties_chained_duplicates_edge_case_rows_and_column_name_collisions(
    spark,
):
    long_line = " ".join(f"w{n}" for n in range(30_000))
    cases = [
        (None, "first", "first"),
        (1, "FIRST\na b c d\n\n \r\nd\tC  b a a\r", "a b c d\n\n \r"),
        (2, "a b c d e\na b c d e f\na b c", "a b c"),
        (3, None, None),
        (4, "", ""),
        *[(5, "twice\nfirst", "twice")] * 2,
        (6, long_line + "\nagain" * 20_000, long_line + "\nagain"),
        (7, long_line + " more", ""),
    ]
    docs_df = with_extra_columns(
        make_docs_df(spark, [case[:2] for case in cases]),
        "line",
        "id",
        "doc",
        "place",
        "n_lines",
    )
    result_df = dedup_lines(docs_df, rarity_slots=64).select("doc_id", "text", "line")
    assert_rows(
        result_df,
        [(doc_id, expected_text, "mine") for doc_id, _, expected_text in cases],
    )


def test_empty_input_returns_empty_result(spark):
    assert run_line_dedup(make_docs_df(spark, [])).isEmpty()

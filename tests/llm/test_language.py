"""Tests for language identification on held-out and mixed-language documents, and for Viterbi decoding."""

from itertools import pairwise, product

import numpy as np
import pytest

from linkpace.llm.jobs import document_languages, read_table
from linkpace.llm.language import (
    viterbi_decode,
    identify_languages,
    train_language_model,
)
from tests.llm.samples import make_docs_df, with_extra_columns
from tests.support import assert_rows

ENGLISH = "the weather was fine and they walked through the town with their friends"
GERMAN = "über schöne Brücken gingen wir zusammen nach Hause zurück während es schneite"
RUSSIAN = "вчера мы долго гуляли по городу и говорили о жизни"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (None, RUSSIAN, "ru"),
    ]
    return train_language_model(
        make_docs_df(
            spark, [*rows, (4, None, "xx"), (5, "123", "yy"), (6, "unlabelled", None)]
        )
    )


def test_predicts_language_of_held_out_documents(spark, small_dir):
    rows = (
        document_languages(spark, small_dir)
        .join(read_table(spark, small_dir, "documents"), "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert 0.25 < len(held_out) / len(rows) < 0.42
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_training_skips_languages_without_alphabetic_text(model):
    assert model.languages == ["en", "de", "ru"]


def test_segments_mixed_language_text_into_spans(spark, model):
    text = f"😀 {ENGLISH}, {ENGLISH}. {GERMAN}! {RUSSIAN} 日本語"
    row = identify_languages(make_docs_df(spark, [(1, text)]), model).first()
    spans = [(span.lang, text[span.start : span.end]) for span in row.spans]
    assert spans == [
        ("en", f"{ENGLISH}, {ENGLISH}"),
        ("de", GERMAN),
        ("ru", RUSSIAN),
        ("und", "日本語"),
    ]
    letter_count = sum(map(str.isalpha, text))
    assert (row.lang_pred, row.score) == (
        "en",
        pytest.approx(2 * sum(map(str.isalpha, ENGLISH)) / letter_count),
    )


def test_single_foreign_word_starts_span_only_with_low_switch_penalty(spark, model):
    docs_df = make_docs_df(spark, [(1, f"{ENGLISH} zurück {ENGLISH}")])
    assert [
        len(identify_languages(docs_df, model, penalty).first().spans)
        for penalty in (12, 0.5)
    ] == [1, 3]


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 6, 7, 7, 12, 18])
    scores = rng.normal(size=(3, 18))

    def score_path(path, start):
        return sum(
            scores[state, start + n] for n, state in enumerate(path)
        ) - 0.7 * np.count_nonzero(np.diff(path))

    states = viterbi_decode(scores, bounds, 0.7)
    for start, end in pairwise(bounds):
        best_score = max(
            score_path(path, start) for path in product(range(3), repeat=end - start)
        )
        assert score_path(states[start:end], start) == pytest.approx(best_score)


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_text = f"{ENGLISH} " * 1000 + f"{GERMAN} " * 2000
    rows = [
        (None, None),
        (1, ""),
        (2, "12 !\u0301"),
        (3, "日本語"),
        *[(4, RUSSIAN, "en")] * 2,
        (5, long_text),
    ]
    result_df = identify_languages(
        with_extra_columns(make_docs_df(spark, rows), "score", "spans", "language"),
        model,
    )
    expected = [
        (None, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "en", 0.0),
        *[(4, "ru", 1.0)] * 2,
    ]
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 1)"),
        [*expected, (5, "de", 0.7)],
    )
    assert result_df.first().language == "mine"


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = train_language_model(make_docs_df(spark, []))
    assert identify_languages(make_docs_df(spark, []), empty_model).isEmpty()
    for text in (ENGLISH, None):
        assert_rows(
            identify_languages(make_docs_df(spark, [(1, text)]), empty_model).select(
                "lang_pred", "score"
            ),
            [("und", 0.0)],
        )

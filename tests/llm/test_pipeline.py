"""End-to-end tests for the corpus pipeline, covering each stage's output and edge-case inputs."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkpace.llm.jobs import read_table, get_word_tokenizer_path
from linkpace.llm.scratch import keep
from tests.llm.samples import make_docs_df, with_extra_columns


@pytest.fixture(scope="module")
def outputs(spark, tiny_dir) -> dict[str, list]:
    """Return each stage's output rows for a small corpus with synthetic documents injected from ID 1000 onwards."""
    words = [
        f"the{a}{b}ing of" for a in "bcdfghlnrst" for b in ("an", "er", "on", "ou")
    ]
    rewrapped = "\n".join(" ".join(words[n : n + 5]) for n in range(0, len(words), 5))
    injected_rows = [
        (1000, " ".join(words), "fr", "new"),
        (1001, " ".join(words), "en", "new"),
        (1002, rewrapped, "en", "new"),
        (1003, " ".join(words) + "\nand this is the end", None, None),
        *[(1004, "this is in the table twice")] * 2,
        *[
            (1005, None),
            (1006, ""),
            (1007, "12 34"),
            (1008, "日本語"),
            (None, "that is the one without it"),
        ],
    ]
    docs_df = read_table(spark, tiny_dir, "documents").unionByName(
        make_docs_df(spark, injected_rows)
    )
    rows_by_stage = {"input": docs_df.collect()}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = keep(
            stage(
                spark,
                with_extra_columns(
                    docs_df, "score", "n_lines", "epoch", "component_id", "n_tokens"
                ),
                tiny_dir,
            )
        )
        assert (
            docs_df.dtypes[: None if name != "bpe" else len(input_dtypes)]
            == input_dtypes
        )
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


def get_injected_ids(rows) -> list[int]:
    return sorted(row.doc_id for row in rows if (row.doc_id or 0) >= 1000)


def test_language_id_drops_unidentified_documents_and_relabels_the_rest(outputs):
    assert len(outputs["language_id"]) == len(outputs["input"]) - 4
    assert get_injected_ids(outputs["language_id"]) == [
        1000,
        1001,
        1002,
        1003,
        1004,
        1004,
    ]
    assert {
        row.lang for row in outputs["language_id"] if row.source in ("new", None)
    } == {"en"}


def test_line_dedup_removes_duplicate_lines_and_fully_duplicated_documents(outputs):
    assert get_injected_ids(outputs["line_dedup"]) == [1000, 1002, 1003, 1004, 1004]
    assert [row.text for row in outputs["line_dedup"] if row.doc_id == 1003] == [
        "and this is the end"
    ]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])


def test_jaccard_join_removes_duplicate_with_different_line_breaks(outputs):
    assert get_injected_ids(outputs["ngram_jaccard_join"]) == [1000, 1003, 1004]
    assert len(outputs["ngram_jaccard_join"]) == len(outputs["line_dedup"]) - 2


def test_mixing_downsamples_and_upsamples_whole_documents(outputs):
    row_counts = Counter(outputs["mix_sources"])
    assert set(row_counts) < set(outputs["ngram_jaccard_join"]) and set(
        row_counts.values()
    ) == {1, 2}


def test_bpe_encodes_every_sampled_row(outputs):
    reference_tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    assert Counter(row[:5] for row in outputs["bpe"]) == Counter(
        map(tuple, outputs["mix_sources"])
    )
    for row in outputs["bpe"]:
        assert row.token_ids == reference_tokenizer.encode(
            row.text
        ).ids and row.decoded == reference_tokenizer.decode(row.token_ids)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

"""Tests for substring deduplication against brute-force window counting, and for suffix sorting against `sorted`."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from linkpace.llm.jobs import read_table, repeated_passages
from linkpace.llm.suffix_dedup import dedup_substrings
from linkpace.llm.suffix_sort import sort_suffixes
from tests.llm.samples import make_docs_df, with_extra_columns
from tests.support import assert_rows


def brute_force(docs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        data[n : n + length]
        for _, data in encoded_docs
        for n in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if window_counts[data[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, retained_bytes, [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ]


@pytest.mark.parametrize(
    "length, crowd, large",
    [(400, 2048, False), (60, 5, False), (13, 3, True), (1, 2048, False)],
)
def test_matches_brute_force_for_substrings_near_min_length(
    spark, request, length, crowd, large
):
    if large:
        request.getfixturevalue("nothing_is_small")
    rng = random.Random(length)

    def generate_noise(length_limit):
        return "".join(rng.choices("abé", k=rng.randrange(length_limit)))

    def sample_substring(source):
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(length // 2, length)]

    common_text = "".join(rng.choices("abé", k=length))
    rare_text = "".join(rng.choices("abé", k=20 * length))
    texts = [
        generate_noise(length)
        + rng.choice(
            [common_text, sample_substring(rare_text), sample_substring(rare_text)]
        )
        + generate_noise(2 * length)
        for _ in range(200)
    ]
    texts += [
        "x" * length,
        "y" * (length + 1),
        generate_noise(50) + "period " * length + generate_noise(50),
        "z" * 5 * length + "ab",
    ]
    docs = list(enumerate(texts + texts[:5]))
    result_df = dedup_substrings(
        make_docs_df(spark, docs), length, crowd, piece_bytes=3 * length
    )
    assert_rows(
        result_df.select("doc_id", "kept", "removed"), brute_force(docs, length)
    )


def test_job_matches_brute_force(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    expected = []
    for doc_id, retained_bytes, removed_spans in brute_force(docs, 400):
        num_removed_bytes = sum(end - start for start, end in removed_spans)
        expected.append(
            (
                doc_id,
                len(retained_bytes) + num_removed_bytes,
                num_removed_bytes,
                len(removed_spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_rows(repeated_passages(spark, tiny_dir), expected)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = random.Random(0).randbytes(300_000).hex()
    boundary_docs = [
        (7, "no match crosses "),
        (8, "the end of a text"),
        (9, "no match crosses the end of a text"),
    ]
    duplicate_docs = [(2, "a row that is in the table twice")] * 2
    docs = [
        (None, None),
        (1, ""),
        *duplicate_docs,
        (2, "another text under the same id"),
    ]
    docs += [(0, long_text), (None, long_text[262_130:262_160])]
    docs_df = with_extra_columns(
        make_docs_df(spark, docs + boundary_docs),
        "data",
        "id",
        "start",
        "kept",
        "spans",
    )
    result_df = dedup_substrings(docs_df, 20).select(
        "doc_id", "kept", "removed", "data"
    )
    assert_rows(
        result_df, [(*row, "mine") for row in brute_force(docs + boundary_docs, 20)]
    )
    assert dedup_substrings(make_docs_df(spark, [])).isEmpty()


@pytest.mark.parametrize("doc_id", [None, 7])
def test_removed_spans_do_not_leak_between_documents_with_same_id(spark, doc_id):
    # Synthetic texts whose hashes collide when reduced to 32 bits. Only the first has a repeated substring.
    repetitive_text = "2552" + "-" * 500
    unique_text = " ".join(
        hashlib.sha256(f"141125:{n}".encode()).hexdigest() for n in range(8)
    )
    docs_df = make_docs_df(spark, [(doc_id, repetitive_text), (doc_id, unique_text)])
    assert docs_df.selectExpr("hash(xxhash64(text))").distinct().count() == 1
    result_df = dedup_substrings(docs_df).select("text", "kept", "removed")
    assert_rows(
        result_df,
        [
            (repetitive_text, b"2552", [(4, 504)]),
            (unique_text, unique_text.encode(), []),
        ],
    )


def test_suffix_sort_retries_with_next_base_on_hash_collision():
    rng = np.random.default_rng(0)
    data = rng.integers(0, 2, 600, dtype=np.uint8)
    group_bounds = np.array([0, 1, 3, 140, 300])
    starts = rng.integers(0, 560, 300)
    lengths = rng.integers(0, 40, 300)
    suffixes = [
        data[start : start + length].tobytes() for start, length in zip(starts, lengths)
    ]
    with pytest.raises(ValueError, match="collided"):
        sort_suffixes(data, starts, lengths, group_bounds, bases=[1])
    order, lcp = sort_suffixes(data, starts, lengths, group_bounds, bases=[1, 12_345])
    for start, end in pairwise(group_bounds):
        expected = sorted(suffixes[start:end])
        assert [suffixes[n] for n in order[start:end]] == expected
        assert list(lcp[start:end]) == [
            0,
            *(len(os.path.commonprefix(pair)) for pair in pairwise(expected)),
        ]

"""Test BPE encoding and decoding against the `tokenizers` library."""

import hashlib
import json
import os
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from linkpace.llm.bpe import decode_tokens, encode_texts
from linkpace.llm.jobs import read_table, token_digests, get_word_tokenizer_path
from tests.llm.samples import make_docs_df, with_extra_columns
from tests.support import assert_rows, frame

# Synthetic fragments that cover edge cases in normalisation, pre-tokenization and BPE merging.
TEXT_FRAGMENTS = [
    *"aaeeinrst  \n\t\r.,!'<>|-0123İßſÉ한😀²½\u0301\u00a0\u0085\u001c\u2003\u00ad\x00\U00010d50",
    *"'s 'LL don't ΟΔΟΣ e\u0301 日本語 \u1112\u1161 </w> aaaaaaa !!!!! hahahaha".split(),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "  ", "\n\n", " the"),
]


def generate_edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(1500)
    ]
    latin_text = " ".join(
        f"A{chr(code_point)}b {chr(code_point)}" for code_point in range(0x300)
    )
    return [
        None,
        "",
        " \n ",
        "a" * 20_001,
        "long words " * 30_000,
        latin_text,
        *random_texts,
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = generate_edge_case_texts()
    tokenizer = Tokenizer.from_file(path)
    rows = decode_tokens(
        encode_texts(make_docs_df(spark, enumerate(texts)), path), path
    ).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert (row.token_ids, row.n_tokens) == (ids, len(ids)), repr(row.text[:200])
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_word_tokenizer_path())
    expected = []
    for doc in read_table(spark, small_dir, "documents").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc.doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows(token_digests(spark, small_dir), expected)


@pytest.mark.parametrize("packed", [False, True])
@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, " ")], [(1, "Hi"), (1, "Hi")]]
)
def test_handles_edge_cases_and_column_name_collisions(spark, rows, packed):
    docs = with_extra_columns(make_docs_df(spark, rows), "n_tokens", "decoded", "ids")
    result = decode_tokens(
        encode_texts(docs, get_word_tokenizer_path(), packed), get_word_tokenizer_path()
    )
    expected = [
        (doc_id, *((1, "hi</w>") if text == "Hi" else (0, "")), "mine")
        for doc_id, text in rows
    ]
    assert_rows(result.select("doc_id", "n_tokens", "decoded", "ids"), expected)


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded = frame(
        spark, "token_ids array<int>", [(None,), ([0, None, -1, 10**6, 49407],)]
    )
    assert_rows(
        decode_tokens(encoded, get_word_tokenizer_path()).select("decoded"),
        [("",), ("! <|endoftext|>",)],
    )


def test_rejects_merges_with_invalid_rank_order(spark, tmp_path):
    tokenizer_config = json.loads(Path(get_word_tokenizer_path()).read_text())
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="rank after"):
        encode_texts(make_docs_df(spark, []), str(tmp_path / "reversed.json"))

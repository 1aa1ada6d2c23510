"""Byte-pair encoding and decoding with an index of pair occurrences.

Each partition is encoded block by block. The distinct words in a block are concatenated into one linked list of
symbols, and an index maps each mergeable pair to its positions. Merges are applied in ascending rank order,
vectorized over all positions of a pair, and each merge adds the pairs it creates to the index.
"""

import heapq
import json
from collections import defaultdict
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from linkpace.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    run_start_mask,
    take_segments,
    with_arrow_columns,
)

# Pre-tokenization pattern for byte-level tokenizers, which is not included in their tokenizer files.
_BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Outside these Latin ranges, case, composition and classes depend on the Unicode version. `<` starts special tokens.
_SPECIAL_CHAR_PATTERN = r"[^\t\n\r -;=-~\x{A1}-\x{17F}]"


def encode_texts(
    docs: DataFrame, tokenizer_path: str, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add `token_ids` and `n_tokens` for each untruncated `text`, matching `tokenizers` output without a template.

    `tokenizer_path` is a BPE `tokenizer.json` on the submitting machine, either byte-level or with an end-of-word
    suffix. The ids are an integer array or, if `packed`, a binary of little-endian 32-bit integers.
    If `decoded`, the same UDF also adds the output of `decode_tokens`, avoiding a second Python process per task.

    Null and empty texts have no tokens, and special tokens in the text map to their ids. Every row is encoded,
    including duplicates. Other columns pass through, unless replaced by an output column of the same name.
    """
    vocabulary = _Vocabulary(tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = vocabulary.encode(texts)
        array = (
            to_binary_array(ids.astype("<u4"), offsets).cast(pa.binary())
            if packed
            else to_list_array(ids, offsets)
        )
        return [
            array,
            pa.array(np.diff(offsets)),
            *([vocabulary.decode(array)] if decoded else []),
        ]

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long{', decoded string' if decoded else ''}"
    return with_arrow_columns(docs, make_valid_utf8("text"), schema, encode)


def decode_tokens(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode packed or unpacked `token_ids` into a `decoded` column, preserving special tokens.

    If the tokenizer has no decoder, token strings are joined with spaces. Null and unknown ids are skipped, and
    a row with no ids decodes to an empty string. An existing `decoded` column is replaced.
    """
    vocabulary = _Vocabulary(tokenizer_path)
    return with_arrow_columns(
        encoded_df,
        col("token_ids"),
        "decoded string",
        lambda ids: [vocabulary.decode(ids)],
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from U+0100 upwards."""
    substitutes = iter(range(256, 512))
    return [
        chr(byte if chr(byte).isprintable() and byte != 32 else next(substitutes))
        for byte in range(256)
    ]


class _Vocabulary:
    """Pre-tokenization rules, merges and token strings loaded from a tokenizer file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        if model["type"] != "BPE" or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} is not a plain BPE tokenizer")
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.splitter = _PreTokenizer(config)
        ids = model["vocab"]
        alphabet = _bytes_to_unicode()
        suffix = model.get("end_of_word_suffix") or ""
        self.inner_ids = np.array([ids[char] for char in alphabet], np.int32)
        self.final_ids = np.array([ids[char + suffix] for char in alphabet], np.int32)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = _MergeTable(
            np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64)
        )

        has_decoder = config["decoder"] is not None
        if has_decoder and config["decoder"]["type"] != "ByteLevel":
            raise ValueError(f"the decoder of {path} is not supported")
        byte_map = {ord(char): byte for byte, char in enumerate(alphabet)}
        tokens = {
            n: t.translate(byte_map).encode("latin-1") if has_decoder else t.encode()
            for t, n in ids.items()
        }
        tokens |= {n: token.encode() for token, n in self.special_ids.items()}
        self.spellings = pa.array([tokens[n] for n in range(len(tokens))], pa.binary())
        self.separator = b"" if has_decoder else b" "

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each distinct chunk and word is processed once."""
        chunks, text_offsets = _split_into_chunks(texts)
        words, chunk_offsets = self.splitter.split(chunks.dictionary.cast(pa.string()))
        words = words.dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        ids, offsets = take_segments(ids, offsets, words.indices)
        ids, offsets = take_segments(ids, offsets[chunk_offsets], chunks.indices)
        return ids, offsets[text_offsets]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        special = pc.index_in(words, pa.array(list(self.special_ids), pa.string()))
        data, offsets = flatten_bytes(pc.if_else(special.is_valid(), "<", words))
        ids = self.inner_ids[data]
        ids[offsets[1:] - 1] = self.final_ids[data[offsets[1:] - 1]]
        special_ids = np.array(list(self.special_ids.values()), np.int32)
        ids[offsets[pc.indices_nonzero(special.is_valid()).to_numpy()]] = special_ids[
            special.drop_null().to_numpy()
        ]
        token_positions = np.flatnonzero(
            _PairIndex(ids, offsets, self.merges).merge_all() >= 0
        )
        return ids[token_positions], np.searchsorted(token_positions, offsets)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed or unpacked id sequence to text. Invalid UTF-8 is replaced with U+FFFD."""
        if pa.types.is_list(token_ids.type):
            ids, offsets = flatten_lists(token_ids)
        else:
            data, offsets = flatten_bytes(token_ids)
            ids, offsets = data.view("<u4"), offsets // 4
        in_vocab = np.flatnonzero((ids >= 0) & (ids < len(self.spellings)))
        tokens = to_list_array(
            self.spellings.take(ids[in_vocab].astype(np.int32)),
            np.searchsorted(in_vocab, offsets),
        )
        joined = pc.binary_join(tokens, self.separator).to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before whitespace where tokenization is unaffected. Return the chunks and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    is_space = data == ord(" ")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_space | (data == ord("\n")))[1:] & (
        (data > ord(" ")) & (data <= ord("~"))
    )[:-1]
    split_mask[:-2] |= is_space[:-1] & ((data >= ord("A")) & (data <= ord("z")))[1:]
    split_mask[offsets] = True
    chunk_offsets = np.flatnonzero(split_mask)
    return to_binary_array(data, chunk_offsets).dictionary_encode(), np.searchsorted(
        chunk_offsets, offsets
    )


class _PreTokenizer:
    """Normalizes text chunks and splits them into words. Merges never cross word boundaries."""

    def __init__(self, config: dict):
        normalizer = config["normalizer"]
        pre_tokenizer = config["pre_tokenizer"]
        steps = [*(normalizer.get("normalizers", [normalizer]) if normalizer else [])]
        steps += pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        step_types = [step["type"] for step in steps]
        special_tokens = [token["content"] for token in config["added_tokens"]]
        self.lowers = step_types == [
            "NFC",
            "Replace",
            "Lowercase",
            "Split",
            "ByteLevel",
        ]
        if (
            not (self.lowers or step_types == ["ByteLevel"])
            or steps[-1]["add_prefix_space"]
        ):
            raise ValueError(f"cannot split words by the steps {step_types}")
        if not all(regex.fullmatch(r"<\|\w+\|>", token) for token in special_tokens):
            raise ValueError("special tokens must look like <|name|>")
        self.word = regex.compile(
            steps[3]["pattern"]["Regex"] if self.lowers else _BYTE_LEVEL_WORD_PATTERN
        )
        self.special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer

    def split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of `chunks` and per-chunk offsets."""
        fallback_mask = (
            pc.match_substring_regex(chunks, _SPECIAL_CHAR_PATTERN)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        find_words = self.word.findall
        normalize = str.lower if self.lowers else str
        words, offsets = [], [0]
        for chunk, needs_fallback in zip(
            chunks.to_numpy(zero_copy_only=False), fallback_mask
        ):
            words += (
                self._split_by_tables(chunk)
                if needs_fallback
                else find_words(normalize(chunk))
            )
            offsets.append(len(words))
        return pa.array(words, pa.string()), np.array(offsets)

    def _split_by_tables(self, chunk: str) -> list[str]:
        """Split using the Unicode tables of the `tokenizers` library, which the vocabulary was built for."""
        parts = enumerate(self.special.split(chunk))
        return list(
            chain.from_iterable(
                [part] if index % 2 else self._words_of(part) for index, part in parts
            )
        )

    def _words_of(self, text: str) -> list[str]:
        text = self.normalizer.normalize_str(text) if self.lowers else text
        return [
            text[start:end]
            for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(text)
        ]


class _MergeTable:
    """BPE merge rules, stored as (left id, right id, merged id) rows in rank order."""

    def __init__(self, merges: np.ndarray):
        self.by_rank = merges
        rank_by_token = np.full(merges.max() + 1, -1)
        rank_by_token[merges[:, 2]] = np.arange(len(merges))
        if (rank_by_token[merges[:, :2]].max(axis=1) >= np.arange(len(merges))).any():
            raise ValueError(
                "every merge must rank after the merges that make its parts"
            )
        pairs = merges[:, 0] << 32 | merges[:, 1]
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each id pair, or -1 if it has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.minimum(self._pairs.searchsorted(pairs), len(self._pairs) - 1)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)


class _PairIndex:
    """Stores words as doubly linked lists of symbols and indexes mergeable pair positions by rank."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, merges: _MergeTable):
        self.symbols, self.merges = symbols, merges
        self.next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self.previous = self.next - 2
        self.next[offsets[1:] - 1] = self.previous[offsets[:-1]] = -1
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.active: list[int] = []
        self._add_pairs(np.flatnonzero(self.next >= 0).astype(np.int32))

    def merge_all(self) -> np.ndarray:
        """Apply every merge in place. Symbols that were merged into their left neighbour become -1."""
        while self.active:
            rank = heapq.heappop(self.active)
            left, right, merged_id = self.merges.by_rank[rank]
            # Lazy deletion: skip stale entries whose symbols have changed since they were indexed.
            positions = np.concatenate(self.positions.pop(rank))
            positions = positions[
                (self.symbols[positions] == left)
                & (self.symbols[self.next[positions]] == right)
            ]
            if len(positions):
                self._merge(
                    (
                        self._leftmost(np.unique(positions))
                        if left == right
                        else positions
                    ),
                    merged_id,
                )
        return self.symbols

    def _leftmost(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in `aaaaa`, by selecting every other pair from the left."""
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(self.previous[positions] == np.roll(positions, 1), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _merge(self, positions: np.ndarray, merged_id: int) -> None:
        right_positions = self.next[positions]
        self.symbols[positions], self.symbols[right_positions] = merged_id, -1
        self.next[positions] = next_positions = self.next[right_positions]
        non_final_positions = positions[next_positions >= 0]
        self.previous[next_positions[next_positions >= 0]] = non_final_positions
        prev_positions = self.previous[positions]
        self._add_pairs(
            np.concatenate((prev_positions[prev_positions >= 0], non_final_positions))
        )

    def _add_pairs(self, positions: np.ndarray) -> None:
        ranks = self.merges.ranks_of(
            self.symbols[positions], self.symbols[self.next[positions]]
        )
        order = ranks.argsort()
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank >= 0:
                if rank not in self.positions:
                    heapq.heappush(self.active, rank)
                self.positions[rank].append(positions[start:end])

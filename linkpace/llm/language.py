"""Language identification for mixed-language text.

A word's script determines its candidate languages, which are scored with naive Bayes on character n-grams. Viterbi
decoding over the words of a text, with a penalty for each language switch, then labels the text's spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    get,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from linkpace.llm.arrays import (
    BLOCK_BYTES,
    to_binary_array,
    iter_blocks,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
    run_start_mask,
    with_arrow_columns,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The main code point ranges of each script. All other letters are grouped into one fallback script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x036F),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3006), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_COMBINING_MARK_FLAG = 0x80

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 17
_NUM_SLOTS = 2**_SLOT_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A language uses a script if at least this fraction of its letters belongs to that script.
_MIN_SCRIPT_FRACTION = 0.02

# Cap on one word's evidence against a language, in nats, so a name or a typo cannot start a span.
_MAX_WORD_LOG_RATIO = 8.0
_EXCLUDED_SCORE = -1e4

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages, most frequent first, with each one's hashed n-gram log probabilities and scripts."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray


def train_language_model(
    docs: DataFrame, docs_per_language: int = 5_000
) -> LanguageModel:
    """Fit a model on the full text of about `docs_per_language` documents per `lang`, sampled by `doc_id` hash.

    Rows with a null `lang` or `text` are ignored, and languages with no letters in the sample are dropped.
    """
    labelled_df = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    doc_counts = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang holds more than {MAX_LANGUAGES} different values"
        )
    counts = np.zeros((len(doc_counts), _NUM_SLOTS + _NUM_SCRIPTS))
    if doc_counts:
        lang_id = (
            array_position(lit([lang for lang, _ in doc_counts]), col("lang")).cast(
                "int"
            )
            - 1
        )
        sample_bucket = pmod(
            xxhash64("doc_id"), get(lit([count for _, count in doc_counts]), lang_id)
        )
        sample_df = labelled_df.filter(sample_bucket < docs_per_language).select(
            lang_id.alias("language"), make_valid_utf8("text")
        )
        table = _build_script_table()
        features_df = sample_df.mapInArrow(
            lambda batches: _count_features(batches, table),
            "language int, slot long, n double",
        )
        totals = features_df.groupBy("language", "slot").sum("n").toArrow()
        counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    trained_ids = np.flatnonzero(counts.any(axis=1))
    ngram_counts = counts[trained_ids, :_NUM_SLOTS]
    letter_counts = counts[trained_ids, _NUM_SLOTS:]
    # Interpolate with the uniform distribution so that smoothing does not depend on a language's sample size.
    probabilities = (
        0.99 * ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
        + 0.01 / _NUM_SLOTS
    )
    probabilities[:, 0] = 1
    written_in = letter_counts >= _MIN_SCRIPT_FRACTION * letter_counts.sum(
        axis=1, keepdims=True
    )
    return LanguageModel(
        [doc_counts[i].lang for i in trained_ids],
        np.log(probabilities).astype(np.float32),
        written_in,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` to each row, based only on its full `text`.

    `spans` are single-language segments, given as zero-based, end-exclusive character offsets. A span in a script
    that no trained language uses is `und`. `lang_pred` is the trained language whose spans contain the most letters,
    weighting each span by its probability, and `score` is that weighted count as a fraction of all letters. Ties go
    to the more frequent language. The result is `und` with score 0 if the text is null or has no letters, or if the
    model has no languages. Every row is scored, including duplicates. Existing output columns are overwritten.
    """
    table = _build_script_table()
    block_bytes = BLOCK_BYTES * 8 // max(8, len(model.languages))
    return with_arrow_columns(
        docs,
        make_valid_utf8("text"),
        _RESULT_SCHEMA,
        lambda texts: _predict_languages(texts, table, model, switch_penalty),
        block_bytes,
    )


def _build_script_table() -> np.ndarray:
    """Build a lookup table from code point to script id.

    Combining marks also have `_COMBINING_MARK_FLAG` set. Anything other than a letter or mark maps to 0.
    """
    script_ids = np.full(0x110000, _NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    characters = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "replace")
    )
    table = np.zeros_like(script_ids)
    for pattern, flag in ((r"\p{L}+", 0), (r"\p{M}+", _COMBINING_MARK_FLAG)):
        for match in regex.finditer(pattern, characters):
            table[slice(*match.span())] = script_ids[slice(*match.span())] | flag
    return table


class _WordBatch:
    """A block of texts tokenized into words: lower-cased runs of letters and marks in a single script."""

    def __init__(self, texts: pa.Array, table: np.ndarray):
        texts = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        text_starts = np.concatenate(
            ([0], np.cumsum(pc.utf8_length(texts).to_numpy() + 1))
        )
        code_points = np.frombuffer(
            "".join(f"{text}\n" for text in texts.to_pylist()).encode("utf-32-le"),
            "<u4",
        )
        char_classes = table[code_points]
        script_ids = char_classes & (_COMBINING_MARK_FLAG - 1)
        run_starts = np.flatnonzero(run_start_mask(script_ids))
        word_runs = np.flatnonzero(
            (script_ids[run_starts] > 0)
            & (np.minimum.reduceat(char_classes, run_starts) < _COMBINING_MARK_FLAG)
        )
        encoded = (
            to_binary_array(code_points, run_starts).take(word_runs).dictionary_encode()
        )
        data, offsets = flatten_bytes(encoded.dictionary)

        self.bounds = np.searchsorted(run_starts[word_runs], text_starts)
        self.text = offsets_to_segment_ids(self.bounds)
        self.start = run_starts[word_runs] - text_starts[self.text]
        self.length = run_starts[word_runs + 1] - run_starts[word_runs]
        self.form = encoded.indices.to_numpy()
        self.form_codes = data.view("<u4")
        self.form_bounds = offsets // 4
        self.form_script = table[self.form_codes[self.form_bounds[:-1]]] & (
            _COMBINING_MARK_FLAG - 1
        )

    def gram_slots(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """Hash the n-grams of the distinct word forms, each padded at both ends.

        Return the form id at each position and, for each n-gram length, the hash slot at each position. An n-gram
        that would run past the end of its form gets slot 0, which does not affect scores.
        """
        offsets = self.form_bounds + 2 * np.arange(len(self.form_bounds))
        form_ids = offsets_to_segment_ids(offsets)
        padded = np.zeros(offsets[-1] + _MAX_NGRAM_LENGTH, np.uint32)
        padded[
            np.arange(len(self.form_codes))
            + 2 * offsets_to_segment_ids(self.form_bounds)
            + 1
        ] = self.form_codes
        remaining_chars = offsets[1:][form_ids] - np.arange(len(form_ids))
        hashes = np.ones(len(form_ids), np.uint32)
        slots = []
        for n in range(_MAX_NGRAM_LENGTH):
            hashes = (hashes + padded[n : n + len(form_ids)]) * _HASH_MULTIPLIER
            slots.append((hashes >> (32 - _SLOT_BITS)) * (remaining_chars > n))
        return form_ids, slots


def _count_features(
    batches: Iterator[pa.RecordBatch], table: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield n-gram slot counts per batch and language, with per-script letter counts in the trailing slots."""
    for batch in batches:
        for lang_id in batch[0].unique().to_pylist():
            counts = np.zeros(_NUM_SLOTS + _NUM_SCRIPTS)
            for texts in iter_blocks(
                batch[1].filter(pc.equal(batch[0], lang_id)), BLOCK_BYTES
            ):
                words = _WordBatch(texts, table)
                form_ids, slots = words.gram_slots()
                form_counts = np.bincount(words.form)[form_ids]
                counts[1:_NUM_SLOTS] += sum(
                    np.bincount(slot, form_counts, _NUM_SLOTS) for slot in slots
                )[1:]
                counts[_NUM_SLOTS:] += np.bincount(
                    words.form_script[words.form], words.length, _NUM_SCRIPTS
                )
            nonzero_slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "language": np.full(len(nonzero_slots), lang_id, np.int32),
                    "slot": nonzero_slots,
                    "n": counts[nonzero_slots],
                }
            )


def _score_words(words: _WordBatch, model: LanguageModel) -> np.ndarray:
    """Return each word's log likelihoods relative to its best-scoring language.

    The result has one row per language and a final row for unknown scripts.
    """
    form_ids, slots = words.gram_slots()
    allowed = model.written_in[:, words.form_script]
    allowed = np.vstack((allowed, ~allowed.any(axis=0)))
    scores = np.zeros(allowed.shape, np.float32)
    for lang_id in np.flatnonzero(allowed[:-1].any(axis=1)):
        position_scores = sum(model.log_probabilities[lang_id][slot] for slot in slots)
        # Each letter appears in n-grams of every length, so normalize the sum to avoid overcounting.
        scores[lang_id] = np.bincount(form_ids, position_scores) / _MAX_NGRAM_LENGTH
    scores -= np.where(allowed, scores, -np.inf).max(axis=0)
    return np.where(
        allowed, np.maximum(scores, -_MAX_WORD_LOG_RATIO), _EXCLUDED_SCORE
    ).take(words.form, axis=1)


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return each word's state on the best path through its text. Each step is vectorized across all texts."""
    lengths = np.diff(offsets)
    text_starts = offsets[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
    steps = range(1, lengths.max())
    path_scores = scores.copy()
    for step in steps:
        positions = text_starts[: active_counts[step]] + step
        prev_scores = path_scores.take(positions - 1, axis=1)
        path_scores[:, positions] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )
    states = path_scores.argmax(axis=0)
    self_transitions = path_scores >= path_scores.max(axis=0) - switch_penalty
    for step in reversed(steps):
        positions = text_starts[: active_counts[step]] + (step - 1)
        next_states = states[positions + 1]
        states[positions] = np.where(
            self_transitions[next_states, positions], next_states, states[positions]
        )
    return states


def _predict_languages(
    texts: pa.Array, table: np.ndarray, model: LanguageModel, switch_penalty: float
) -> list[pa.Array]:
    words = _WordBatch(texts, table)
    scores = _score_words(words, model)
    states = viterbi_decode(scores, words.bounds, switch_penalty)
    is_span_start = run_start_mask(states) | run_start_mask(words.text)
    first_words = np.flatnonzero(is_span_start)
    last_words = np.flatnonzero(np.roll(is_span_start, -1))
    span_states = states[first_words]
    text_ids = words.text[first_words]

    span_scores = np.add.reduceat(scores, first_words, axis=1, dtype=np.float64)
    likelihoods = np.exp(span_scores - span_scores.max(axis=0))
    span_probabilities = likelihoods[
        span_states, np.arange(len(first_words))
    ] / likelihoods.sum(axis=0)
    weighted_counts = np.zeros((len(texts), len(scores)))
    np.add.at(
        weighted_counts,
        (text_ids, span_states),
        span_probabilities * np.add.reduceat(words.length, first_words),
    )
    weighted_counts[:, -1] = 0
    letter_counts = np.bincount(words.text, words.length, len(texts))

    labels = pa.array([*model.languages, UNDETERMINED])
    span_fields = [
        words.start[first_words],
        words.start[last_words] + words.length[last_words],
        labels.take(span_states),
    ]
    return [
        labels.take(
            np.where(
                letter_counts > 0, weighted_counts.argmax(axis=1), len(model.languages)
            )
        ),
        pa.array(weighted_counts.max(axis=1) / np.maximum(letter_counts, 1)),
        to_list_array(
            pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"]),
            np.searchsorted(first_words, words.bounds),
        ),
    ]

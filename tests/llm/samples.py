"""Synthetic documents and vectors, and in-memory reference implementations for verifying results."""

import random
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>, label int"

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 16,
    [None] + [1.0] * 15,
    [float("nan")] * 16,
    [float("inf")] + [1.0] * 15,
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with three partitions. Rows may omit trailing columns."""
    return frame(spark, DOCUMENT_SCHEMA, rows).repartition(3)


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, EMBEDDING_SCHEMA, rows).repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column `a.b` and columns with the given names, all set to the literal 'mine'."""
    return df.withColumns({name: lit("mine") for name in ("a.b", *names)})


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words with a skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        replacements = (
            [f"x{rng.randrange(999)}"],
            [words[index], "y"],
            [] if index else words[:1],
        )
        words[index : index + 1] = rng.choice(replacements)
    return words


def generate_nearby_vector(
    rng: np.random.Generator, centre: np.ndarray, distance: float
) -> np.ndarray:
    """Generate a random vector at approximately `distance` from the normalised `centre`."""
    offset = rng.normal(size=len(centre))
    return (
        centre / np.linalg.norm(centre) + distance * offset / np.linalg.norm(offset)
    ).astype(np.float32)


def find_connected_components(
    ids: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using `links` as the edges."""
    components = {node: {node} for node in ids}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

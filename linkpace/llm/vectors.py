"""Utilities for working with embeddings as Spark DataFrames and NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, struct, xxhash64

from linkpace.llm.arrays import flatten_lists

_VALID_VECTOR_SQL = "forall(embedding, x -> nvl(abs(x) < double('inf'), false)) AND exists(embedding, x -> x != 0)"


def select_valid_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per `vec_id` with its `embedding`, its number of `dimensions` and `extra_cols`.

    Drops null ids and vectors that are null, empty, all zero or contain a null or non-finite component. The
    remaining rows are deduplicated by id, keeping the maximum by `embedding` and then `extra_cols`.
    """
    valid_vectors = embeddings.filter(f"vec_id IS NOT NULL AND {_VALID_VECTOR_SQL}")
    deduplicated = valid_vectors.groupBy(
        col("vec_id").cast("long").alias("vec_id")
    ).agg(F.max(struct("embedding", *extra_cols)).alias("row"))
    return deduplicated.select("vec_id", "row.*").withColumn(
        "dimensions", size("embedding")
    )


def sample_vectors(vectors: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample up to `max_rows` vectors by hashing their ids."""
    id_hash = xxhash64(lit(seed), "vec_id")
    # Downsample first so that each task does not emit `max_rows` candidates of its own.
    num_buckets = max(1, vectors.count() // (2 * max_rows + 100))
    return (
        vectors.filter(pmod(id_hash, lit(num_buckets)) == 0)
        .orderBy(id_hash, "vec_id")
        .limit(max_rows)
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one vector per row."""
    return flatten_lists(embeddings)[0].astype(np.float64).reshape(len(embeddings), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow on very large components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)

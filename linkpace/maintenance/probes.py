"""Probe fleet sampling: a deterministic sample of platoons with their full trajectories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, pmod, when, xxhash64

from linkpace.functions.numeric import is_finite

_HASH_BUCKETS = 2**32


def sample_probes(log: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all rows for about `fraction` of the platoons, sampled by a hash of name and `seed` to avoid a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"share must be from 0 to 1, not {fraction!r}")
    hash_bucket = pmod(xxhash64(lit(seed).cast("bigint"), "name"), lit(_HASH_BUCKETS))
    return log.filter(isnotnull("name") & (hash_bucket < fraction * _HASH_BUCKETS))


def probe_coverage(sample: DataFrame) -> DataFrame:
    """Return the row count and the first and last finite time for each sampled platoon."""
    finite_t = when(is_finite("t"), col("t"))
    return sample.groupBy("name").agg(
        expr("count(*) AS row_count"),
        F.min(finite_t).alias("first_t"),
        F.max(finite_t).alias("last_t"),
    )

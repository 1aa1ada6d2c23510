"""SparkSession setup and configuration tuned for these jobs.

The library's results do not depend on these settings, so any other session also works.
"""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

COMMON_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches repeatedly generate the same code; cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if `local_cores` is set and on the spark-submit master otherwise."""
    local_conf = {
        "spark.master": f"local[{local_cores}]",
        SHUFFLE_PARTITIONS: str(local_cores),
        "spark.ui.showConsoleProgress": "false",
        # Every sort and aggregation first zeroes a memory page, and the default size is excessive for small inputs.
        "spark.buffer.pageSize": "2m",
    }
    conf = {
        **COMMON_SPARK_CONF,
        **(local_conf if local_cores else {}),
        **(settings or {}),
    }
    return SparkSession.builder.appName("linkpace").config(map=conf).getOrCreate()


def on_one_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently, based on the default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

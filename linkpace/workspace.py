"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from linkpace.session import on_one_machine
from linkpace.sources.folders import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder that lasts until it ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not on_one_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = f"file://{tempfile.mkdtemp(prefix='linkpace-')}"
    Folder(spark, temp_dir).remove_on_exit()
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/linkpace-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate its lineage. Use this for state in iterative algorithms."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a temporary Parquet table and read it back. The table is deleted when the application exits.

    Use this for results with multiple consumers: each benefits from column pruning, and Spark has accurate
    size statistics when choosing a join strategy.
    """
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(folder.path)
    folder.remove_on_exit()
    return spark.read.schema(rows.schema).parquet(folder.path)

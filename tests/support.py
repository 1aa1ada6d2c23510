"""Helpers for building small inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkpace import schemas
from linkpace.functions.codec import decode_positions
from linkpace.operators.skew import MIN_HOT_ROWS_CONF
from linkpace.sources.topics import EARLIEST, CaptureTopic
from linkpace.streaming.control import Schedule

NAN = float("nan")
INF = float("inf")

TABLES = (
    "trajectory_log",
    "position_messages",
    "road_nodes",
    "road_links",
    "demand_slots",
    "lookup_requests",
)

# Takes the paths meant for large data: nothing is broadcast by size, and hot keys are split.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 6,
    MIN_HOT_ROWS_CONF: 0,
}

_READING_DEFAULTS = {
    "name": "a",
    "dn": 5,
    "orig": "A",
    "dest": "B",
    "t": 0,
    "link": "AB",
    "x": 0,
    "s": -1,
    "v": 10,
}
_ROAD_DEFAULTS = {
    "length": 100,
    "free_flow_speed": 20,
    "jam_density": 0.2,
    "number_of_lanes": 1,
    "signal_group": 0,
}


def make_arrow_table(schema: str, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """An Arrow table from tuples or dicts, with the types of a Spark schema."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def frame(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    """A DataFrame from tuples or dicts. It goes through Arrow, which needs no Python workers."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_reading(**fields) -> dict:
    """A position record; fields that are not given have harmless values."""
    return _READING_DEFAULTS | fields


def make_road(start: str, end: str, **fields) -> dict:
    """A road link from `start` to `end`."""
    return (
        {"link": start + end, "start_node": start, "end_node": end}
        | _ROAD_DEFAULTS
        | fields
    )


def make_log_df(spark: SparkSession, readings: Iterable[Mapping]) -> DataFrame:
    return frame(spark, schemas.POSITION_SCHEMA, readings)


def make_links_df(spark: SparkSession, roads: Iterable[Mapping]) -> DataFrame:
    return frame(spark, schemas.ROAD_LINK_SCHEMA, roads)


def make_nodes_df(
    spark: SparkSession, names: Iterable[str], **plans: list
) -> DataFrame:
    return frame(
        spark,
        schemas.ROAD_NODE_SCHEMA,
        [(name, 0, 0, plans.get(name)) for name in names],
    )


def make_messages_df(
    spark: SparkSession, bodies: Iterable[Mapping | bytes | None], first_offset: int = 0
) -> DataFrame:
    """Messages of one partition, arriving one second apart. A dict is sent as JSON, bytes as they are."""
    start = datetime(2025, 3, 10, 8, tzinfo=UTC)
    values = [
        json.dumps(body).encode() if isinstance(body, Mapping) else body
        for body in bodies
    ]
    rows = [
        (n, 0, start + timedelta(seconds=n), value)
        for n, value in enumerate(values, first_offset)
    ]
    return frame(spark, schemas.MESSAGE_SCHEMA, rows)


class Feed:
    """Sends one batch at a time to a live table, restarting its query for each."""

    def __init__(self, spark, folder, keep_table, keep=()):
        self.spark = spark
        self.folder = folder
        self.keep_table = keep_table
        self.keep = keep
        self.topic = CaptureTopic(spark, folder / "topic")
        self.sent = 0
        self.live = None

    def start(self, every_seconds=None):
        schedule = Schedule(str(self.folder / "checkpoint"), every_seconds)
        records = decode_positions(
            self.topic.read_stream(schedule.checkpoint, EARLIEST), keep=self.keep
        )
        self.live = self.keep_table(
            records, path=str(self.folder / "table"), schedule=schedule
        )
        return self.live

    def send(self, *bodies):
        self.topic.publish(make_messages_df(self.spark, bodies, self.sent))
        self.sent += len(bodies)
        return self.start().final()

    def repeat_last_batch(self):
        commits = self.folder / "checkpoint" / "commits"
        last = max(
            int(path.name) for path in commits.glob("[0-9]*") if path.name.isdigit()
        )
        for path in (commits / str(last), commits / f".{last}.crc"):
            path.unlink(missing_ok=True)
        return self.start().final()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with a view for each table of a data set."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def run_jobs_concurrently(
    spark: SparkSession, jobs: Iterable[Callable], data_dir: str
) -> dict[str, Future]:
    """Each job's computed result, by name. On small inputs a job is mostly planning, which uses one core."""

    def compute(job: Callable) -> DataFrame:
        result = job(spark, data_dir)
        result.collect()
        return result

    with ThreadPoolExecutor(5) as pool:
        return {job.__name__: pool.submit(compute, job) for job in jobs}


def get_physical_plan(result: DataFrame) -> str:
    """The physical plan as text."""
    with redirect_stdout(StringIO()) as text:
        result.explain("formatted")
    return text.getvalue()


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Both hold the same rows in any order. NaN equals NaN, and floats may differ in their last digits."""
    left, right = (
        sorted(
            map(_plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(left, right) if not _same(*pair)]
    assert (
        len(left) == len(right) and not mismatches
    ), f"{len(left)} rows against {len(right)} expected; first differences: {mismatches[:2]}"


def _plain(value):
    if isinstance(value, Mapping):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, tuple | list) else value


def _sort_key(value):
    if isinstance(value, tuple):
        return 0, [_sort_key(item) for item in value]
    if value is None or value != value:
        return 1, value is None
    return 0, float(f"{value:.9g}") if isinstance(value, float) else value


def _same(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            left != left and right != right
        )
    return left == right

"""JSON Lines export of the full link summary for non-Spark clients."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, from_json, inline, lit

from linkpace.functions.codec import to_json_line
from linkpace.operators.ranking import with_row_number
from linkpace.serving.lookups import query_summary
from linkpace.sources.folders import Folder
from linkpace.sources.store import TableReader

_SPEED_COLUMNS = ("average_speed", "min_speed", "max_speed")
_LINE_SCHEMA = "link string, average_speed double, min_speed double, max_speed double, vehicle_records bigint"
_COUNT_FILE = "_count"


def encode_summary_json(store: TableReader) -> DataFrame:
    """Serialize the summary to one JSON `value` per link, fastest first."""
    return query_summary(store).select(
        to_json_line(
            ["link", *_SPEED_COLUMNS, "vehicle_records"], _SPEED_COLUMNS
        ).alias("value")
    )


def export_summary(store: TableReader, output_dir: Folder) -> int:
    """Write the summary as JSON Lines, preserving order across files, and return the line count.

    `output_dir` must not exist. The line count is also written to a `_count` file as the final step.
    """
    if output_dir.exists():
        raise FileExistsError(f"{output_dir.path} exists already; choose a new folder")
    encode_summary_json(store).write.text(output_dir.path)
    line_count = output_dir.spark.read.text(output_dir.path).count()
    output_dir.write_text(_COUNT_FILE, str(line_count))
    return line_count


def read_exported_summary(export_dir: Folder) -> DataFrame:
    """Read an export, returning each line's `position`, raw `value` and parsed fields, plus the reported `count`."""
    lines = export_dir.spark.read.text(export_dir.path).selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS row",
        "value",
    )
    reported_count = (
        lit(int(export_dir.read_text(_COUNT_FILE))).cast("long").alias("count")
    )
    parsed_fields = inline(array(from_json("value", _LINE_SCHEMA)))
    return with_row_number(lines, lines.columns[:3]).select(
        "position", "value", parsed_fields, reported_count
    )

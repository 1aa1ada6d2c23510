"""Audits of captured messages. Topic partitions can be very large, so they are never sorted in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from linkpace.functions.codec import decode_positions, decode_payload, with_json_object
from linkpace.functions.numeric import bucket_start, is_finite
from linkpace.operators.sequences import OrderedGroups
from linkpace.schemas import POSITION_FIELDS

LATENESS_BOUNDS = (0, 10, 30, 60, 300, 900)

_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Infers the JSON type of a value in `profile_field_types`, where only strings start with "s".
_JSON_TYPE_EXPR = """
    CASE left(value, 1)
        WHEN 's' THEN 'string'
        WHEN '{' THEN 'object'
        WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        ELSE CASE WHEN value IS NULL THEN 'null' WHEN value RLIKE '^-?[0-9]+$' THEN 'integer' ELSE 'float' END
    END"""


def audit_partitions(messages: DataFrame) -> DataFrame:
    """Report volume, offset gaps and duplicate payloads per topic partition, without decoding messages."""
    stats = _compute_volume_and_offset_stats(messages).join(
        _count_first_seen_bodies(messages), "msg_partition", "left"
    )
    return stats.selectExpr(
        "msg_partition",
        "messages",
        "total_bytes",
        "first_offset",
        "last_offset",
        "last_offset - first_offset - (messages - 1) AS missing_offsets",
        "offset_runs - 1 AS gap_count",
        "bodies - coalesce(originals, 0) AS resent",
    )


def _compute_volume_and_offset_stats(messages: DataFrame) -> DataFrame:
    """Compute each partition's volume and number of contiguous offset ranges, without sorting.

    Offsets are packed into a bitmap, 32 per word in bits 1 to 32; bit 0 carries over the previous word's last offset.
    A range starts at every set bit whose next lower bit is clear.
    """
    offset_bit = "struct(shiftright(msg_offset, 5) AS word, int(msg_offset & 31) + 1 AS bit, octet_length(value) AS bytes)"
    carry_bit = "struct(shiftright(msg_offset, 5) + 1 AS word, 0 AS bit, 0 AS bytes)"
    bit_positions = f"inline(if((msg_offset & 31) = 31, array({offset_bit}, {carry_bit}), array({offset_bit})))"
    bitmap_words = (
        messages.selectExpr("msg_partition", "msg_offset", bit_positions)
        .groupBy("msg_partition", "word")
        .agg(
            expr("bit_or(shiftleft(1L, bit)) AS bits"),
            expr("count_if(bytes > 0) AS bodies"),
            expr("sum(bytes) AS word_bytes"),
            expr("min(msg_offset) AS first_offset"),
            expr("max(msg_offset) AS last_offset"),
        )
    )
    return bitmap_words.groupBy("msg_partition").agg(
        expr("sum(bit_count(shiftright(bits, 1))) AS messages"),
        expr("sum(bit_count(shiftright(bits, 1) & ~bits)) AS offset_runs"),
        expr("sum(bodies) AS bodies"),
        expr("coalesce(sum(word_bytes), 0) AS total_bytes"),
        expr("min(first_offset) AS first_offset"),
        expr("max(last_offset) AS last_offset"),
    )


def _count_first_seen_bodies(messages: DataFrame) -> DataFrame:
    """Count distinct payloads, attributing each to the partition where it first arrived.

    Payloads are deduplicated by SHA-256 digest, so the shuffle key is 32 bytes regardless of payload size.
    """
    return (
        messages.filter("octet_length(value) > 0")
        .groupBy(unhex(sha2("value", 256)))
        .agg(F.min(struct("arrived_at", "msg_partition")).alias("first"))
        .groupBy("first.msg_partition")
        .agg(expr("count(*) AS originals"))
    )


def compute_throughput(messages: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Compute topic throughput and partition skew per `window_seconds` of broker time."""
    return (
        messages.groupBy(
            bucket_start("unix_seconds(arrived_at)", window_seconds).alias(
                "epoch_start"
            ),
            "msg_partition",
        )
        .agg(expr("count(*) AS received"), expr("sum(octet_length(value)) AS bytes"))
        .groupBy("epoch_start")
        .agg(
            expr("sum(received) AS messages"),
            expr("coalesce(sum(bytes), 0) AS total_bytes"),
            expr("count(*) AS active_partitions"),
            expr("max(received) / sum(received) AS busiest_share"),
        )
    )


def profile_lateness(
    messages: DataFrame, bounds: Sequence[int] = LATENESS_BOUNDS
) -> DataFrame:
    """For each partition and bound, count records whose event time `t` lags the running max by more than the bound."""
    records = decode_positions(
        messages, ("t",), keep=("msg_partition", "msg_offset")
    ).filter(is_finite("t"))
    # Offsets are unique within a partition, so a block holds at most 65,536 records.
    by_offset = OrderedGroups.in_blocks(
        records, ["msg_partition"], ["msg_offset"], "shiftright(msg_offset, 16)"
    )
    late_counts = [
        expr(
            f"struct({bound} AS bound, count_if(newest_t - t > {bound}) AS late_records)"
        )
        for bound in bounds
    ]
    return (
        by_offset.running("newest_t", "max", "t")
        .rows.groupBy("msg_partition")
        .agg(expr("count(*) AS records"), array(*late_counts).alias("late"))
        .select("msg_partition", "records", inline("late"))
        .selectExpr(
            "msg_partition",
            "bound",
            "records",
            "late_records",
            "late_records / records AS late_share",
        )
    )


def profile_field_types(messages: DataFrame) -> DataFrame:
    """Count parseable messages by top-level field and JSON type.

    Parsing into a string map makes `"5"` and `5` indistinguishable, so every JSON string, including field names,
    is first prefixed with "s". If an object has duplicate keys, only the last value is counted.
    """
    prefixed_json = regexp_replace(decode_payload(), _JSON_STRING_PATTERN, '"s$1')
    return (
        with_json_object(messages, prefixed_json, "map<string, string>")
        .selectExpr("record", "map_keys(record) AS names")
        .selectExpr(
            "record",
            "if(size(array_distinct(names)) < size(names), reverse(names), NULL) AS last_first",
        )
        .selectExpr("last_first", "posexplode(record)")
        .filter(
            "last_first IS NULL OR pos = size(last_first) - array_position(last_first, key)"
        )
        .groupBy("key", expr(f"{_JSON_TYPE_EXPR} AS json_type"))
        .agg(expr("count(*) AS messages"))
        .selectExpr("substr(key, 2) AS field", "json_type", "messages")
        .withColumn("in_schema", col("field").isin(*POSITION_FIELDS))
    )

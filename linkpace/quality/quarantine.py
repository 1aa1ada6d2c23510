"""Message validation and quarantine of invalid messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, when

from linkpace.functions.codec import flatten_record, parse_positions
from linkpace.functions.numeric import is_finite
from linkpace.schemas import ARRIVAL_ORDER, POSITION_FIELDS
from linkpace.sources.tables import VersionedTable


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the decoded `record` and a `reason` column naming the first failed check (null for valid messages)."""
    rejection_reason = (
        when(expr("value IS NULL OR octet_length(value) = 0"), "empty")
        .when(isnull("record"), "malformed")
        .when(~is_finite("record.t").eqNullSafe(True), "bad_time")
        .when(isnull("record.link"), "no_link")
        .when(~is_finite("record.v").eqNullSafe(True), "bad_speed")
    )
    return parse_positions(messages).withColumn("reason", rejection_reason)


class ValidatedMessages:
    """A table of validated messages, partitioned into `verdict=accepted` and `verdict=quarantined`.

    Both partitions are written in one pass and published by a single rename, so every message is in exactly one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def write(self, messages: DataFrame) -> None:
        """Validate `messages` and overwrite both partitions with the results."""
        validated = validate_messages(messages).selectExpr(
            "if(reason IS NULL, record, NULL) AS record",
            *ARRIVAL_ORDER,
            "if(reason IS NULL, NULL, value) AS value",
            "reason",
            "if(reason IS NULL, 'accepted', 'quarantined') AS verdict",
        )
        self.table.replace(
            flatten_record(validated, keep=tuple(validated.columns[1:])),
            partition_by=["verdict"],
        )

    def accepted(self) -> DataFrame:
        """Return the decoded records of the valid messages."""
        return self.table.read().filter("verdict = 'accepted'").select(*POSITION_FIELDS)

    def quarantined(self) -> DataFrame:
        """Return the rejected messages with their raw payload and rejection `reason`."""
        return (
            self.table.read()
            .filter("verdict = 'quarantined'")
            .select(*ARRIVAL_ORDER, "value", "reason")
        )

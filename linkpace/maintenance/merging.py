"""Merge incremental loads into stored tables. Loads whose id has already been applied are skipped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from linkpace.functions.codec import decode_positions
from linkpace.functions.measures import (
    merge_partial_aggregates,
    finalize_speed_aggregates,
)
from linkpace.operators.positions import filter_valid_platoon_records
from linkpace.operators.speed_stats import window_totals
from linkpace.schemas import ARRIVAL_ORDER, POSITION_FIELDS, WINDOW_KEY
from linkpace.sources.tables import SlicedTable


def merge_run(records: DataFrame, run_id: str, path: str) -> DataFrame:
    """Merge a run's records into the window statistics at `path`, and return the statistics over all runs.

    `action` records how this run's merge affected each group: 'inserted', 'updated' or 'kept'.
    """
    action = expr(
        "CASE WHEN every(is_new) THEN 'inserted' WHEN any(is_new) THEN 'updated' ELSE 'kept' END"
    )

    def merge_totals(totals: DataFrame) -> DataFrame:
        merged = totals.groupBy(*WINDOW_KEY).agg(
            *merge_partial_aggregates(), action.alias("action")
        )
        return merged.withColumn("written_by", lit(run_id))

    stored = SlicedTable(records.sparkSession, path, "window_start").merge(
        run_id, window_totals(records), merge_totals
    )
    run_action = when(col("written_by") == run_id, col("action")).otherwise("kept")
    return stored.select(
        *WINDOW_KEY, *finalize_speed_aggregates(), run_action.alias("action")
    )


def upsert_messages(messages: DataFrame, load_id: str, path: str) -> DataFrame:
    """Upsert messages into the table at `path`, keyed by platoon and timestep, and return the table.

    The latest message by arrival order replaces the whole row, and `versions` counts all messages for the key.
    The arrival order is stored with each row, so loads can be applied in any order.
    """
    value_cols = [field for field in POSITION_FIELDS if field not in ("name", "t")]
    records = filter_valid_platoon_records(
        decode_positions(messages, keep=ARRIVAL_ORDER)
    ).withColumn("versions", expr("1L"))

    def get_latest_records(df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*ARRIVAL_ORDER, *value_cols)).alias("winner")
        merged = df.groupBy("name", "t").agg(
            latest_record, expr("sum(versions) AS versions")
        )
        return merged.select("name", "t", "winner.*", "versions")

    stored = SlicedTable(messages.sparkSession, path, "t").merge(
        load_id, records, get_latest_records
    )
    return stored.select(*POSITION_FIELDS, "versions")

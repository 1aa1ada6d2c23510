"""Streaming incident detection: sustained slowdowns and blockages relative to a recorded baseline run.

Stopped platoons emit no records, so a blocked link appears silent while traffic is expected on it. Several checks
limit false positives. Speeds in red-light queues are excluded. Each window is compared with the baseline at the same
time, which accounts for rush hours and low-traffic links. A window counts as silent only if the stream has advanced
past it and the rest of the network reported data. Finally, an incident must span a minimum number of windows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, least, when

from linkpace.functions.numeric import is_finite_positive, time_bucket
from linkpace.operators.skew import lookup_join
from linkpace.operators.time_spans import build_time_range_filter
from linkpace.schemas import WINDOW_KEY
from linkpace.sources.tables import Changelog
from linkpace.streaming.alerts import get_alert_updates
from linkpace.streaming.control import LiveTable, Schedule, append_and_compact
from linkpace.traffic.congestion import with_episode_start
from linkpace.traffic.signals import TIMING_FIELDS, is_green, get_signalled_approaches
from linkpace.workspace import checkpoint, materialize

INCIDENT_FIELDS = ("t", "link", "x", "v")

_TOTAL_COLUMNS = ("records", "free_records", "speed_sum")
_OBSERVATION_SCHEMA = "window_start bigint, link string, records bigint, free_records bigint, speed_sum double"
_ALERT_SCHEMA = (
    "window_start bigint, link string, records bigint, speed double, expected_speed double, "
    "expected_platoons double, silent boolean, raised boolean"
)


@dataclass(frozen=True)
class IncidentDetector:
    """Incident detection settings. Call `watch` to start the detector."""

    # Window duration in seconds.
    width: int = 60
    # Number of baseline windows on each side used to smooth a window's expected values.
    smoothing: int = 2
    # Low speeds are attributed to a red light only within this distance of the stop line.
    queue_metres: float = 150.0
    # Speeds are capped at this multiple of free-flow speed, so that a spike cannot mask a slowdown.
    spike_limit: float = 1.0
    # A window is slow below this fraction of its expected speed, given enough records.
    slow_share: float = 0.5
    min_records: int = 3
    # Without baseline traffic near that time, a rush hour cannot be ruled out, so the expected speed falls
    # back to this fraction of the link's mean speed, or of its free-flow speed.
    unseen_share: float = 0.6
    # A window is silent below this fraction of its expected record count, given enough expected platoons.
    silent_share: float = 0.05
    min_platoons: float = 1.0
    # Assume a feed outage if the whole network reports less than this fraction of a window's expected records.
    feed_share: float = 0.1
    # Minimum number of slow or silent windows per incident, with gaps of at most `max_skipped` windows.
    min_windows: int = 3
    max_skipped: int = 1
    # A link is classified as blocked once this many expected platoons are missing, which rules out chance.
    missing_platoons: float = 20.0

    def watch(
        self,
        records: DataFrame,
        log: DataFrame,
        links: DataFrame,
        nodes: DataFrame,
        path: str,
        schedule: Schedule,
    ) -> LiveTable:
        """Build a baseline from `log` and write the anomalous windows of the `records` stream under `path`.

        Reading the result returns one row per incident: `link`, `start_t`, `end_t`, `kind` ('blocked' or 'slow'),
        the number of `slow_windows`, their `records`, `mean_speed` and `expected_speed`, and `severity` (the fraction
        of expected speed lost). Silent windows count as speed 0. Each micro-batch reads only nearby stored windows.
        """
        timings = get_signalled_approaches(links, nodes).select("link", *TIMING_FIELDS)
        link_attrs = materialize(
            links.select("link", "length", "free_flow_speed").join(
                timings, "link", "left"
            )
        )
        platoon_count = expr("count(DISTINCT name) AS platoons")
        historical_totals = materialize(
            self._by_window(self._moving(log), link_attrs, platoon_count)
        )
        baseline = materialize(
            self._smoothed(historical_totals).sortWithinPartitions("window_start")
        )
        mean_speeds = historical_totals.groupBy("link").agg(
            expr("avg(try_divide(speed_sum, free_records)) AS mean")
        )
        fallback_sql = (
            f"{self.unseen_share} * coalesce(mean, free_flow_speed) AS unseen_speed"
        )
        fallback_speeds = materialize(
            link_attrs.join(mean_speeds, "link", "left").selectExpr(
                "link", fallback_sql
            )
        )
        observed, alerts = (
            Changelog(
                records.sparkSession,
                f"{path}/{name}",
                schema,
                WINDOW_KEY,
                sort_by=["window_start"],
            )
            for name, schema in (
                ("observed", _OBSERVATION_SCHEMA),
                ("alerts", _ALERT_SCHEMA),
            )
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # Checkpointing lets the batch be measured, so skew handling also covers links hot only in the stream.
            batch = checkpoint(batch)
            batch_windows = checkpoint(batch.select("window_start").distinct())
            update_filter, context_filter = (
                build_time_range_filter(
                    batch_windows, "window_start", "window_start", n * self.width
                )
                for n in (1, 2)
            )
            if not observed.holds(batch_id):
                batch_totals = self._by_window(batch, link_attrs)
                stored_totals = observed.latest(
                    lambda df: df.filter(update_filter)
                ).join(batch_totals, list(WINDOW_KEY), "left_semi")
                totals = (
                    batch_totals.unionByName(stored_totals)
                    .groupBy(*WINDOW_KEY)
                    .agg(*[F.sum(c).alias(c) for c in _TOTAL_COLUMNS])
                )
                append_and_compact(observed, totals, batch_id)
            classified = self._judged(
                observed.latest(lambda df: df.filter(context_filter)),
                baseline.filter(context_filter),
                fallback_speeds,
            )
            append_and_compact(
                alerts,
                get_alert_updates(
                    classified.filter(update_filter), alerts, update_filter
                ),
                batch_id,
            )

        query = schedule.start(
            self._moving(records),
            "append",
            process_batch,
            output_exists=observed.last_batch_id() >= 0,
        )
        return LiveTable(
            query, lambda: self._incidents(alerts.latest().filter("raised"))
        )

    def _moving(self, records: DataFrame) -> DataFrame:
        windowed = records.filter(is_finite_positive("v")).select(
            "*", time_bucket(self.width)
        )
        return windowed.filter("window_start IS NOT NULL")

    def _by_window(
        self, moving_records: DataFrame, link_attrs: DataFrame, *extra_aggs: Column
    ) -> DataFrame:
        """Aggregate by window and link: total records, plus the count and speed sum excluding red-light queues."""
        is_queued = ~is_green() & expr(
            f"(length - x > {self.queue_metres}) IS NOT TRUE"
        )
        capped_speed = least("v", col("free_flow_speed") * self.spike_limit)
        return (
            lookup_join(moving_records, link_attrs, ["link"])
            .withColumn("speed", when(~is_queued.eqNullSafe(True), capped_speed))
            .groupBy(*WINDOW_KEY)
            .agg(
                expr("count(*) AS records"),
                expr("count(speed) AS free_records"),
                expr("sum(speed) AS speed_sum"),
                *extra_aggs,
            )
        )

    def _smoothed(self, historical_totals: DataFrame) -> DataFrame:
        """Smooth historical traffic with a triangular weighted moving average over neighbouring windows."""
        kernel_sql = (
            f"({self.smoothing + 1} - abs(shift)) / {(self.smoothing + 1) ** 2}"
        )
        weight_sql = f"{kernel_sql} * sqrt(free_records)"
        return (
            historical_totals.selectExpr(
                "*", f"explode(sequence(-{self.smoothing}, {self.smoothing})) AS shift"
            )
            .withColumn("speed", expr("try_divide(speed_sum, free_records)"))
            .groupBy(
                expr(f"window_start + shift * {self.width} AS window_start"), "link"
            )
            .agg(
                expr(
                    f"try_divide(sum(speed * {weight_sql}), sum({weight_sql})) AS normal_speed"
                ),
                expr(f"sum(records * {kernel_sql}) AS expected_records"),
                expr(f"sum(platoons * {kernel_sql}) AS expected_platoons"),
            )
        )

    def _judged(
        self, observed: DataFrame, baseline: DataFrame, fallback_speeds: DataFrame
    ) -> DataFrame:
        """Return every observed or expected window with its `silent` and `raised` flags.

        Each link's expected volume is scaled by `level`, the network-wide ratio of observed to baseline records.
        """
        windows = observed.join(baseline, list(WINDOW_KEY), "full").fillna(
            0, ["records", "free_records"]
        )
        network_totals = windows.groupBy("window_start").agg(
            expr("sum(records) AS sent"),
            expr("try_divide(sum(records), sum(expected_records)) AS level"),
        )
        elapsed_windows = network_totals.filter("sent > 0").selectExpr(
            f"window_start - {self.width} AS window_start"
        )
        healthy_feed_windows = network_totals.filter(
            col("level") >= self.feed_share
        ).join(elapsed_windows, "window_start", "left_semi")
        silent_sql = f"expected_platoons >= {self.min_platoons} AND records < {self.silent_share} * expected_records"
        slow_sql = f"free_records >= {self.min_records} AND speed < {self.slow_share} * expected_speed"
        return (
            windows.join(healthy_feed_windows, "window_start", "left")
            .join(fallback_speeds, "link")
            .withColumn("expected_speed", coalesce("normal_speed", "unseen_speed"))
            .withColumns(
                {
                    name: col(name) * col("level")
                    for name in ("expected_records", "expected_platoons")
                }
            )
            .withColumn("silent", expr(f"({silent_sql}) IS TRUE"))
            .withColumn(
                "speed", expr("if(silent, 0, try_divide(speed_sum, free_records))")
            )
            .withColumn("raised", expr(f"silent OR ({slow_sql}) IS TRUE"))
        )

    def _incidents(self, raised_alerts: DataFrame) -> DataFrame:
        blocked_sql = (
            f"sum(expected_platoons) FILTER (WHERE silent) >= {self.missing_platoons}"
        )
        slow_sql = f"count_if(NOT silent) >= {self.min_windows}"
        return (
            with_episode_start(raised_alerts, (self.max_skipped + 1) * self.width)
            .groupBy("link", "start_t")
            .agg(
                expr(f"max(window_start) + {self.width} AS end_t"),
                expr(
                    f"CASE WHEN {blocked_sql} THEN 'blocked' WHEN {slow_sql} THEN 'slow' END AS kind"
                ),
                expr("count(*) AS slow_windows"),
                expr("sum(records) AS records"),
                expr("avg(speed) AS mean_speed"),
                expr("avg(expected_speed) AS expected_speed"),
            )
            .filter(f"kind IS NOT NULL AND slow_windows >= {self.min_windows}")
            .withColumn("severity", expr("1 - try_divide(mean_speed, expected_speed)"))
        )

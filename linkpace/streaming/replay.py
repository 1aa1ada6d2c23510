"""Producer that replays a recorded log or captured messages to a topic in time order."""

import logging
import threading
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from linkpace.functions.codec import decode_positions, encode_positions
from linkpace.operators.positions import moving_counts, filter_moving, filter_replayable
from linkpace.operators.ranking import repartition_by_rank, with_weighted_row_numbers
from linkpace.sources.folders import Folder
from linkpace.sources.topics import RELEASE, Release, Topic

logger = logging.getLogger(__name__)

_THROUGH_STEP = "through_step"


@dataclass(frozen=True)
class ReplayResult:
    """The outcome of `replay_log`."""

    topic: Topic
    steps: DataFrame
    completed: bool

    def report(self) -> DataFrame:
        """Return every timestep in the log with `moving_count`, the number of its messages found on the topic."""
        counts_df = decode_positions(self.topic.read(), ("t",)).groupBy("t").count()
        return self.steps.join(counts_df, "t", "left").selectExpr(
            "t", "step_no", "coalesce(count, 0) AS moving_count"
        )


class ReplayProgress:
    """One session's view of a replay's saved progress, stored as one directory per release."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.steps_sent = max(folder.numbered(_THROUGH_STEP), default=0)
        latest_dir = folder / f"{_THROUGH_STEP}={self.steps_sent}"
        self.session_no = (
            int(latest_dir.read_text("_session")) + 1 if self.steps_sent else 1
        )

    def save(self, steps: Sequence[Row]) -> None:
        """Record that `steps` have been sent."""
        rows = (
            (
                step.t,
                step.step_no,
                self.session_no,
                _format_progress_line(step),
                step.copies,
            )
            for step in steps
        )
        with self.folder.staging() as staging_dir:
            staging_dir.write_text(
                "lines.csv", "".join(",".join(map(str, row)) + "\n" for row in rows)
            )
            staging_dir.write_text("_session", str(self.session_no))
            staging_dir.publish_as(self.folder / f"{_THROUGH_STEP}={steps[-1].step_no}")

    def lines(self) -> DataFrame:
        """Read the saved progress lines from all sessions."""
        schema = (
            "t double, line_no bigint, session_no int, line string, moving_count bigint"
        )
        paths = [self.folder.path] if self.folder.exists() else []
        return self.folder.spark.read.csv(
            paths, schema, positiveInf="inf", negativeInf="-inf"
        ).drop(_THROUGH_STEP)


def replay_log(
    log: DataFrame,
    topic: Topic,
    pause_seconds: float = 1.0,
    steps_per_release: int = 1,
    stop: threading.Event | None = None,
    progress: ReplayProgress | None = None,
    stop_at_t: float | None = None,
) -> ReplayResult:
    """Publish the moving platoons in `log` to `topic` in timestep order, logging one line per timestep.

    The log is encoded and partitioned by release in one distributed pass, so the pacing loop only publishes staged
    releases. Every timestep takes `pause_seconds`, even if no platoon is moving. Setting `stop` or pressing
    Ctrl-C stops the replay between releases, and `stop_at_t` stops it before that event time.

    With `progress`, the replay resumes after the last recorded timestep. Progress is saved after each release, so
    a later session resends a release only after a crash between sending it and saving progress.
    """
    if pause_seconds < 0 or steps_per_release < 1:
        raise ValueError(
            "pause_seconds must be 0 or more and steps_per_release 1 or more"
        )
    topic.check_writable()
    counts_df = moving_counts(log).withColumnRenamed("moving_count", "copies")
    steps_df = with_weighted_row_numbers(counts_df, ["t"], step_no="1", rank="copies")
    steps_sent = progress.steps_sent if progress else 0
    pending_df = steps_df.filter(col("step_no") > steps_sent).filter(
        lit(True) if stop_at_t is None else col("t") < stop_at_t
    )
    pending_df = pending_df.withColumn(
        RELEASE, expr(f"(step_no - {steps_sent + 1}) div {steps_per_release}")
    )
    sorted_df = repartition_by_rank(
        filter_replayable(log), "t", pending_df
    ).sortWithinPartitions(RELEASE, "t")
    with topic.staged(encode_positions(sorted_df, keep=(RELEASE,))) as releases:
        pending_steps = pending_df.orderBy("step_no").toLocalIterator()
        wait_for_stop = (stop or threading.Event()).wait
        completed = _send_paced(
            pending_steps,
            releases,
            pause_seconds * steps_per_release,
            wait_for_stop,
            progress,
        )
    return ReplayResult(topic, steps_df, completed)


def _format_progress_line(step: Row) -> str:
    return f"Simulation time {step.t}: {step.copies} moving vehicles"


def _send_paced(
    pending_steps: Iterable[Row],
    releases: Sequence[Release],
    interval_seconds: float,
    wait_for_stop: Callable[[float], bool],
    progress: ReplayProgress | None,
) -> bool:
    """Send the releases for `pending_steps`, pausing between them. Return whether all were sent."""
    senders = dict(releases)
    try:
        for release_no, group in groupby(pending_steps, lambda step: step[RELEASE]):
            steps = list(group)
            if wait_for_stop(interval_seconds if release_no else 0):
                logger.info("replay stopped before time %s", steps[0].t)
                return False
            if release_no in senders:
                senders[release_no]()
            if progress:
                progress.save(steps)
            for step in steps:
                logger.info(_format_progress_line(step))
    except KeyboardInterrupt:
        logger.info("replay interrupted")
        return False
    return True


def publish_positions(log: DataFrame, topic: Topic) -> None:
    """Publish all moving platoons in `log` at once, in no particular order and without a shuffle."""
    topic.check_writable()
    topic.publish(encode_positions(filter_moving(log)))


def replay_capture(
    messages_df: DataFrame,
    boundaries: Sequence[datetime],
    topic: Topic,
    query: StreamingQuery,
) -> list[int]:
    """Replay captured messages to a running `query` on `topic`, one micro-batch per period, then stop the query.

    Each arrival time in `boundaries` starts a new period. Empty periods produce no batch, so the
    result lists each batch's period number, indexed by batch ID.
    """
    period = sum(
        ((col("arrived_at") >= boundary).cast("int") for boundary in boundaries), lit(0)
    )
    try:
        with topic.staged(messages_df.withColumn(RELEASE, period)) as releases:
            for release in releases:
                release.send()
                query.processAllAvailable()
            return [release.number for release in releases]
    finally:
        query.stop()

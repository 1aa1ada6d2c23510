"""Registry for looking up jobs and live tables by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from linkpace.functions.codec import decode_positions
from linkpace.models.incidents import INCIDENT_FIELDS, IncidentDetector
from linkpace.plans import (
    consuming,
    journeys,
    junctions,
    live,
    maintenance,
    models,
    network,
    producing,
    quality,
    records,
    roads,
    serving,
)
from linkpace.schemas import ARRIVAL_ORDER, POSITION_FIELDS, SPEED_FIELDS
from linkpace.sources.dataset import Dataset
from linkpace.streaming import alerts, busiest, deduplication, platoons, windows
from linkpace.streaming.control import LiveTable, Schedule

MODULES = (
    producing,
    consuming,
    serving,
    records,
    maintenance,
    quality,
    roads,
    junctions,
    journeys,
    live,
    network,
    models,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


@dataclass(frozen=True)
class LiveTableKind:
    """A topic-independent live table definition: the function that maintains the table and its required inputs."""

    keep: Callable[..., LiveTable]
    fields: tuple[str, ...]
    message_columns: tuple[str, ...] = ()
    background: tuple[Callable[[Dataset], DataFrame], ...] = ()

    def start(
        self,
        messages: DataFrame,
        path: str,
        schedule: Schedule,
        dataset: Dataset | None = None,
    ) -> LiveTable:
        """Start maintaining the table at `path` from a message stream. `dataset` supplies static reference tables."""
        if self.background and dataset is None:
            raise ValueError(
                "this table compares the stream with a recorded run, so it needs a data set"
            )
        records = decode_positions(messages, self.fields, self.message_columns)
        return self.keep(
            records,
            *[read_table(dataset) for read_table in self.background],
            path,
            schedule
        )


LIVE_TABLES = {
    "closed-windows": LiveTableKind(windows.keep_closed_windows, SPEED_FIELDS),
    "sliding-speeds": LiveTableKind(windows.keep_sliding_speeds, SPEED_FIELDS),
    "distinct-summary": LiveTableKind(
        deduplication.keep_distinct_summary, POSITION_FIELDS
    ),
    "busiest-links": LiveTableKind(busiest.keep_busiest_links, ("link",)),
    "latest-positions": LiveTableKind(
        platoons.keep_latest_positions, POSITION_FIELDS, ARRIVAL_ORDER
    ),
    "movement-sessions": LiveTableKind(
        platoons.keep_movement_sessions, ("name", "t", "v")
    ),
    "link-handovers": LiveTableKind(
        platoons.keep_link_handovers, ("name", "t", "link")
    ),
    "slowdown-alerts": LiveTableKind(
        alerts.keep_slowdown_alerts, SPEED_FIELDS, background=(Dataset.log,)
    ),
    "incidents": LiveTableKind(
        IncidentDetector().watch,
        INCIDENT_FIELDS,
        background=(Dataset.log, Dataset.links, Dataset.nodes),
    ),
}

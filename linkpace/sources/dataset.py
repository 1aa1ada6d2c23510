"""Readers for the input tables of a traffic dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkpace import schemas
from linkpace.functions.codec import decode_positions
from linkpace.sources.folders import Folder


@dataclass(frozen=True)
class Dataset:
    """A directory with one Parquet file or subdirectory per table, named `<table>.parquet`.

    Every table is read with an explicit schema rather than schema inference.
    """

    spark: SparkSession
    path: str

    def log(self) -> DataFrame:
        """Read the unfiltered trajectory log of a recorded run, with one reading per platoon and timestep."""
        return self._read("trajectory_log", schemas.POSITION_SCHEMA)

    def messages(self) -> DataFrame:
        """Read the messages captured from the position topic: payload, partition, offset and arrival time."""
        return self._read("position_messages", schemas.MESSAGE_SCHEMA)

    def message_stream(self) -> DataFrame:
        """Read the captured messages as a stream."""
        # The file stream source requires a directory or a glob. Using a glob also matches a single file.
        return (
            Folder(self.spark, self.path) / "{position_messages.parquet}"
        ).stream_parquet(schemas.MESSAGE_SCHEMA)

    def records(
        self,
        fields: tuple[str, ...] = schemas.POSITION_FIELDS,
        keep: tuple[str, ...] = (),
    ) -> DataFrame:
        """Decode the live run's messages, returning `fields` followed by the message columns in `keep`."""
        return decode_positions(self.messages(), fields, keep)

    def record_stream(
        self,
        fields: tuple[str, ...] = schemas.POSITION_FIELDS,
        keep: tuple[str, ...] = (),
    ) -> DataFrame:
        """Return the streaming equivalent of `records`."""
        return decode_positions(self.message_stream(), fields, keep)

    def nodes(self) -> DataFrame:
        """Read the road nodes (junctions and gates) with their map coordinates and signal plans."""
        return self._read("road_nodes", schemas.ROAD_NODE_SCHEMA)

    def links(self) -> DataFrame:
        """Read the directed road links between nodes."""
        return self._read("road_links", schemas.ROAD_LINK_SCHEMA)

    def demand(self) -> DataFrame:
        """Read the planned demand, in vehicles per second, by origin-destination pair and time slot."""
        return self._read("demand_slots", schemas.DEMAND_SLOT_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the raw request log of the statistics service."""
        return self._read("lookup_requests", schemas.LOOKUP_REQUEST_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}.parquet")

"""File-backed fake data sources that accept the Kafka and MongoDB connector options."""

import json
import time
from pathlib import Path

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)


class _JsonFileWriter(DataSourceWriter):
    """Writer that creates one JSON file per task, named by the write timestamp."""

    def __init__(self, *path_parts: str):
        self.folder = Path(*path_parts)

    def write(self, rows):
        self.folder.mkdir(parents=True, exist_ok=True)
        (self.folder / str(time.time_ns())).write_text(
            json.dumps([row.asDict() for row in rows])
        )
        return WriterCommitMessage()

    def rows(self) -> list[dict]:
        return [
            row
            for file in sorted(self.folder.glob("*"))
            for row in json.loads(file.read_text())
        ]


class _RowReader(DataSourceReader):
    def __init__(self, rows: list[tuple]):
        self.rows = rows

    def read(self, partition):
        return iter(self.rows)


class _BrokerStreamReader(SimpleDataSourceStreamReader):
    def __init__(self, options):
        self.options = options

    def messages(self) -> list[tuple]:
        published_messages = _JsonFileWriter(
            self.options["kafka.bootstrap.servers"], self.options["subscribe"]
        ).rows()
        return [
            (offset, 0, None, message["value"].encode())
            for offset, message in enumerate(published_messages)
        ]

    def initialOffset(self):
        return {
            "next": {"earliest": 0, "latest": len(self.messages())}[
                self.options["startingOffsets"]
            ]
        }

    def read(self, start):
        messages = self.messages()
        return iter(messages[start["next"] :]), {"next": len(messages)}

    def readBetweenOffsets(self, start, end):
        return iter(self.messages()[start["next"] : end["next"]])


class FileBroker(DataSource):
    """Fake Kafka broker that stores single-partition topics in the directory given by `kafka.bootstrap.servers`."""

    def schema(self):
        return "offset bigint, partition int, timestamp timestamp, value binary"

    def writer(self, schema, overwrite):
        assert schema.names == ["value"], "messages must have no key"
        return _JsonFileWriter(
            self.options["kafka.bootstrap.servers"], self.options["topic"]
        )

    def reader(self, schema):
        return _RowReader(_BrokerStreamReader(self.options).messages())

    def simpleStreamReader(self, schema):
        return _BrokerStreamReader(self.options)


class FileDocumentStore(DataSource):
    """Fake MongoDB that stores collections in the directory given by `connection.uri` and upserts by `_id`."""

    def writer(self, schema, overwrite):
        assert self.options["operationType"] == "replace" and not overwrite
        return self._collection()

    def reader(self, schema):
        documents_by_id = {
            document["_id"]: document for document in self._collection().rows()
        }
        return _RowReader(
            [
                tuple(document[name] for name in schema.names)
                for document in documents_by_id.values()
            ]
        )

    def _collection(self) -> _JsonFileWriter:
        return _JsonFileWriter(
            self.options["connection.uri"],
            self.options["database"],
            self.options["collection"],
        )

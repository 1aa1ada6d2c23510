"""A MongoDB copy of the store for services that need point lookups. Requires the MongoDB Spark connector."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from linkpace.sources.store import TABLE_KEYS, TABLE_SCHEMAS, RowFilter
from linkpace.sources.tables import get_latest_rows, with_batch_id


def with_document_id(stored_rows: DataFrame) -> DataFrame:
    """Add an `_id` from each row's file name and row index. Published files are immutable, so IDs are stable."""
    return stored_rows.withColumn(
        "_id", expr("concat(_metadata.file_name, ':', _metadata.row_index)")
    )


@dataclass(frozen=True)
class MongoStore:
    """A MongoDB database with one collection per store table."""

    connector: ClassVar[str] = "mongodb"

    spark: SparkSession
    uri: str
    database: str = "traffic"

    def write(self, table: str, documents: DataFrame) -> None:
        """Upsert `documents` by `_id`, making writes idempotent."""
        writer = documents.write.format(self.connector)
        writer.options(**self._options(table), operationType="replace").save(
            mode="append"
        )

    def read_table(self, table: str, history: bool = False) -> DataFrame:
        """Read a collection. For statistics, return the latest document per key, or all versions with `history`."""
        reader = self.spark.read.format(self.connector).options(**self._options(table))
        schema = StructType.fromDDL(TABLE_SCHEMAS[table])
        if table not in TABLE_KEYS:
            return reader.schema(schema).load()
        documents = reader.schema(with_batch_id(schema)).load()
        return (
            documents
            if history
            else get_latest_rows(documents, TABLE_KEYS[table]).select(*schema.names)
        )

    def first_groups(
        self, table: str, row_filter: RowFilter | None, limit: int
    ) -> DataFrame:
        """Return the latest document for every key matching `row_filter`. `limit` is ignored."""
        return (
            row_filter(self.read_table(table)) if row_filter else self.read_table(table)
        )

    def _options(self, collection: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": collection,
        }

"""Metrics tables in external systems, accessed through a Spark connector or a registered catalog."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logtally.sources.literals import empty_frame
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId

# Data sources where an insert is an upsert on the primary key.
REPLACING_SOURCES = ("cassandra", "org.apache.spark.sql.cassandra")
# Spark's built-in file sources. They are given an explicit schema, which a database would reject.
_FILE_SOURCES = ("csv", "json", "orc", "parquet")


class KeyNotReplaceableError(RuntimeError):
    """Raised when an existing key has new values but the table could only append a duplicate."""


@dataclass(frozen=True)
class ExternalTable(ABC):
    """A keyed table that the audit jobs can use in place of a `VersionedTable`.

    If `replaces_by_key` is set, an append acts as an upsert. Otherwise, rows that already exist are
    skipped and updates to existing keys are rejected before anything is written, which prevents
    duplicate keys. Loads are idempotent but not atomic: readers can see a partially written load.
    """

    spark: SparkSession
    schema: StructType
    key: str
    source: str
    options: Mapping[str, str]
    replaces_by_key: bool

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist, where Spark supports this."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def _append(self, df: DataFrame) -> None:
        """Insert rows."""

    def upsert(
        self, df: DataFrame, keys: Sequence[str], load_id: LoadId | None = None
    ) -> None:
        """Upsert rows by key. The write is idempotent, so `load_id` is not recorded."""
        if list(keys) != [self.key]:
            raise ValueError(
                f"the table is keyed by {self.key}, not by {', '.join(keys)}"
            )
        df = df.select(*self.schema.names)
        if not self.replaces_by_key:
            existing_df = self.read()
            df = materialize(df.subtract(existing_df)).rows
            if conflict := df.join(existing_df, self.key, "semi").first():
                raise KeyNotReplaceableError(
                    f"{self.key} {conflict[self.key]!r} is already stored, and {self.source} is not "
                    "known to replace rows by key; if it does, set replaces_by_key"
                )
        self._append(df)


@dataclass(frozen=True)
class ConnectorTable(ExternalTable):
    """A table identified by data source `options`, such as `keyspace` and `table`."""

    def create(self) -> None:
        """Fail fast if the connector is missing. Database tables must be created externally."""
        self.read()

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.source).options(**self.options)
        try:
            df = (
                reader.schema(self.schema) if self.source in _FILE_SOURCES else reader
            ).load()
        except AnalysisException as error:
            # A file source's path does not exist until the first write.
            if error.getCondition() == "PATH_NOT_FOUND":
                return empty_frame(self.spark, self.schema)
            raise
        return df.select(*self.schema.names)

    def _append(self, df: DataFrame) -> None:
        df.write.format(self.source).options(**self.options).mode("append").save()


@dataclass(frozen=True)
class CatalogTable(ExternalTable):
    """A Spark catalog table identified by `name`. Its namespace must already exist."""

    name: str

    def create(self) -> None:
        # Keyed stores use the partition column as the primary key; file sources would create a directory per key.
        partition_clause = (
            f"PARTITIONED BY ({self.key})" if self.replaces_by_key else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) "
            f"USING {self.source} {partition_clause}",
            args={"name": self.name},
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name).select(*self.schema.names)

    def _append(self, df: DataFrame) -> None:
        aligned_df = df.select(*self.spark.table(self.name).columns)
        aligned_df.write.options(**self.options).insertInto(self.name)

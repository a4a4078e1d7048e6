"""Landing zone inventory: archived files with their row counts, and files not yet ingested."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when, zeroifnull

from logtally.sources.csv_logs import is_log_file
from logtally.sources.file_sets import list_files
from logtally.sources.landing import Batch, LandingZone
from logtally.storage.versioned import VersionedTable

_RECEIPTS_DDL = "name STRING, archive_name STRING, data_rows BIGINT, run_time TIMESTAMP"


class FileInventory:
    """Tracks each ingested file's row count for reconciliation with the log shipper's counts."""

    def __init__(self, zone: LandingZone, path: str):
        self.zone = zone
        self.receipts = VersionedTable(zone.spark, path, _RECEIPTS_DDL)

    def write(self, df: DataFrame, batch: Batch) -> None:
        """Record the row count of every file in a batch, even if empty. A writer for `ingest_once`."""
        counts_df = df.groupBy(col("source_file").alias("name")).count()
        receipts_df = self.zone.files(batch).join(counts_df, "name", "left")
        audit_cols = {"data_rows": zeroifnull("count"), "run_time": lit(batch.run_time)}
        self.receipts.append(receipts_df.withColumns(audit_cols), batch.load)

    def read(self) -> DataFrame:
        """Return each file's `state` between runs: 'archived', 'waiting' or 'ignored' (not a log)."""
        state = when(is_log_file(col("name")), "waiting").otherwise("ignored")
        remaining_df = list_files(self.zone.raw, recursive=True).select(
            "name", state.alias("state")
        )
        archived_df = self.receipts.read().withColumn("state", lit("archived"))
        return remaining_df.unionByName(archived_df, allowMissingColumns=True)

"""Retention policy for request logs: replace expired rows with aggregates without IP addresses."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count
from pyspark.sql.types import DateType, StructField, StructType

from logtally import schemas
from logtally.functions.times import utc_date
from logtally.operators import metrics
from logtally.storage.versioned import LoadId, VersionedTable, day_number, day_of

log = logging.getLogger(__name__)

KEEP_DAYS = 14

_DETAIL_SCHEMA = StructType(
    [*schemas.REQUEST_LOG, *schemas.DELIVERY, StructField("log_date", DateType())]
)
_SUMMARIES_DDL = (
    f"log_date DATE, uri STRING, {metrics.PARTIAL_TOTALS_DDL}, unique_visitors BIGINT"
)


class RetainedLog:
    """Store recent requests as detail rows and older ones as audit metrics per day and URI.

    The detail table is partitioned by day, so a purge reads only expired partitions and rewrites no
    detail rows. It drops those partitions from the table and deletes the ones this instance wrote.
    The library does not own folders written by an earlier process, so it returns them instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.detail = VersionedTable(
            spark, f"{folder}/detail", _DETAIL_SCHEMA, "log_date"
        )
        self.summaries = VersionedTable(
            spark, f"{folder}/summaries", _SUMMARIES_DDL, "log_date"
        )

    def load(self, logs: DataFrame, load: LoadId) -> None:
        """Append requests, dated by `request_ts` or, if that is null, by `landed_at`."""
        log_date = utc_date(coalesce("request_ts", "landed_at"))
        self.detail.append(logs.withColumn("log_date", log_date), load)

    def purge(self, today: date, retention_days: int = KEEP_DAYS) -> list[str]:
        """Aggregate expired partitions into the summaries before removing their detail rows.

        Late-arriving rows for an already purged day are merged into its summaries. The original IP
        addresses are gone by then, so a visitor is counted once per purge that includes them, and
        `unique_visitors` becomes an upper bound. Returns the unused folders that their owner must
        delete.
        """
        self._release_summarized()
        folders = self.detail.current().folders
        cutoff_day = day_number(today) - retention_days
        expired = [folder for folder in folders if day_of(folder) < cutoff_day]
        if expired:
            days = set(map(day_of, expired))
            group_keys = ["log_date", "uri"]
            summaries = (
                self.detail.read_folders(expired)
                .groupBy(*group_keys)
                .agg(*metrics.partial_totals(), metrics.unique_visitors("client_ip"))
                .unionByName(self.summaries.read(days))
                .groupBy(*group_keys)
                .agg(*metrics.sum_columns(*metrics.PARTIAL_TOTALS, "unique_visitors"))
            )
            self.summaries.replace(summaries, days=days, covers=expired)
            self._release_summarized()
        self.detail.vacuum()
        if unused := self.detail.unused_folders():
            log.warning(
                "%d unused folders still hold addresses, such as %s",
                len(unused),
                unused[0],
            )
        return unused

    def summary_metrics(self) -> DataFrame:
        """Return the audit metrics of the purged rows, one row per `log_date` and URI."""
        return self.summaries.read().select(
            "log_date", "uri", *metrics.finalize_metrics()
        )

    def contents(self) -> DataFrame:
        """Return daily counts of detail rows, summary rows, and summarized accesses and errors."""
        detail = (
            self.detail.read().groupBy("log_date").agg(count("*").alias("detail_rows"))
        )
        by_day = self.summaries.read().groupBy("log_date")
        summarized = by_day.agg(
            count("*").alias("summary_rows"),
            F.sum("total_accesses").alias("summarized_accesses"),
            F.sum("error_count").alias("summarized_errors"),
        )
        return detail.join(summarized, "log_date", "full").fillna(0)

    def _release_summarized(self) -> None:
        """Release already summarized folders so retrying a failed purge cannot double-count them."""
        self.detail.release(self.summaries.current().notes.get("covers", []))

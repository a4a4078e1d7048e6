"""Windowed streaming counts. State grows with the number of windows, not with traffic volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, window

from logtally.functions.times import HOUR, time_bucket_start
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob


class _UpsertedAggregate(StreamJob):
    """A streaming aggregation that upserts updated rows into `counts` after each micro-batch."""

    output_mode = "update"
    state_partitions = 4
    schema: str
    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = VersionedTable(spark, f"{folder}/counts", self.schema)

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        # Vacuum before the upsert so the previous version stays available to active readers.
        self.counts.vacuum()
        self.counts.upsert(materialize(batch_df).rows, self.keys, load)

    def read(self) -> DataFrame:
        return self.counts.read()


class MembershipAccessesStream(_UpsertedAggregate):
    """Count shop accesses per hour and membership, excluding rows with a null timestamp."""

    schema = "hour_start TIMESTAMP, membership STRING, total_accesses BIGINT"
    keys = ("hour_start", "membership")

    def plan(self, shop_logs: DataFrame) -> DataFrame:
        hour_start = time_bucket_start("accessed_date", HOUR).alias("hour_start")
        valid_df = filter_not_null(shop_logs, "accessed_date")
        return valid_df.groupBy(hour_start, "membership").agg(metrics.total_accesses())


class ErrorRateStream(_UpsertedAggregate):
    """Aggregate traffic, errors and bytes over 15-minute windows that slide every 5 minutes."""

    schema = (
        "window_start TIMESTAMP, window_end TIMESTAMP, total_accesses BIGINT, "
        "success_count BIGINT, error_count BIGINT, error_rate DOUBLE, total_bytes BIGINT"
    )
    keys = ("window_start",)

    def plan(self, requests: DataFrame) -> DataFrame:
        windowed_df = requests.groupBy(
            window("request_ts", "15 minutes", "5 minutes")
        ).agg(
            metrics.total_accesses(),
            metrics.success_count(),
            metrics.error_count(),
            metrics.total_bytes(),
        )
        return windowed_df.withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "error_rate": col("error_count") / col("total_accesses"),
            }
        ).drop("window")

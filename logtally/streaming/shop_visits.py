"""Sessionize shop accesses into visits, allowing late rows to extend or merge existing visits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from logtally.domains import ECOMMERCE
from logtally.functions.hashing import sha256_hex
from logtally.functions.numbers import positive_amount_or_null, sum_or_zero
from logtally.functions.times import MINUTE, time_bucket_index, utc_date
from logtally.operators.metrics import sum_columns
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import with_chain_start
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob, materialize_with_days

VISIT_GAP = 30 * MINUTE

_VISITS_DDL = (
    "ip_hash STRING, visit_start TIMESTAMP, visit_end TIMESTAMP, accesses BIGINT, "
    "total_sales DOUBLE, log_date DATE"
)


class ShopVisitsStream(StreamJob):
    """Maintain shop visits, including open ones. A visit ends after an inactivity gap.

    Visits are split at midnight and stored in `daily_visits`, so each batch rewrites only the
    affected date partitions. The segments are merged on read. Spark's session windows would either
    require a watermark, dropping late rows, or emit every visit after every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = VISIT_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.daily_visits = VersionedTable(
            spark, f"{folder}/daily_visits", _VISITS_DDL, "log_date"
        )

    def plan(self, shop_logs: DataFrame) -> DataFrame:
        ip_hash = sha256_hex(ECOMMERCE.address).alias("ip_hash")
        return filter_not_null(shop_logs, "ip", "accessed_date").select(
            ip_hash, "accessed_date", "sales"
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        ts = col("accessed_date")
        by_bucket = batch_df.groupBy(
            "ip_hash", utc_date(ts).alias("log_date"), time_bucket_index(ts, self.gap)
        )
        buckets_df = by_bucket.agg(
            F.min(ts).alias("visit_start"),
            F.max(ts).alias("visit_end"),
            count("*").alias("accesses"),
            sum_or_zero(positive_amount_or_null("sales")).alias("total_sales"),
        )
        new_segments, days = materialize_with_days(
            buckets_df.select(*self.daily_visits.schema.names)
        )
        segments_df = new_segments.rows.unionByName(self.daily_visits.read(days))
        self.daily_visits.replace(
            self._joined(segments_df, ["ip_hash", "log_date"]), load, days
        )

    def read(self) -> DataFrame:
        return self._joined(self.daily_visits.read(), ["ip_hash"])

    def _joined(self, df: DataFrame, keys: list[str]) -> DataFrame:
        sessionized_df = with_chain_start(
            df, "chain", keys, "visit_start", "visit_end", self.gap
        )
        return sessionized_df.groupBy(*keys, col("chain").alias("visit_start")).agg(
            F.max("visit_end").alias("visit_end"),
            *sum_columns("accesses", "total_sales"),
        )

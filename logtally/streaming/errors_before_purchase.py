"""Match purchases in the shop stream to the same visitor's recent errors in the request stream."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when

from logtally.functions.hashing import sha256_hex
from logtally.functions.numbers import positive_amount_or_null
from logtally.functions.status import is_error
from logtally.functions.times import DAY, MINUTE, utc_date
from logtally.operators.events import union_events
from logtally.operators.joins import lookup_join
from logtally.operators.rows import repeat_rows, filter_not_null
from logtally.operators.sequences import with_trailing
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob, materialize_with_days

LOOK_BACK = 10 * MINUTE

# An event is a purchase if `sales` is not null, and an error otherwise.
_EVENTS_DDL = (
    "ip_hash STRING, event_ts TIMESTAMP, sales DOUBLE, copies BIGINT, status_code INT, "
    "log_date DATE"
)
_MATCHES_DDL = (
    "ip_hash STRING, purchased_at TIMESTAMP, sales DOUBLE, error_count BIGINT, "
    "last_error_at TIMESTAMP, highest_status INT, copies BIGINT, log_date DATE"
)


class ErrorsBeforePurchaseStream(StreamJob):
    """Find purchases preceded by an error, regardless of arrival order or lateness.

    A stream-stream join would emit every error-purchase pair, which is quadratic for a busy
    gateway. Instead, both event types are stored in one date-partitioned table. Each batch
    reprocesses its visitors over the affected days and aggregates the errors in each purchase's
    lookback window.
    """

    def __init__(
        self, spark: SparkSession, folder: str, look_back: timedelta = LOOK_BACK
    ):
        super().__init__(spark, folder)
        self.look_back = look_back
        self.events = VersionedTable(spark, f"{folder}/events", _EVENTS_DDL, "log_date")
        self.matches = VersionedTable(
            spark, f"{folder}/matches", _MATCHES_DDL, "log_date"
        )

    def plan(self, requests: DataFrame, shop_logs: DataFrame) -> DataFrame:
        purchases_df = shop_logs.filter(positive_amount_or_null("sales").isNotNull())
        events_df = union_events(requests.filter(is_error()), purchases_df)
        return filter_not_null(events_df, "address", "event_ts").select(
            sha256_hex("address").alias("ip_hash"), "event_ts", "sales", "status_code"
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        new_events, days = materialize_with_days(
            batch_df.groupBy("ip_hash", "event_ts", "sales")
            .agg(count("*").alias("copies"), F.max("status_code").alias("status_code"))
            .withColumn("log_date", utc_date("event_ts"))
        )
        self.events.append(new_events.rows, load)

        day_offsets = range(math.ceil(self.look_back / DAY) + 1)
        purchase_days = {day + offset for day in days for offset in day_offsets}
        error_days = {day - offset for day in purchase_days for offset in day_offsets}
        candidates_df = lookup_join(
            self.events.read(error_days),
            new_events.narrowed(new_events.rows.select("ip_hash").distinct()),
            ["ip_hash"],
            "semi",
        )
        matches_df = self._matched(candidates_df).filter(
            unix_date("log_date").isin(purchase_days)
        )
        # New rows never invalidate an existing match, so an upsert is sufficient.
        self.matches.upsert(
            materialize(matches_df).rows, ["ip_hash", "purchased_at"], load
        )

    def read(self) -> DataFrame:
        return repeat_rows(self.matches.read().drop("log_date"), "copies")

    def _matched(self, events_df: DataFrame) -> DataFrame:
        is_purchase = col("sales").isNotNull()
        error_columns = {
            "errors": when(~is_purchase, col("copies")),
            "error_at": when(~is_purchase, col("event_ts")),
        }
        windowed_df = with_trailing(
            events_df.withColumns(error_columns),
            keys=["ip_hash"],
            at="event_ts",
            width=self.look_back,
            closed="both",
            error_count=(F.sum, "errors"),
            last_error_at=(F.max, "error_at"),
            highest_status=(F.max, "status_code"),
        )
        matches_df = windowed_df.filter(is_purchase & (col("error_count") > 0))
        return matches_df.withColumnRenamed("event_ts", "purchased_at").to(
            self.matches.schema
        )

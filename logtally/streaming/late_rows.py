"""Hourly request counts finalized by a custom watermark, with a side output for late rows."""

from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from logtally.domains import REQUEST
from logtally.functions.status import is_error
from logtally.functions.times import HOUR, add_interval, time_bucket_start
from logtally.operators.joins import lookup_join
from logtally.operators.metrics import sum_columns
from logtally.operators.privacy import pseudonymize
from logtally.operators.sequences import with_max_before
from logtally.schemas import HASHED_REQUEST_DDL
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob

ALLOWED_LATENESS = 2 * HOUR

_HOURLY_COUNTS_DDL = (
    "hour_start TIMESTAMP, on_time_rows BIGINT, on_time_errors BIGINT, late_rows BIGINT"
)
_LATE_ROWS_DDL = f"{HASHED_REQUEST_DDL}, source_file STRING, landed_at TIMESTAMP"


@dataclass(frozen=True)
class _WatermarkState:
    """The latest arrival's timestamp, watermark and maximum event time, in epoch microseconds.

    The last two are tracked separately because the next batch may contain more rows with the same
    arrival time.
    """

    arrival: int | None = None
    clock: int | None = None
    newest: int | None = None


class LateRowRouter(StreamJob):
    """Finalize hourly request counts, routing late rows to a side output instead of dropping them.

    A row's watermark (`clock`) is the maximum event time among rows that arrived before it,
    ignoring event times later than their own arrival. The row is late if its watermark is at least
    `allowed_delay` past the end of its hour, or if its event time is null. Unlike Spark's
    watermark, which advances between batches, this one advances with every arrival. Batches should
    be ordered by `landed_at`; out-of-order rows are treated as part of the latest arrival.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, folder)
        self.allowed_delay = allowed_delay
        self.hours = VersionedTable(spark, f"{folder}/hours", _HOURLY_COUNTS_DDL)
        self.late = VersionedTable(spark, f"{folder}/late", _LATE_ROWS_DDL)

    def plan(self, requests: DataFrame) -> DataFrame:
        return requests

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        state = _WatermarkState(**self.hours.current().notes)
        df = batch_df.withColumn(
            "arrival", greatest("landed_at", _timestamp_literal(state.arrival))
        )
        state_struct = struct(
            *[unix_micros(name).alias(name) for name in asdict(state)]
        )
        watermarks = materialize(self._clocks(df, state), last=F.max(state_struct))
        if not watermarks.count:
            return

        hour_start = time_bucket_start("request_ts", HOUR)
        is_window_closed = col("clock") >= add_interval(
            hour_start, HOUR + self.allowed_delay
        )
        is_late = hour_start.isNull() | coalesce(is_window_closed, lit(False))
        watermarked_df = lookup_join(df, watermarks, ["arrival"])
        self.late.append(pseudonymize(watermarked_df.filter(is_late), REQUEST), load)

        counts_df = watermarked_df.groupBy(hour_start.alias("hour_start")).agg(
            count_if(~is_late).alias("on_time_rows"),
            count_if(~is_late & is_error()).alias("on_time_errors"),
            count_if(is_late).alias("late_rows"),
        )
        by_hour = counts_df.unionByName(self.hours.read()).groupBy("hour_start")
        totals_df = by_hour.agg(*sum_columns(*counts_df.columns[1:]))
        self.hours.replace(totals_df, load, **watermarks.observed["last"].asDict())

    def read(self) -> DataFrame:
        return self.hours.read()

    @staticmethod
    def _clocks(df: DataFrame, state: _WatermarkState) -> DataFrame:
        """Compute the watermark (`clock`) and maximum valid event time (`newest`) per `arrival`."""
        valid_ts = when(col("request_ts") <= col("landed_at"), col("request_ts"))
        arrivals_df = df.groupBy("arrival").agg(F.max(valid_ts).alias("newest"))
        arrivals_df = with_max_before(
            arrivals_df, "clock", col("newest"), keys=[], at="arrival"
        )
        is_later = col("arrival") > _timestamp_literal(state.arrival)
        lower_bounds = [
            _timestamp_literal(state.clock),
            when(is_later, _timestamp_literal(state.newest)),
        ]
        return arrivals_df.withColumns(
            {
                "clock": greatest("clock", *lower_bounds),
                "newest": greatest("newest", _timestamp_literal(state.newest)),
            }
        )


def _timestamp_literal(micros: int | None) -> Column:
    return timestamp_micros(lit(micros).cast("long"))

"""Track streaks of consecutive errors per URI and their recovery times."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from logtally.functions.status import is_error
from logtally.functions.times import HOUR, time_bucket_index, utc_date
from logtally.operators.joins import lookup_join
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import (
    is_boundary_run,
    merge_boundary_runs,
    find_runs_within_slices,
)
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob, materialize_with_days

MIN_ERRORS = 5

# `weight` is the request count for a timestamp or run; `state` is true if all of them failed.
_INSTANTS_DDL = "uri STRING, at TIMESTAMP, state BOOLEAN, weight BIGINT, log_date DATE"
_DAILY_RUNS_DDL = (
    "uri STRING, state BOOLEAN, first_at TIMESTAMP, last_at TIMESTAMP, weight BIGINT, "
    "next_at TIMESTAMP, opens_slice BOOLEAN, log_date DATE"
)
_STREAKS_DDL = (
    "uri STRING, first_error_at TIMESTAMP, last_error_at TIMESTAMP, error_count BIGINT, "
    "recovered_at TIMESTAMP"
)


class ErrorStreaksStream(StreamJob):
    """Detect error streaks: runs of consecutive timestamps at which all requests for a URI failed.

    A late row can extend, split or invalidate a streak, so the outcome at every timestamp is
    stored. Each batch recomputes runs only for the affected URIs and days. Only qualifying streaks
    and runs at day boundaries are stored; these are merged to rebuild the affected URIs' streaks.
    """

    def __init__(self, spark: SparkSession, folder: str, min_errors: int = MIN_ERRORS):
        super().__init__(spark, folder)
        self.min_errors = min_errors
        self.instants = VersionedTable(
            spark, f"{folder}/instants", _INSTANTS_DDL, "log_date"
        )
        self.daily_runs = VersionedTable(
            spark, f"{folder}/daily_runs", _DAILY_RUNS_DDL, "log_date"
        )
        self.streaks = VersionedTable(spark, f"{folder}/streaks", _STREAKS_DDL)

    def plan(self, requests: DataFrame) -> DataFrame:
        return filter_not_null(requests, "uri", "request_ts", "status_code").select(
            "uri",
            col("request_ts").alias("at"),
            is_error().alias("state"),
            lit(1).alias("weight"),
            utc_date("request_ts").alias("log_date"),
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        new_instants, days = materialize_with_days(_aggregate_by_instant(batch_df))
        self.instants.append(new_instants.rows, load)
        affected_uris = materialize(new_instants.rows.select("uri").distinct())

        def keep_affected(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_uris, ["uri"], "semi")

        def drop_affected(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_uris, ["uri"], "anti")

        runs_df = self._runs_within_days(keep_affected(self.instants.read(days)))
        self.daily_runs.replace(
            drop_affected(self.daily_runs.read(days)).unionByName(runs_df), load, days
        )

        streaks_df = merge_boundary_runs(
            keep_affected(self.daily_runs.read()), ["uri"]
        ).filter(self._is_streak())
        columns = ["uri", "first_at", "last_at", "weight", "next_at"]
        self.streaks.replace(
            drop_affected(self.streaks.read()).union(streaks_df.select(*columns)), load
        )

    def read(self) -> DataFrame:
        return self.streaks.read()

    def _runs_within_days(self, df: DataFrame) -> DataFrame:
        """Find candidate streaks per day, sorting within hours to limit skew from hot URIs."""
        day_keys = ["uri", "log_date"]
        is_candidate = self._is_streak() | is_boundary_run()
        bucketed_df = _aggregate_by_instant(df).withColumn(
            "hour", time_bucket_index("at", HOUR)
        )
        hourly_runs_df = find_runs_within_slices(bucketed_df, day_keys, "hour").filter(
            is_candidate
        )
        return merge_boundary_runs(hourly_runs_df, day_keys).filter(is_candidate)

    def _is_streak(self) -> Column:
        return col("state") & (col("weight") >= self.min_errors)


def _aggregate_by_instant(df: DataFrame) -> DataFrame:
    return df.groupBy("uri", "at", "log_date").agg(
        bool_and("state").alias("state"), F.sum("weight").alias("weight")
    )

"""Weekly running totals per URI, with exact distinct visitor counts and means."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    raise_error,
    when,
    zeroifnull,
)

from logtally.functions.hashing import sha256_bytes
from logtally.functions.times import epoch_day_to_timestamp, utc_week_start
from logtally.operators import metrics
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize
from logtally.storage.versioned import (
    Day,
    LoadId,
    VersionedTable,
    day_of,
    distinct_days,
)

_VISITORS_DDL = "load_week DATE, uri STRING, visitor BINARY"
_TOTALS_DDL = (
    f"load_week DATE, uri STRING, {metrics.PARTIAL_TOTALS_DDL}, unique_visitors BIGINT, "
    "new_visitors BIGINT"
)
_CUMULATIVE_COLUMNS = (*metrics.PARTIAL_TOTALS, "unique_visitors")


class RunningUriTotals:
    """Cumulative audit metrics for each landing week and each URI seen in that week.

    Incremental loads only need the stored totals and the first-seen week of each hashed visitor
    per URI, so earlier logs do not have to be retained.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.visitors = VersionedTable(
            spark, f"{folder}/visitors", _VISITORS_DDL, "load_week"
        )
        self.totals = VersionedTable(
            spark, f"{folder}/totals", _TOTALS_DDL, "load_week"
        )

    def load(self, logs: DataFrame, load: LoadId, not_before: Day = None) -> None:
        """Add rows from the latest stored week or later. A repeated load is a no-op.

        The load fails if any row landed before the day `not_before`. If that day is after all
        stored weeks, the scan for rows overlapping those weeks is skipped.
        """
        snapshot = self.totals.current()
        if snapshot.has(load):
            return
        rows = filter_not_null(logs, "uri").withColumn(
            "load_week", _load_week(not_before)
        )
        overlap_weeks = set()
        latest_week = max(map(day_of, snapshot.folders), default=None)
        if snapshot.folders and (not_before is None or not_before < latest_week + 7):
            overlap_rows = rows.filter(
                col("landed_at") < epoch_day_to_timestamp(latest_week + 7)
            )
            overlap_weeks = distinct_days(overlap_rows, "load_week")
            if overlap_weeks - {latest_week}:
                raise ValueError(
                    "the totals have already reached a later week than these rows"
                )

        visitors = (
            filter_not_null(rows, "client_ip")
            .groupBy("uri", "client_ip")
            .agg(F.min("load_week").alias("load_week"))
            .withColumn("visitor", sha256_bytes("client_ip"))
        )
        self.visitors.append(
            visitors.join(self.visitors.read(), ["uri", "visitor"], "anti"), load
        )
        first_visits = self.visitors.read(self.visitors.days_added_by(load))
        updated_totals = self._accumulated(rows, first_visits, overlap_weeks)
        if overlap_weeks:
            self.totals.upsert(
                materialize(updated_totals).rows, ["load_week", "uri"], load
            )
        else:
            self.totals.append(updated_totals, load)

    def read(self) -> DataFrame:
        """Return the running metrics per `load_week` and URI, with that week's `new_visitors`."""
        columns = ["load_week", "uri", *metrics.finalize_metrics(), "new_visitors"]
        return self.totals.read().select(*columns)

    def _accumulated(
        self, rows: DataFrame, first_visits: DataFrame, overlap_weeks: set[Day]
    ) -> DataFrame:
        """Compute updated totals. `first_visits` is complete for every week with new visitors."""
        keys = ["uri", "load_week"]
        previous_counts = self.totals.read(overlap_weeks).selectExpr(
            *keys, "new_visitors AS before"
        )
        new_visitors = coalesce("count", "before", lit(0))
        increments = (
            rows.groupBy(*keys)
            .agg(*metrics.partial_totals())
            .join(first_visits.groupBy(*keys).count(), keys, "left")
            .join(previous_counts, keys, "left")
            .withColumn("new_visitors", new_visitors)
            .withColumn("unique_visitors", new_visitors - zeroifnull("before"))
        )
        latest_values = [
            max_by(name, "load_week").alias(name) for name in _CUMULATIVE_COLUMNS
        ]
        # Previous totals get a null `load_week`, so they sort before their URI's increments.
        previous_totals = self.totals.read().groupBy("uri").agg(*latest_values)
        running_window = Window.partitionBy("uri").orderBy("load_week")
        cumulative = increments.unionByName(
            previous_totals, allowMissingColumns=True
        ).withColumns(
            {name: F.sum(name).over(running_window) for name in _CUMULATIVE_COLUMNS}
        )
        return filter_not_null(cumulative, "load_week").select(
            *self.totals.schema.names
        )


def _load_week(not_before: Day) -> Column:
    week = utc_week_start("landed_at")
    if not_before is None:
        return week
    error = raise_error("a row landed before the first day of its load")
    return when(col("landed_at") < epoch_day_to_timestamp(not_before), error).otherwise(
        week
    )

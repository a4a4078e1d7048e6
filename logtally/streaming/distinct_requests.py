"""Deduplicate a request stream into a pseudonymized table."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    lit,
    lower,
    pmod,
    unhex,
    xxhash64,
    zeroifnull,
)

from logtally.domains import REQUEST
from logtally.functions.numbers import floor_div
from logtally.functions.times import MINUTE, time_bucket_index, utc_date
from logtally.operators.joins import lookup_join
from logtally.operators.privacy import pseudonymize
from logtally.schemas import HASHED_REQUEST_DDL
from logtally.storage.scratch import Materialized, materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob, materialize_with_days

_FEWEST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 400_000


class DistinctRequestsStream(StreamJob):
    """Maintain a table of requests deduplicated on all log fields.

    Duplicates can arrive arbitrarily late, so Spark's streaming deduplication would need unbounded
    state. This job deduplicates against the target table instead. Duplicates share a timestamp, so
    each batch reads only its own date partitions and is compared only with the minutes it covers.

    The comparison takes one shuffle, partitioned into time ranges small enough to fit in memory.
    Each range spans few days, so the same task can deduplicate and write it. Range boundaries come
    from per-minute row counts; `repartitionByRange` would reread and rehash all rows for sampling.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{HASHED_REQUEST_DDL}, log_date DATE"
        self.requests = VersionedTable(spark, f"{folder}/requests", schema, "log_date")

    def plan(self, requests: DataFrame) -> DataFrame:
        return requests.select(
            *REQUEST.schema.names, utc_date("request_ts").alias("log_date")
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        minute = zeroifnull(time_bucket_index("request_ts", MINUTE)).alias("minute")
        batch_counts, days = materialize_with_days(
            batch_df.groupBy("log_date", minute).count()
        )
        existing_df = self.requests.read(days).select(
            "*", minute, lit(False).alias("is_new")
        )
        new_df = pseudonymize(batch_df, REQUEST).select(
            "*", minute, lit(True).alias("is_new")
        )
        counts = _cumulative_minute_counts(batch_counts.rows, existing_df)
        df = lookup_join(
            new_df.unionByName(existing_df), counts, ["minute"], rows_per_key="rows"
        )

        # Salt by row hash to spread skewed minutes and null timestamps across tasks.
        dedup_keys = self.requests.schema.names[:-1]
        ip_col = REQUEST.address_hash
        position = col("rows_before") + pmod(xxhash64(*dedup_keys), col("rows"))
        total_rows = counts.observed["total"] or 1
        num_tasks = self._tasks_for(total_rows)
        inserts_df = (
            df.withColumn(ip_col, unhex(ip_col))
            .withColumn(
                "task", floor_div(position, ceil(total_rows / num_tasks)).cast("int")
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", *dedup_keys)
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
            .withColumns(
                {ip_col: lower(F.hex(ip_col)), "log_date": utc_date("request_ts")}
            )
        )
        self.requests.append(inserts_df, load, rebalance=False)

    def read(self) -> DataFrame:
        return self.requests.read().drop("log_date")

    def _tasks_for(self, rows: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, rows // _FEWEST_ROWS_PER_TASK
        )
        return max(ceil(rows / _MOST_ROWS_PER_TASK), parallelism, 1)


def _cumulative_minute_counts(
    batch_counts_df: DataFrame, existing_df: DataFrame
) -> Materialized:
    """Count new and existing `rows` per minute in the batch, with cumulative offset `rows_before`.

    The running sum uses a single task, but its input is bounded to one row per minute.
    """
    counts_df = (
        batch_counts_df.select("minute", "count", lit(True).alias("is_new"))
        .unionByName(existing_df.select("minute", lit(1).alias("count"), "is_new"))
        .groupBy("minute")
        .agg(F.sum("count").alias("rows"), bool_or("is_new").alias("in_batch"))
        .filter("in_batch")
    )
    offset = (F.sum("rows").over(Window.orderBy("minute")) - col("rows")).alias(
        "rows_before"
    )
    return materialize(counts_df.select("minute", "rows", offset), total=F.sum("rows"))

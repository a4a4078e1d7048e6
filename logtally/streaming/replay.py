"""Backfill a streaming job by replaying archived logs in arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from logtally.sources.tables import stream_table
from logtally.storage.files import Folder
from logtally.storage.scratch import scratch_path
from logtally.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob, *logs: DataFrame, batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay logs into a new job as file streams of similar-sized batches and return its result.

    The job stops after each batch and resumes from its checkpoint, as it would under a scheduler.
    Rows with the same arrival time stay in the same batch.
    """
    spark = job.spark
    if Folder(spark, job.folder).subfolders():
        raise ValueError(
            f"{job.folder} already holds a job, which would count the logs again"
        )
    staging_dirs = [scratch_path(spark, "inbox") for _ in logs]
    for batch_id, batch_filter in enumerate(_landing_period_filters(logs[0], batches)):
        streams = []
        for log_df, staging_dir in zip(logs, staging_dirs):
            batch_df = job.needed_of(log_df.filter(batch_filter))
            batch_df.write.parquet(f"{staging_dir}/{batch_id}")
            streams.append(stream_table(spark, staging_dir, batch_df.schema))
        job.catch_up(*streams)
    return job.read()


def _landing_period_filters(df: DataFrame, batches: int) -> list[Column]:
    """Build at most `batches` range filters covering all arrival times, with similar row counts."""
    landed_at = col("landed_at")
    probs = [i / batches for i in range(1, batches + 1)]
    quantiles = (
        df.agg(percentile_approx(unix_micros(landed_at), probs, 100)).first()[0] or []
    )
    cutoff_filters = [
        landed_at <= timestamp_micros(lit(q)) for q in sorted(set(quantiles))[:-1]
    ]
    cumulative_filters = [lit(False), *cutoff_filters, lit(True)]
    return [
        ~prev & curr for prev, curr in zip(cumulative_filters, cumulative_filters[1:])
    ]

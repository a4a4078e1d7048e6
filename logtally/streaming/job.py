"""Base class for checkpointed streaming jobs with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from datetime import timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from logtally.storage.files import Folder
from logtally.storage.scratch import Materialized, materialize, scratch_scope
from logtally.storage.versioned import Day, LoadId


class StreamJob(ABC):
    """A streaming job that maintains versioned tables and a checkpoint in `folder`.

    Spark retries the last micro-batch after a failure. Each table skips batches it has already
    committed, so `apply` is idempotent as long as any table whose previous state feeds other
    writes is updated last.
    """

    output_mode = "append"
    # Number of state store partitions, or None to use the session's shuffle partitions.
    # Each partition writes files in every batch, and the count is fixed once a checkpoint exists.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def needed_of(self, log_df: DataFrame) -> DataFrame:
        """Project a log to the data that `plan` requires. Backfills stage only this data."""
        return log_df

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming transformations."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        """Update the tables with one micro-batch of output from `plan`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, *streams: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`, or `availableNow` if omitted."""
        checkpoint_id = self._checkpoint_id()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, LoadId(checkpoint_id, batch_id))

        stream_df = self.plan(*streams)
        if self.state_partitions:
            stream_df = _with_shuffle_partitions(stream_df, self.state_partitions)
        writer = stream_df.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if every:
            writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoint/main"
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _checkpoint_id(self) -> str:
        """Get or create an ID unique to the checkpoint, since a new one restarts batch IDs at 0."""
        checkpoint = Folder(self.spark, f"{self.folder}/checkpoint")
        if not checkpoint.exists("id.json"):
            checkpoint.publish_json("id.json", uuid4().hex)
        return checkpoint.read_json("id.json")


def _with_shuffle_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Set the stream's shuffle partitions, using a new session to leave the caller's unchanged."""
    spark = stream_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key) == str(num_partitions):
        return stream_df
    new_session = spark.newSession()
    target_conf = spark.conf.getAll | {conf_key: str(num_partitions)}
    for key, value in target_conf.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    view_name = f"stream_{uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return new_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def materialize_with_days(df: DataFrame) -> tuple[Materialized, set[Day]]:
    """Materialize a batch and collect distinct `log_date` values, including null, in one pass."""
    materialized = materialize(df, days=collect_set(struct(unix_date("log_date"))))
    return materialized, {day for (day,) in materialized.observed["days"]}

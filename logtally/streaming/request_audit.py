"""Streaming request audit with running totals and exact distinct visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    struct,
    unhex,
    when,
)

from logtally.domains import REQUEST
from logtally.operators import metrics
from logtally.operators.privacy import pseudonymize
from logtally.operators.rows import filter_not_null
from logtally.schemas import HASHED_REQUEST_DDL
from logtally.storage.scratch import materialize
from logtally.storage.versioned import LoadId, VersionedTable
from logtally.streaming.job import StreamJob

BATCHES_PER_MERGE = 8

_TOTALS_DDL = f"uri STRING, {metrics.PARTIAL_TOTALS_DDL}, unique_visitors BIGINT"


class RequestAuditStream(StreamJob):
    """Maintain running request audit totals per URI.

    Each batch appends only its per-URI deltas, which `read` sums. Once the deltas are as large as
    the rest of `totals`, they are compacted into one row per URI, so neither write cost nor storage
    grows with the number of batches. Rows with a null URI are pseudonymized and written to
    `rejects`, deduplicated within each batch with their count in `copies`.

    The only streaming state is the first-seen time of each (URI, visitor hash) pair. Unlike
    `dropDuplicates`, the aggregation combines rows before the shuffle, so it tolerates skew such as
    a health check that produces a third of the rows.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        self.totals = VersionedTable(spark, f"{folder}/totals", _TOTALS_DDL)
        self.rejects = VersionedTable(
            spark, f"{folder}/rejects", f"{HASHED_REQUEST_DDL}, copies BIGINT"
        )

    def needed_of(self, requests: DataFrame) -> DataFrame:
        """Select the pseudonymized audit columns, keeping the full row only if `rejected`."""
        if "rejected" in requests.columns:
            return requests
        rejected = when(col("uri").isNull(), struct(*self.rejects.schema.names[:-1]))
        audit_columns = ["uri", "client_ip_hash", "status_code", "response_size_bytes"]
        return pseudonymize(requests, REQUEST).select(
            *audit_columns, rejected.alias("rejected")
        )

    def plan(self, requests: DataFrame) -> DataFrame:
        df = self.needed_of(requests)
        # In a streaming query this is the micro-batch timestamp, which is stable across retries.
        batch_ts = current_timestamp()
        new_visitors_df = (
            filter_not_null(df, "uri", "client_ip_hash")
            .withColumn("seen", batch_ts)
            .groupBy("uri", unhex("client_ip_hash"))
            .agg(F.min("seen").alias("first_seen"))
            .filter(col("first_seen") == batch_ts)
            .select("uri", lit(True).alias("is_newcomer"))
        )
        return df.drop("client_ip_hash").unionByName(
            new_visitors_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, load: LoadId) -> None:
        deltas = materialize(
            batch_df.groupBy("uri", "rejected")
            .agg(
                *metrics.partial_totals(), count("is_newcomer").alias("unique_visitors")
            )
            .withColumn(
                "total_accesses", col("total_accesses") - col("unique_visitors")
            ),
            rejected=count("rejected"),
        )
        if deltas.observed["rejected"]:
            rejected_df = filter_not_null(deltas.rows, "rejected")
            self.rejects.append(
                rejected_df.selectExpr("rejected.*", "total_accesses AS copies"), load
            )
        self.totals.append(filter_not_null(deltas.rows, "uri"), load)
        self._merge_if_due()

    def read(self) -> DataFrame:
        return self._summed().select("uri", *metrics.finalize_metrics())

    def _summed(self) -> DataFrame:
        by_uri = self.totals.read().groupBy("uri")
        return by_uri.agg(
            *metrics.sum_columns(*metrics.PARTIAL_TOTALS, "unique_visitors")
        )

    def _merge_if_due(self) -> None:
        sizes = self.totals.folder_sizes()
        if len(sizes) >= BATCHES_PER_MERGE and sum(sizes) >= 2 * max(sizes):
            # Files replaced by the previous merge are kept until now so active readers can finish.
            self.totals.vacuum()
            self.totals.replace(self._summed())

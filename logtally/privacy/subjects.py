"""Handle data subject access and erasure requests.

Subjects are identified by an exact match on IP address; a null address matches nothing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    zeroifnull,
)

from logtally.domains import LogDomain
from logtally.operators.joins import lookup_join
from logtally.operators.rows import filter_not_null
from logtally.storage.parquet import write_parquet
from logtally.storage.scratch import Materialized, materialize

_EXPORT_BUCKETS = 16


class IncompleteErasureError(RuntimeError):
    """Raised when the rewritten log contains an erased address or has an unexpected row count."""


def export_subject_rows(
    events: DataFrame, subject_requests: DataFrame, folder: str
) -> DataFrame:
    """Export the `union_events` rows that match the IP address of each access request.

    An unmatched request gets one row containing only its `request_id`, as proof that it was
    processed. Returns the exported rows.
    """
    access_requests = subject_requests.filter(col("kind") == "access")
    subjects = materialize(
        access_requests.select("request_id", col("ip").alias("address"))
    )
    matches = materialize(lookup_join(events, subjects, ["address"])).rows
    matched_ids = matches.select("request_id").distinct()
    unmatched = subjects.rows.select("request_id").join(
        matched_ids, "request_id", "anti"
    )
    export = matches.unionByName(unmatched, allowMissingColumns=True)
    bucketed = export.withColumn("bucket", pmod("request_id", lit(_EXPORT_BUCKETS)))
    return write_parquet(bucketed, folder, "bucket").drop("bucket")


def read_export(spark: SparkSession, folder: str, request_id: int) -> DataFrame:
    """Read the exported rows for one access request, scanning only its bucket partition."""
    bucket_rows = spark.read.parquet(folder).filter(
        col("bucket") == request_id % _EXPORT_BUCKETS
    )
    return bucket_rows.filter(col("request_id") == request_id).drop("bucket")


def addresses_to_erase(subject_requests: DataFrame) -> Materialized:
    """Return the distinct `address` values that have an erasure request."""
    erasure_requests = filter_not_null(subject_requests, "ip").filter(
        col("kind") == "erase"
    )
    return materialize(erasure_requests.select(col("ip").alias("address")).distinct())


def erase_subjects(
    logs: DataFrame, domain: LogDomain, addresses: Materialized, folder: str
) -> DataFrame:
    """Write the log without the rows for `addresses` and reconcile row counts per source file.

    The output is read back to verify that it contains no erased address and all other rows.
    The input is not modified; its owner must replace it with the verified copy.
    """
    erasure_lookup = addresses.narrowed(
        addresses.rows.select(col("address").alias(domain.address), "address")
    )
    join_keys = [domain.address]
    retained = write_parquet(
        lookup_join(logs, erasure_lookup, join_keys, "anti").select(*logs.columns),
        folder,
    )

    def join_and_group_by_file(df: DataFrame):
        return lookup_join(df, erasure_lookup, join_keys, "left").groupBy("source_file")

    before = join_and_group_by_file(logs).agg(
        count("*").alias("rows_before"),
        count("address").alias("rows_erased"),
        count_distinct("address").alias("subjects_erased"),
    )
    after = join_and_group_by_file(retained).agg(
        count("*").alias("rows_after"), count("address").alias("missed")
    )
    rows_after = zeroifnull("rows_after")
    is_mismatch = (col("missed") > 0) | (
        col("rows_before") != col("rows_erased") + rows_after
    )
    reconciliation = materialize(
        before.join(after, "source_file", "left"), wrong=count_if(is_mismatch)
    )
    if mismatch_count := reconciliation.observed["wrong"]:
        raise IncompleteErasureError(
            f"the rows of {mismatch_count} source files in {folder} are wrong"
        )
    return reconciliation.rows.select(
        lit(domain.name).alias("log_domain"),
        "source_file",
        "rows_before",
        "rows_erased",
        rows_after.alias("rows_after"),
        "subjects_erased",
    )

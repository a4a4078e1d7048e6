"""Readers for the data directory, where each table is a file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from logtally import schemas

TABLES = {
    "request_logs": StructType([*schemas.REQUEST_LOG, *schemas.DELIVERY]),
    "ecommerce_logs": StructType([*schemas.ECOMMERCE_LOG, *schemas.DELIVERY]),
    "landing_files": schemas.LANDING_FILES,
    "landing_lines": schemas.LANDING_LINES,
    "stored_uri_metrics": schemas.URI_METRICS,
    "stored_membership_metrics": schemas.MEMBERSHIP_METRICS,
    "subject_requests": schemas.SUBJECT_REQUESTS,
    "visitor_labels": schemas.VISITOR_LABELS,
    "ip_networks": schemas.IP_NETWORKS,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema, to avoid opening files for schema inference."""
    return spark.read.schema(TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def request_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived web request logs."""
    return read_table(spark, data_dir, "request_logs")


def ecommerce_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived e-commerce access logs."""
    return read_table(spark, data_dir, "ecommerce_logs")


def both_logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the `request_logs` and `ecommerce_logs` tables, in that order."""
    return request_logs(spark, data_dir), ecommerce_logs(spark, data_dir)


def landed_files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the `landing_files` and `landing_lines` tables, in that order."""
    files_df = read_table(spark, data_dir, "landing_files")
    return files_df, read_table(spark, data_dir, "landing_lines")


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    reader = file_stream(spark, schema, max_batch_bytes)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def file_stream(
    spark: SparkSession, schema: StructType, max_batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader for new files of any age; by default Spark skips those over a week old."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", max_batch_bytes)
        if max_batch_bytes
        else reader
    )

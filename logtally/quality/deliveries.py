"""Helpers for the landing tables: `landing_files` (file metadata) and `landing_lines` (raw text)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logtally.domains import DOMAINS
from logtally.functions.csv_fields import is_blank
from logtally.functions.text import is_full_match
from logtally.operators.joins import lookup_join

RAW_PREFIX = "raw/logs/"


def is_log_delivery() -> Column:
    """Match audit input files: CSV files directly in the raw folder of a known domain."""
    is_log_path = is_full_match(col("object_key"), rf"{RAW_PREFIX}[^/]*\.csv")
    return col("log_domain").isin(*DOMAINS) & is_log_path


def data_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the non-blank, non-header lines of the log files, with their `log_domain`."""
    non_blank = lines.filter(~is_blank("line_text"))
    headers = non_blank.groupBy("file_id").agg(F.min("line_no").alias("header_no"))
    log_files = (
        files.filter(is_log_delivery())
        .select("file_id", "log_domain")
        .join(headers, "file_id")
    )
    log_lines = lookup_join(non_blank, log_files, ["file_id"])
    return log_lines.filter(col("line_no") > col("header_no")).drop("header_no")

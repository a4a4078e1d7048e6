"""Test helpers for building log rows and inspecting results."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from logtally.domains import REQUEST, LogDomain
from logtally.sources.literals import literal_frame
from logtally.sources.tables import TABLES

MONDAY = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `MONDAY` (midnight UTC)."""
    return MONDAY + timedelta(**offset)


def request(**overrides: object) -> dict:
    """Build a request log row, defaulting to a successful request."""
    return {
        "request_ts": MONDAY,
        "client_ip": "10.0.0.1",
        "method": "GET",
        "uri": "/",
        "status_code": 200,
        "response_size_bytes": 100,
        "user_agent": "agent/1",
        "source_file": "a.csv",
        "landed_at": at(hours=1),
    } | overrides


def access(**overrides: object) -> dict:
    """Build an e-commerce log row, defaulting to an access with no purchase."""
    return {
        "accessed_date": MONDAY,
        "duration_secs": 10,
        "ip": "10.0.0.1",
        "membership": "Normal",
        "language": "pt",
        "sales": 0.0,
        "returned": "No",
        "source_file": "a.csv",
        "landed_at": at(hours=1),
    } | overrides


def request_log(spark: SparkSession, *rows: dict) -> DataFrame:
    return literal_frame(spark, rows, TABLES["request_logs"])


def shop_log(spark: SparkSession, *rows: dict) -> DataFrame:
    return literal_frame(spark, rows, TABLES["ecommerce_logs"])


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    names = [column.split()[0] for column in schema.split(",")]
    return literal_frame(spark, [dict(zip(names, row)) for row in rows], schema)


def write_log_file(
    log_dir: str | Path, name: str, *lines: str, domain: LogDomain = REQUEST
) -> Path:
    """Write a CSV file to `log_dir` with the domain's header followed by `lines`."""
    path = Path(log_dir, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{line}\n" for line in (domain.header, *lines)), encoding="utf-8"
    )
    return path


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, with timezone-aware timestamps comparable to `at()`."""
    table = df.select(*(columns or df.columns)).toArrow()
    return Counter(zip(*[column.to_pylist() for column in table.columns]))


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)

"""Compare Spark results against DuckDB reference queries over the same tables."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from logtally.sources.tables import TABLES


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    spark: SparkSession, report: Callable, sql: str, *data_dirs: str
) -> None:
    """Assert that a report matches the reference SQL for each data directory.

    The checks run concurrently because a single small job leaves most cores idle.
    """

    def check_data_dir(data_dir: str) -> None:
        try:
            assert_same_table(report(spark, data_dir), run_sql(sql, data_dir))
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_data_dir, data_dirs))


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, column order, types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return (
            "instant"
            if pa.types.is_timestamp(data_type) and data_type.tz
            else str(data_type)
        )

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors do not affect the order."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    order = sorted(
        range(len(columns)), key=lambda index: pa.types.is_floating(columns[index].type)
    )
    rows = zip(*[column.to_pylist() for column in columns])
    return sorted(rows, key=lambda row: [_sort_key(row[index]) for index in order])


def _sort_key(value: float | str | datetime | None) -> tuple:
    if value is None or value != value:
        return (0, value is None)
    return (1, value)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right

"""Row-level helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

_COPIES_PER_CHUNK = 100_000
_MAX_SUMMARIES = 4096


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike `dropna`, supports predicate pushdown."""
    return df.filter(reduce(and_, [col(name).isNotNull() for name in columns]))


def has_rows(df: DataFrame) -> bool:
    """Check for any rows, stopping at the first. `isEmpty` would start a task per partition."""
    return bool(df.select().take(1))


def find_heavy_hitters(df: DataFrame, value: Column, support: float) -> list:
    """Return at most 1 / support values, including all with a relative frequency above `support`.

    Each task builds a Misra-Gries summary of that size. A single task merges the summaries, so
    their number is capped regardless of input size.
    """
    values = df.select(value.alias("value")).coalesce(_MAX_SUMMARIES)
    return values.freqItems(["value"], support).first()[0]


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Expand counted rows back into duplicates: repeat each row `count_col` times, at least once.

    Large counts are first split into chunks, which are distributed across the cluster.
    """
    chunk_size = lit(_COPIES_PER_CHUNK)
    chunks = df.withColumn(
        "_done", explode(sequence(lit(0), col(count_col) - 1, chunk_size))
    )
    rows_in_chunk = least(col(count_col) - col("_done"), chunk_size)
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    repeated = repartitioned.withColumn(
        "_copy", explode(sequence(lit(1), rows_in_chunk))
    )
    return repeated.drop(count_col, "_done", "_copy")

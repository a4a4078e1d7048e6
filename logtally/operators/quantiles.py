"""Exact percentiles for groups of any size."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright, when, zeroifnull

from logtally.functions.numbers import floor_div

_BAND_BITS = 16


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute the non-null count `n` and the named nearest-rank percentiles for each key.

    Values must be 32-bit integers. Spark's `percentile` holds all distinct values of a group in
    memory. This works like a radix select instead: values are bucketed into bands by their high
    bits, and only bands containing a target rank are sorted. No window partition exceeds 2^16 rows.
    """
    band = shiftright(zeroifnull(value_col), _BAND_BITS).alias("band")
    counts = (
        df.groupBy(key, value_col)
        .agg(count(value_col).alias("copies"))
        .select("*", band)
    )

    key_window = Window.partitionBy(key)
    bands = counts.groupBy(key, "band").agg(F.sum("copies").alias("in_band"))
    bands = bands.withColumns(
        {
            "n": F.sum("in_band").over(key_window),
            "below": F.sum("in_band").over(key_window.orderBy("band")) - col("in_band"),
        }
    )
    ranks = {
        name: floor_div(col("n") * pct + 99, 100) for name, pct in percentiles.items()
    }
    offset = col("below")
    contains_rank = [
        rank.between(offset + 1, offset + col("in_band")) for rank in ranks.values()
    ]
    target_bands = bands.filter(reduce(or_, contains_rank, col("n") == 0)).select(
        col(key).alias("wanted_key"), col("band").alias("wanted_band"), "n", "below"
    )

    join_condition = col(key).eqNullSafe(col("wanted_key")) & (
        col("band") == col("wanted_band")
    )
    last_rank = offset + F.sum("copies").over(
        Window.partitionBy(key, "band").orderBy(value_col)
    )
    percentile_exprs = [
        F.min(when(col("last_rank") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    ranked = counts.join(target_bands, join_condition).withColumn(
        "last_rank", last_rank
    )
    return ranked.groupBy(key, "n").agg(*percentile_exprs)

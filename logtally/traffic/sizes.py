"""Median and tail percentiles of response size, complementing the mean in the request audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from logtally.functions.status import outcome
from logtally.functions.times import utc_date
from logtally.operators.quantiles import exact_percentiles
from logtally.operators.rows import filter_not_null

_PERCENTILES = {"p50": 50, "p95": 95, "p99": 99}
_RANK_ACCURACY = 5_000


def size_percentiles_by_uri(logs: DataFrame) -> DataFrame:
    """Compute exact response size percentiles and the maximum per URI, without interpolation."""
    percents = {**_PERCENTILES, "max_size": 100}
    percentiles = exact_percentiles(logs, "uri", "response_size_bytes", percents)
    return percentiles.withColumnRenamed("n", "sized_requests")


def estimated_size_quantiles(logs: DataFrame) -> DataFrame:
    """Estimate response size percentiles per day and outcome.

    Uses a mergeable quantile sketch with a rank error of at most 0.02%.
    """
    probabilities = [percent / 100 for percent in _PERCENTILES.values()]
    estimates = (
        filter_not_null(logs, "request_ts", "response_size_bytes")
        .groupBy(utc_date("request_ts").alias("log_date"), outcome().alias("outcome"))
        .agg(
            count("*").alias("sized_requests"),
            percentile_approx(
                "response_size_bytes", probabilities, _RANK_ACCURACY
            ).alias("sizes"),
        )
    )
    percentile_columns = {
        name: col("sizes")[index] for index, name in enumerate(_PERCENTILES)
    }
    return estimates.withColumns(percentile_columns).drop("sizes")

"""The e-commerce audit, extended with visitor, sales and refund metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, try_divide, when

from logtally.functions.numbers import positive_amount_or_null, sum_or_zero
from logtally.operators import metrics

_DIMENSIONS = ("membership", "country", "accessed_from")


def sales_cube(ecommerce: DataFrame) -> DataFrame:
    """Compute sales metrics for every combination of tier, country and client, with all subtotals.

    `rolled_up` is the grouping ID, a bitmask of the dimensions a row is not grouped by: tier (4),
    country (2) and client (1). Only finite, positive amounts are included. Rows are pre-aggregated
    per visitor before the cube expands them into eight grouping sets.
    """
    duration = when(col("duration_secs") >= 0, col("duration_secs").cast("double"))
    visitor_totals = ecommerce.groupBy(*_DIMENSIONS, "ip").agg(
        metrics.total_accesses(),
        count(positive_amount_or_null("sales")).alias("purchases"),
        sum_or_zero(positive_amount_or_null("sales")).alias("total_sales"),
        sum_or_zero(positive_amount_or_null("returned_amount")).alias("total_refunds"),
        F.sum(duration).alias("seconds"),
        count(duration).alias("timed_accesses"),
    )
    cube = visitor_totals.cube(*_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *metrics.sum_columns("total_accesses"),
        metrics.unique_visitors("ip"),
        *metrics.sum_columns("purchases", "total_sales", "total_refunds"),
        try_divide(F.sum("seconds"), F.sum("timed_accesses")).alias(
            "avg_duration_secs"
        ),
    )
    return cube.select("rolled_up", *cube.drop("rolled_up").columns)

"""Segment shoppers by visit frequency, duration and spending."""

import sys

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from logtally.functions.hashing import sha256_hex
from logtally.functions.numbers import positive_amount_or_null
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize

DEFAULT_NUM_SEGMENTS = 4

_FEATURE_COLUMNS = ("accesses", "secs_per_access", "sales_per_access")
_SEED = 1
_SPREAD_EPSILON = 1e-12


def shopping_habits(logs: DataFrame) -> DataFrame:
    """Compute access count, mean duration and mean sales per visitor. Invalid values count as 0."""
    return (
        filter_not_null(logs, "ip")
        .groupBy("ip")
        .agg(
            count("*").alias("accesses"),
            avg(greatest("duration_secs", lit(0))).alias("secs_per_access"),
            avg(zeroifnull(positive_amount_or_null("sales"))).alias("sales_per_access"),
        )
        .select(sha256_hex("ip").alias("ip_hash"), *_FEATURE_COLUMNS)
    )


def _log_transform(col_name: str) -> Column:
    """Apply log1p, capping the input in case a visitor's total overflowed to infinity."""
    return log1p(least(col_name, lit(sys.float_info.max)))


def cluster_shoppers(
    logs: DataFrame, num_segments: int = DEFAULT_NUM_SEGMENTS
) -> DataFrame:
    """Return each visitor's features and k-means `segment`, numbered by ascending spending.

    The features are heavy-tailed and in different units, so their logs are standardized first.
    """
    moments = {
        name: struct(
            avg(_log_transform(name)).alias("mean"),
            stddev_pop(_log_transform(name)).alias("spread"),
        )
        for name in _FEATURE_COLUMNS
    }
    features = materialize(shopping_habits(logs), **moments)
    if not features.count:
        return features.rows.withColumn("segment", lit(0))

    def standardize(name: str) -> Column:
        mean, stddev = features.observed[name]
        return (
            (_log_transform(name) - mean) / stddev
            if stddev > _SPREAD_EPSILON
            else lit(0.0)
        )

    points = features.rows.withColumn(
        "features", array_to_vector(array(*map(standardize, _FEATURE_COLUMNS)))
    )
    model = KMeans(k=num_segments, seed=_SEED, initSteps=3, tol=1e-2).fit(points)
    spending = [centroid[-1] for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(spending)), key=spending.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return model.transform(points).select(
        *features.rows.columns, segment.alias("segment")
    )

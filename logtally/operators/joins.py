"""Joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from logtally.operators.rows import find_heavy_hitters
from logtally.storage.scratch import Materialized, materialize

BROADCAST_SETTING = "spark.logtally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_HOT_KEY_FRACTION = 0.002
_NUM_SALT_BUCKETS = 256


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | Materialized,
    on: list[str],
    how: str = "inner",
    rows_per_key: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a smaller lookup table. `how` is 'inner', 'left', 'semi' or 'anti'.

    The lookup is materialized once. If its size is within `BROADCAST_SETTING`, it is broadcast and
    `df` is not shuffled. Otherwise both sides are shuffled and the hot keys of `df` are salted.
    Detecting hot keys takes an extra pass over `df`, unless the lookup contains all of them and
    `rows_per_key` names the lookup column that holds their row counts.
    """
    if not isinstance(lookup, Materialized):
        lookup = materialize(lookup)
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if lookup.bytes <= threshold:
        return df.join(broadcast(lookup.rows), on, how)
    key_hash = xxhash64(*on)
    if rows_per_key:
        frequent_keys = lookup.rows.filter(col(rows_per_key) >= _NUM_SALT_BUCKETS)
        top_keys = frequent_keys.orderBy(desc(rows_per_key)).limit(
            round(1 / _HOT_KEY_FRACTION)
        )
        hot_keys = [value for (value,) in top_keys.select(key_hash).collect()]
    else:
        hot_keys = find_heavy_hitters(df, key_hash, _HOT_KEY_FRACTION)
    return _salted_join(df, lookup.rows, on, how, key_hash.isin(hot_keys))


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str, is_hot_key: Column
) -> DataFrame:
    n_buckets = when(is_hot_key, _NUM_SALT_BUCKETS).otherwise(1)
    # Salt by partition id rather than row content, so duplicate rows are distributed too.
    salted = df.withColumn("_salt", pmod(spark_partition_id(), n_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def with_group_values(df: DataFrame, keys: list[str], *aggregates: Column) -> DataFrame:
    """Add group aggregates to each row without a window, which would send each group to one task.

    The input is read twice, and its keys must not be null.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys)

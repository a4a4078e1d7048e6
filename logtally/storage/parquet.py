"""Plain Parquet output."""

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, rebalance: bool = True
) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads it back.

    Fails rather than overwriting an existing directory. Partitioned output is rebalanced, so a
    small partition becomes one file and a large one is written by many tasks. With only two or three
    partitions the shuffle is not worth its cost; pass `rebalance=False` to skip it.
    """
    reader = df.sparkSession.read.schema(df.schema)
    if not partition_by:
        df.write.parquet(path)
        return reader.parquet(path)
    output_df = df.hint("rebalance", partition_by) if rebalance else df
    output_df.write.partitionBy(partition_by).parquet(path)
    return reader.parquet(path).select(
        *[f"`{name.replace('`', '``')}`" for name in df.columns]
    )

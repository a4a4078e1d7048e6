"""Profile log columns: null counts, cardinality, padding and maximum length."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, StringType, StructField, TimestampType

from logtally.domains import LogDomain
from logtally.functions.numbers import sum_or_zero
from logtally.sources.literals import literal_frame


def profile_columns(logs: DataFrame, domain: LogDomain) -> DataFrame:
    """Return one row per column, even for an empty log. Padding and length apply only to strings.

    All columns are unpivoted and counted by value in one pass. Partial aggregation shrinks
    low-cardinality columns before the shuffle, and high-cardinality ones spread across all tasks.
    """
    fields = list(enumerate(domain.schema))
    unpivoted = logs.select(
        inline(
            array(*[_typed_value_struct(position, field) for position, field in fields])
        )
    )
    value_counts = unpivoted.groupBy("position", "text", "whole", "real").agg(
        count("*").alias("rows")
    )

    text, frequency = col("text"), col("rows")
    is_null = text.isNull() & col("whole").isNull() & col("real").isNull()
    column_stats = value_counts.groupBy("position").agg(
        F.sum(frequency).alias("row_count"),
        sum_or_zero(when(is_null, frequency)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(text.startswith(" ") | text.endswith(" "), frequency)).alias(
            "padded_count"
        ),
        F.max(length(text)).alias("max_length"),
    )
    column_metadata = literal_frame(
        logs.sparkSession,
        [
            {
                "position": position,
                "column_name": f.name,
                "is_text": f.dataType == StringType(),
            }
            for position, f in fields
        ],
        "position INT, column_name STRING, is_text BOOLEAN",
    )
    return column_metadata.join(column_stats, "position", "left").select(
        lit(domain.name).alias("log_domain"),
        "column_name",
        *[
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        when(col("is_text"), zeroifnull("padded_count")).alias("padded_count"),
        "max_length",
    )


def _typed_value_struct(position: int, field: StructField) -> Column:
    """Wrap a value in a struct with one field per type, to avoid casting non-strings to string."""
    typed_values = {"text": lit(None), "whole": lit(None), "real": lit(None)}
    match field.dataType:
        case StringType():
            typed_values["text"] = col(field.name)
        case DoubleType():
            typed_values["real"] = col(field.name)
        case TimestampType():
            typed_values["whole"] = unix_micros(field.name)
        case _:
            typed_values["whole"] = col(field.name)
    return struct(
        lit(position).alias("position"),
        typed_values["text"].cast("string").alias("text"),
        typed_values["whole"].cast("long").alias("whole"),
        typed_values["real"].cast("double").alias("real"),
    )

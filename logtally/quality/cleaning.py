"""Clean the e-commerce log: quarantine invalid rows and normalize membership tiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from logtally.domains import ECOMMERCE
from logtally.functions.text import normalize_text
from logtally.operators.privacy import pseudonymize
from logtally.storage.parquet import write_parquet

MAX_AGE = 120
UNKNOWN_TIER = "unknown"


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition. Nulls are valid except in `accessed_date`."""

    def is_invalid_amount(name: str) -> Column:
        return (col(name) < 0) | (col(name) >= float("inf"))

    return {
        "missing_time": col("accessed_date").isNull(),
        "negative_duration": col("duration_secs") < 0,
        "negative_bytes": col("bytes") < 0,
        "impossible_age": ~col("age").between(0, MAX_AGE),
        "impossible_sales": is_invalid_amount("sales"),
        "impossible_refund": is_invalid_amount("returned_amount"),
        "refund_exceeds_sales": col("returned_amount") > col("sales"),
    }


def validate_accesses(logs: DataFrame) -> DataFrame:
    """Pseudonymize accesses and add the normalized `tier`, `broken_rules` and `verdict`."""
    tier = coalesce(nullif(normalize_text("membership"), lit("")), lit(UNKNOWN_TIER))
    violations = array_compact(
        array(
            *[
                when(condition, name)
                for name, condition in _violation_conditions().items()
            ]
        )
    )
    verdict = when(array_size("broken_rules") == 0, "valid").otherwise("quarantined")
    validated = pseudonymize(logs, ECOMMERCE).withColumns(
        {"tier": tier, "broken_rules": violations}
    )
    return validated.withColumn("verdict", verdict)


def clean_accesses(logs: DataFrame, folder: str) -> DataFrame:
    """Write each access to `<folder>/verdict=valid` or `verdict=quarantined`; count per tier."""
    stored = write_parquet(validate_accesses(logs), folder, "verdict", rebalance=False)
    is_valid = col("verdict") == "valid"
    return stored.groupBy("tier").agg(
        count_if(is_valid).alias("valid_accesses"),
        count_if(~is_valid).alias("invalid_accesses"),
        count_distinct("membership").alias("spellings"),
    )

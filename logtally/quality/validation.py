"""Validate landed lines against their schema and quarantine malformed ones with a reason.

The audit itself counts a malformed line like any other. This job reports the malformed lines and
provides well-formed rows to downstream consumers.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import NumericType, TimestampType

from logtally.domains import DOMAINS, LogDomain
from logtally.functions.csv_fields import field_count, try_cast_field, parse_csv_lines
from logtally.quality.deliveries import data_lines
from logtally.storage.parquet import write_parquet


def validate_lines(lines: DataFrame, domain: LogDomain) -> DataFrame:
    """Parse lines into typed fields, adding `field_count` and the first failed check as `reason`."""
    raw_names = {name: f"_{name}_text" for name in domain.schema.names}
    typed_columns = {
        f.name: try_cast_field(col(raw_names[f.name]), f.dataType)
        for f in domain.schema
    }
    with_field_count = lines.withColumn("field_count", field_count("line_text"))
    parsed = parse_csv_lines(with_field_count, list(raw_names.values())).withColumns(
        typed_columns
    )

    def has_cast_failure(data_type: type) -> Column:
        names = [
            field.name
            for field in domain.schema
            if isinstance(field.dataType, data_type)
        ]
        return reduce(
            or_,
            [col(raw_names[name]).isNotNull() & col(name).isNull() for name in names],
        )

    reason = (
        when(col("field_count") < len(domain.schema), "too_few_fields")
        .when(col("field_count") > len(domain.schema), "too_many_fields")
        .when(has_cast_failure(TimestampType), "bad_timestamp")
        .when(has_cast_failure(NumericType), "bad_number")
        .when(col(domain.key).isNull(), "missing_key")
    )
    return parsed.withColumn("reason", reason).drop(*raw_names.values())


def quarantine_lines(files: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Write the data lines partitioned by validation result and return the quarantined rows.

    Valid, typed rows go to `<folder>/<domain>/verdict=accepted`. Malformed rows go to
    `verdict=quarantined` with their raw text and reason. A single write avoids parsing lines twice.
    """
    all_lines = data_lines(files, lines)
    quarantined_dfs = []
    is_malformed = col("reason").isNotNull()
    for name, domain in DOMAINS.items():
        validated = validate_lines(
            all_lines.filter(col("log_domain") == name), domain
        ).withColumns(
            {
                "line_text": when(is_malformed, col("line_text")),
                "verdict": when(is_malformed, "quarantined").otherwise("accepted"),
            }
        )
        stored = write_parquet(
            validated, f"{folder}/{name}", "verdict", rebalance=False
        )
        quarantined_dfs.append(
            stored.filter(col("verdict") == "quarantined").select(
                "file_id", "line_no", "log_domain", "field_count", "reason", "line_text"
            )
        )
    return reduce(DataFrame.union, quarantined_dfs)

"""Detect schema drift in CSV headers, which would cause positional parsing to misread a file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    arrays_overlap,
    col,
    create_map,
    lit,
    min_by,
    nullifzero,
    sort_array,
    split,
    transform,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from logtally.domains import DOMAINS
from logtally.functions.csv_fields import is_blank
from logtally.functions.text import ascii_lower
from logtally.quality.deliveries import is_log_delivery


def validate_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare each log file's first non-blank line with its domain's expected header.

    ASCII case and spaces around names are ignored. `verdict` is 'empty', 'ok', 'reordered',
    'extended', 'headless' or 'changed'; `first_difference` is a 1-based column position.
    """
    first_lines = (
        lines.filter(~is_blank("line_text"))
        .groupBy("file_id")
        .agg(min_by("line_text", "line_no").alias("header"))
    )
    expected_headers = create_map(
        *[
            lit(text)
            for name, domain in DOMAINS.items()
            for text in (name, domain.header.lower())
        ]
    )
    file_headers = (
        files.filter(is_log_delivery())
        .join(first_lines, "file_id", "left")
        .withColumns(
            {
                "found": transform(
                    split(ascii_lower("header"), ","), lambda n: trim(n)
                ),
                "expected": split(expected_headers[col("log_domain")], ","),
            }
        )
    )
    found = col("found")
    expected = col("expected")
    verdict = (
        when(found.isNull(), "empty")
        .when(found == expected, "ok")
        .when(sort_array(found) == sort_array(expected), "reordered")
        .when(F.slice(found, 1, array_size(expected)) == expected, "extended")
        .when(~arrays_overlap(found, expected), "headless")
        .otherwise("changed")
    )
    column_matches = zip_with(
        found, expected, lambda left, right: left.eqNullSafe(right)
    )
    first_difference = nullifzero(array_position(column_matches, False)).cast("int")
    return file_headers.select(
        "file_id",
        "log_domain",
        verdict.alias("verdict"),
        zeroifnull(array_size(found)).alias("name_count"),
        first_difference.alias("first_difference"),
    )

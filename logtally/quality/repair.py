"""Recover rows from files with header drift by mapping their columns by name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    get,
    least,
    lit,
    nullifzero,
    split,
    transform,
    trim,
    when,
)

from logtally.domains import LogDomain
from logtally.functions.csv_fields import (
    split_raw_fields,
    field_value,
    is_blank,
    try_cast_field,
)
from logtally.functions.text import ascii_lower
from logtally.operators import metrics
from logtally.operators.joins import lookup_join
from logtally.operators.privacy import pseudonymize_in_place
from logtally.sources.csv_logs import is_log_file, parse_lines
from logtally.sources.file_sets import FileSet, list_files
from logtally.storage.files import Folder
from logtally.storage.parquet import write_parquet


def repair_files(
    spark: SparkSession, folder: str, domain: LogDomain, output: str
) -> DataFrame:
    """Parse a raw folder by column name, write the rows, and report the effect per `audit_key`.

    `total_accesses`, `unique_visitors` and `last_seen` describe the repaired rows, and
    `positional_accesses` is the count from the audit's positional parsing.
    """
    raw_folder = Folder(spark, folder)
    files = FileSet.of(
        raw_folder, list_files(raw_folder).filter(is_log_file(col("name")))
    )
    key = col(domain.key).alias("audit_key")
    repaired = write_parquet(parse_rows_by_header(files, domain), output)
    by_name = repaired.groupBy(key).agg(
        metrics.total_accesses(),
        metrics.unique_visitors(domain.address_hash),
        F.max(domain.time).alias("last_seen"),
    )
    positional = parse_lines(files.lines().filter("is_data"), domain)
    by_position = positional.groupBy(key).agg(count("*").alias("positional_accesses"))
    combined = by_name.unionByName(by_position, allowMissingColumns=True)
    merged = combined.groupBy("audit_key").agg(
        *[F.max(name).alias(name) for name in combined.columns[1:]]
    )
    return merged.fillna(0)


def parse_rows_by_header(files: FileSet, domain: LogDomain) -> DataFrame:
    """Parse files into typed, pseudonymized rows with their `source_file`.

    Each field is read from the first column matching its expected header name or schema name,
    ignoring ASCII case and surrounding spaces, and is null if none matches. If no field matches,
    the file is treated as headerless: its first line is data and columns are mapped by position.
    """
    header_names = transform(split(ascii_lower("header"), ","), lambda name: trim(name))
    file_headers = files.headers().select("name", header_names.alias("names"))
    field_aliases = zip(domain.header.lower().split(","), domain.schema.names)
    column_indices = array(
        *[_first_matching_index(col("names"), *aliases) for aliases in field_aliases]
    )
    is_headerless = array_max(column_indices).isNull()
    positional_indices = lit(list(range(len(domain.schema))))
    column_mappings = file_headers.select(
        "name",
        is_headerless.alias("is_headless"),
        when(is_headerless, positional_indices)
        .otherwise(column_indices)
        .alias("places"),
    )

    lines = lookup_join(files.lines(), column_mappings, ["name"])
    data_lines = lines.filter(
        col("is_data") | (col("is_headless") & ~is_blank("line_text"))
    )
    untyped_rows = data_lines.withColumn(
        "fields", split_raw_fields("line_text")
    ).select(
        *[
            field_value(get("fields", col("places")[index])).alias(name)
            for index, name in enumerate(domain.schema.names)
        ],
        col("name").alias("source_file"),
    )
    typed_columns = {
        field.name: try_cast_field(col(field.name), field.dataType)
        for field in domain.schema
    }
    return pseudonymize_in_place(untyped_rows.withColumns(typed_columns), domain)


def _first_matching_index(names: Column, *aliases: str) -> Column:
    positions = [nullifzero(array_position(names, alias)) for alias in aliases]
    return (least(*positions) - 1).cast("int")

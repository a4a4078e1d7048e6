"""Parsing and strict type casting for the log shippers' CSV dialect.

Fields are read as strings and cast here because Spark's casts are more lenient than the log format:
they trim, accept '2025' as a timestamp and '1d' as a number, and use the session time zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampType,
)

from logtally.functions.text import is_full_match

_PARSER_MAX_COLUMNS = 4096
_PARSER_LINE_END = chr(0xFFFF)
_CSV_OPTIONS = {
    "maxColumns": str(_PARSER_MAX_COLUMNS),
    # A backslash only escapes a quote, so use a character that never reaches the parser.
    "charToEscapeQuoteEscaping": _PARSER_LINE_END,
}

_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"
# Matches a raw field. Inside its leading quoted section, a backslash only escapes a quote.
_FIELD = r'(?:"(?:[^"\\]++|\\"?+)*+")?+[^,]*+'


def parse_csv_lines(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the leading fields of `line_text` into new `columns`; missing or empty fields are null.

    Most lines use Spark's CSV parser. It fails the whole read on a line with too many fields and
    treats U+FFFF as a line ending, so long lines and lines with U+FFFF fall back to a slower regex.
    """
    line = col("line_text")
    schema = ", ".join(f"`{name}` STRING" for name in columns)
    is_parser_safe = (octet_length(line) < _PARSER_MAX_COLUMNS) & ~line.contains(
        _PARSER_LINE_END
    )

    def to_struct(values: Column) -> Column:
        return struct(
            *[get(values, index).alias(name) for index, name in enumerate(columns)]
        )

    values = transform(F.slice(split_raw_fields(line), 1, len(columns)), field_value)
    fields = when(is_parser_safe, array(from_csv(line, schema, _CSV_OPTIONS)))
    # Using a generator stops predicate pushdown from duplicating the parse in every filter.
    return lines_df.select(
        "*", inline(fields.otherwise(transform(array(values), to_struct)))
    )


def split_raw_fields(line: Column | str) -> Column:
    """Split a line into raw fields. Commas inside quotes are not treated as delimiters."""
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))


def field_value(written: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = substring(written, 2, length(written) - 2)
    return (
        when(written.isin("", '""'), None)
        .when(written.like('"%"'), replace(unquoted, lit(r"\""), lit('"')))
        .otherwise(written)
    )


def try_cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`, returning null if invalid. Timestamps default to UTC."""
    match data_type:
        case StringType():
            return text
        case IntegerType():
            # The cast is strict apart from trimming; checking both ends is cheaper than a regex.
            end_checks = [
                substring(text, position, 1).between("+", "9") for position in (1, -1)
            ]
            valid_text = when(end_checks[0] & end_checks[1], text)
        case DoubleType():
            valid_text = when(is_full_match(text, _DECIMAL), text)
        case TimestampType():
            valid_text = when(is_full_match(text, _TIME), concat(text, lit("Z")))
            valid_text = valid_text.when(is_full_match(text, _TIME + _ZONE), text)
        case _:
            raise TypeError(
                f"log files hold no fields of type {data_type.simpleString()}"
            )
    return valid_text.try_cast(data_type)


def is_blank(line: Column | str) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return trim(line) == ""


def field_count(line: Column | str) -> Column:
    """Count the fields in a line."""
    return size(split_raw_fields(line))

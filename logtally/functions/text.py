"""String helpers that leave non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, octet_length, translate, trim, when


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the letters A to Z, using Spark's `lower` as a fast path for pure ASCII."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters so that variants of a value compare equal."""
    return trim(ascii_lower(text))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the regex matches the entire string; `$` would allow a trailing newline."""
    return text.rlike(rf"^(?:{pattern})\z")

"""URI parsing and redaction. Nothing is percent-decoded; hosts and dots are treated as text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from logtally.functions.text import ascii_lower

REDACTED = "REDACTED"

_PADDED_SLASHES = "(?<! ) *+/[ /]*+"
_ID_SEGMENT = "/(?:[0-9]++|[0-9a-f]{16,}+)(?=/)"

_SENSITIVE_PARAMETER_NAME = "(?i:email|token|ip)=(?=[^&])"
_EMAIL_PARAMETER_NAME = "[^&=]*+=(?=[^&]*?(?:@|%40))"
_SENSITIVE_PARAMETER = (
    f"(^|&)({_SENSITIVE_PARAMETER_NAME}|{_EMAIL_PARAMETER_NAME})[^&]*+"
)


def extract_uri_path(uri: Column | str) -> Column:
    """Return the part of the URI before the first '?'."""
    return substring_index(uri, "?", 1)


def extract_query_string(uri: Column | str) -> Column:
    """Return the part of the URI after the first '?', or an empty string if there is none."""
    return substr(uri, length(extract_uri_path(uri)) + 2)


def route_of(uri: Column | str) -> Column:
    """Normalize a URI to its route: '//Product/42/?a=1' becomes '/product/:id'.

    Lowercases ASCII letters and strips the query string, fragment, empty segments and spaces around
    segments. Numeric segments, and hex segments of at least 16 digits, become ':id'.
    """
    slash = lit("/")
    path = concat(
        slash, substring_index(extract_uri_path(ascii_lower(uri)), "#", 1), slash
    )
    normalized_path = regexp_replace(path, _PADDED_SLASHES, "/")
    return concat(
        slash, btrim(regexp_replace(normalized_path, _ID_SEGMENT, "/:id"), slash)
    )


def redacted(uri: Column) -> Column:
    """Redact PII in the query string, leaving the rest of the URI unchanged.

    A value is redacted if its parameter is named email, token or ip, or it contains '@' or '%40'.
    """
    query = regexp_replace(
        extract_query_string(uri), _SENSITIVE_PARAMETER, f"$1$2{REDACTED}"
    )
    return when(
        uri.contains("?"), concat(extract_uri_path(uri), lit("?"), query)
    ).otherwise(uri)

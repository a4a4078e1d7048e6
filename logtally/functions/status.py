"""HTTP status code classification for the audit.

Success and error are not exhaustive: 201, redirects and null status codes count as neither.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

SUCCESS = 200
MIN_ERROR_STATUS = 400
NOT_FOUND = 404
ACCESS_DENIED_STATUSES = (401, 403)


def is_success() -> Column:
    """Check whether the status code is exactly 200."""
    return col("status_code") == SUCCESS


def is_error() -> Column:
    """Check whether the status code is 400 or above."""
    return col("status_code") >= MIN_ERROR_STATUS


def is_non_error() -> Column:
    """Check whether the status code is non-null and below 400."""
    return col("status_code") < MIN_ERROR_STATUS


def is_not_found() -> Column:
    """Check whether the status code is 404 (Not Found)."""
    return col("status_code") == NOT_FOUND


def is_access_denied() -> Column:
    """Check whether the status code is 401 (Unauthorized) or 403 (Forbidden)."""
    return col("status_code").isin(*ACCESS_DENIED_STATUSES)


def outcome() -> Column:
    """Classify the status code as 'success', 'error' or 'other'."""
    return when(is_success(), "success").when(is_error(), "error").otherwise("other")

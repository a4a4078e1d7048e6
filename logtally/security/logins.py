"""Detect successful logins that may result from brute-force attacks."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, when

from logtally.functions.hashing import sha256_hex
from logtally.functions.status import is_access_denied, is_success
from logtally.functions.times import MINUTE
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import with_trailing

LOGIN_PAGE = "/login"
MIN_FAILED_LOGINS = 5
LOOK_BACK = 10 * MINUTE


def detect_brute_force_logins(
    logs: DataFrame,
    min_failed_logins: int = MIN_FAILED_LOGINS,
    look_back: timedelta = LOOK_BACK,
    login_page: str = LOGIN_PAGE,
) -> DataFrame:
    """Find successful logins preceded by at least `min_failed_logins` failures from the same IP.

    Failures are counted in the half-open interval [login time - `look_back`, login time).
    """
    uri = col("uri")
    is_login_page = (uri == login_page) | uri.startswith(f"{login_page}?")
    is_attempt = (col("method") == "POST") & is_login_page
    attempts_by_timestamp = (
        filter_not_null(logs, "client_ip", "request_ts")
        .filter(is_attempt & (is_success() | is_access_denied()))
        .groupBy("client_ip", "request_ts")
        .agg(
            count_if(is_access_denied()).alias("refused"),
            bool_or(is_success()).alias("accepted"),
        )
        .withColumn("refused_at", when(col("refused") > 0, col("request_ts")))
    )
    with_history = with_trailing(
        attempts_by_timestamp,
        keys=["client_ip"],
        at="request_ts",
        width=look_back,
        closed="left",
        refused_attempts=(F.sum, "refused"),
        first_refused_at=(F.min, "refused_at"),
    )
    is_suspicious = col("accepted") & (col("refused_attempts") >= min_failed_logins)
    return with_history.filter(is_suspicious).select(
        sha256_hex("client_ip").alias("client_ip_hash"),
        col("request_ts").alias("accepted_at"),
        "refused_attempts",
        "first_refused_at",
    )

"""Security reports on the request log in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.security import floods, logins, scanners
from logtally.sources.tables import request_logs


def request_bursts(
    spark: SparkSession, data_dir: str, limit: int = floods.RATE_LIMIT
) -> DataFrame:
    """Find visitors who exceed the rate limit in any one-minute sliding window."""
    return floods.request_bursts(request_logs(spark, data_dir), limit)


def heavy_hitter_visitors(
    spark: SparkSession,
    data_dir: str,
    support: float = floods.MIN_SUPPORT,
    error: float = floods.ERROR,
) -> DataFrame:
    """Find visitors who account for a large share of all requests."""
    return floods.heavy_hitters(request_logs(spark, data_dir), support, error)


def login_guessing_alerts(
    spark: SparkSession,
    data_dir: str,
    min_failed_logins: int = logins.MIN_FAILED_LOGINS,
) -> DataFrame:
    """Find successful logins that follow a burst of failed attempts from the same IP address."""
    return logins.detect_brute_force_logins(
        request_logs(spark, data_dir), min_failed_logins
    )


def scanner_suspects(
    spark: SparkSession,
    data_dir: str,
    min_missing_uris: int = scanners.MIN_MISSING_URIS,
) -> DataFrame:
    """Find visitors whose requests on a given day were mostly 404s across many distinct URIs."""
    return scanners.scanner_suspects(request_logs(spark, data_dir), min_missing_uris)


def scanner_campaigns(
    spark: SparkSession,
    data_dir: str,
    min_probers: int = scanners.MIN_PROBERS,
    max_probers: int = scanners.MAX_PROBERS,
) -> DataFrame:
    """Group visitors into campaigns by the rare 404 URIs they have in common."""
    return scanners.scanner_campaigns(
        request_logs(spark, data_dir), min_probers, max_probers
    )

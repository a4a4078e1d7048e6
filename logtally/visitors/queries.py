"""Entry points that run the visitor reports on the tables in a data directory."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from logtally.sources.tables import both_logs, ecommerce_logs, request_logs
from logtally.visitors import activity, funnel, membership, profiles, sales, sessions


def visitor_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = sessions.SESSION_GAP
) -> DataFrame:
    """Return each visitor's sessions, with entry page, exit page and error count."""
    return sessions.visitor_sessions(request_logs(spark, data_dir), gap)


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors at each funnel step: product page, cart, checkout and order."""
    return funnel.daily_funnel(request_logs(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of first-time visitors."""
    return activity.weekly_retention(request_logs(spark, data_dir))


def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily new visitors and exact distinct visitors over the trailing 1, 7 and 28 days."""
    return activity.rolling_visitors(request_logs(spark, data_dir))


def membership_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitors, sales and refunds by tier, country and client, with all subtotals."""
    return sales.sales_cube(ecommerce_logs(spark, data_dir))


def membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's membership tiers with their validity periods."""
    return membership.membership_periods(ecommerce_logs(spark, data_dir))


def request_metrics_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request audit metrics by the visitor's last known tier at request time."""
    return membership.request_audit_by_tier(*both_logs(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per visitor by joining both logs."""
    return profiles.visitor_profiles(*both_logs(spark, data_dir))


def visitor_sample(
    spark: SparkSession, data_dir: str, rate: float = profiles.SAMPLE_RATE
) -> DataFrame:
    """Return all requests for a deterministic sample of visitors."""
    return profiles.sample_visitors(request_logs(spark, data_dir), rate)

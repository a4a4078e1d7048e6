"""Entry points that run the traffic reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from logtally.operators.events import union_events
from logtally.sources.increments import iter_increments
from logtally.sources.tables import both_logs, read_table, request_logs
from logtally.storage.scratch import scratch_path
from logtally.traffic import breakdowns, errors, navigation, networks, sizes, sketches


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request audit metrics per normalized route."""
    return breakdowns.metrics_by_route(request_logs(spark, data_dir))


def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accesses, visitors, errors and bytes by URI path prefix."""
    return breakdowns.traffic_by_path_prefix(request_logs(spark, data_dir))


def user_agent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request audit metrics per user agent family and device class."""
    return breakdowns.metrics_by_user_agent(request_logs(spark, data_dir))


def traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by the most specific matching CIDR block."""
    ip_networks = read_table(spark, data_dir, "ip_networks")
    return networks.traffic_by_network(request_logs(spark, data_dir), ip_networks)


def top_error_uris(
    spark: SparkSession, data_dir: str, top: int = errors.TOP_URIS
) -> DataFrame:
    """Return each day's top URIs by error count, with the number of affected visitors."""
    return errors.top_error_uris(request_logs(spark, data_dir), top)


def error_incidents(
    spark: SparkSession,
    data_dir: str,
    min_errors: int = errors.MIN_ERRORS,
    factor: int = errors.SPIKE_FACTOR,
) -> DataFrame:
    """Detect consecutive hours whose error rate spikes above the trailing 24-hour baseline."""
    return errors.error_incidents(request_logs(spark, data_dir), min_errors, factor)


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact response size percentiles per URI."""
    return sizes.size_percentiles_by_uri(request_logs(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size percentiles per day and outcome."""
    return sizes.estimated_size_quantiles(request_logs(spark, data_dir))


def approx_request_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request audit metrics, estimating distinct visitors in bounded memory."""
    return sketches.approx_request_audit(request_logs(spark, data_dir))


def visitor_sketch_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Store daily visitor sketches, and estimate visitors per day, week and overall from them."""
    sketch_store = sketches.VisitorSketches(
        spark, store or scratch_path(spark, "sketches")
    )
    for increment in iter_increments(union_events(*both_logs(spark, data_dir)), store):
        sketch_store.load(increment.rows, increment.load())
    return sketch_store.rollup()


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page-to-page transitions and how many of them end in an error."""
    return navigation.page_transitions(request_logs(spark, data_dir))


def page_importance(
    spark: SparkSession,
    data_dir: str,
    steps: int = navigation.PAGERANK_ITERATIONS,
    damping: float = navigation.DAMPING,
) -> DataFrame:
    """Score pages by PageRank over the page transition graph."""
    return navigation.compute_pagerank(request_logs(spark, data_dir), steps, damping)


def click_depth(
    spark: SparkSession, data_dir: str, home: str = navigation.HOME_PAGE
) -> DataFrame:
    """Compute the minimum number of transitions from the home page to each page."""
    return navigation.click_depth(request_logs(spark, data_dir), home)

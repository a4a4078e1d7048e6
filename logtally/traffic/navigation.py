"""Page navigation analysis. The log has no referrer, so transitions follow request order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, stack, struct, when

from logtally.functions.status import is_error, is_non_error
from logtally.functions.times import MINUTE, to_micros, micros_between
from logtally.functions.uris import extract_uri_path
from logtally.operators import graphs
from logtally.operators.joins import with_group_values
from logtally.operators.metrics import sum_columns
from logtally.operators.rows import filter_not_null
from logtally.operators.sequences import with_max_before
from logtally.storage.scratch import materialize

MAX_PAGE_VIEW_GAP = 30 * MINUTE
HOME_PAGE = "/"
PAGERANK_ITERATIONS = 20
DAMPING = 0.85


def page_views(logs: DataFrame) -> DataFrame:
    """Return one row per visitor, timestamp and `page`, with `requests`, `errors` and `from_page`.

    `from_page` is the visitor's previous page, ordered by timestamp and then page. It is null if
    the two views are more than `MAX_PAGE_VIEW_GAP` apart.
    """
    views = (
        filter_not_null(logs, "client_ip", "request_ts", "uri")
        .groupBy("client_ip", "request_ts", extract_uri_path("uri").alias("page"))
        .agg(count("*").alias("requests"), count_if(is_error()).alias("errors"))
    )
    view = struct("request_ts", "page")
    views = with_max_before(
        views, "previous", view, ["client_ip"], "request_ts", ties=["page"]
    )
    is_recent = micros_between("previous.request_ts", "request_ts") <= to_micros(
        MAX_PAGE_VIEW_GAP
    )
    return views.withColumn("from_page", when(is_recent, col("previous.page"))).drop(
        "previous"
    )


def page_transitions(logs: DataFrame) -> DataFrame:
    """Count total and failed transitions per page pair, with its share of the source page's total.

    Many failed transitions from one page suggest that it has a broken link.
    """
    # Errors are ordered last within a view, so the inbound transition failed only if all of the
    # view's requests did. The remaining requests count as self-transitions.
    inbound_failed = (col("errors") == col("requests")).cast("long")
    inbound = (col("from_page"), lit(1).cast("long"), inbound_failed)
    self_loops = (col("page"), col("requests") - 1, col("errors") - inbound_failed)
    transitions = page_views(logs).select(
        stack(lit(2), *inbound, *self_loops).alias(
            "from_page", "transitions", "failed_transitions"
        ),
        col("page").alias("to_page"),
    )
    page_pairs = materialize(
        filter_not_null(transitions, "from_page")
        .filter(col("transitions") > 0)
        .groupBy("from_page", "to_page")
        .agg(*sum_columns("transitions", "failed_transitions"))
    ).rows
    page_pairs = with_group_values(
        page_pairs, ["from_page"], F.sum("transitions").alias("total")
    )
    return page_pairs.withColumn("share", col("transitions") / col("total")).drop(
        "total"
    )


def site_graph(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the page transition graph from non-error requests and return its nodes and edges.

    Each page is a `node`, and `moves_in` is its weighted in-degree.
    """
    source = nullif(col("from_page"), col("page")).alias("source")
    transition_counts = materialize(
        page_views(logs.filter(is_non_error()))
        .groupBy(source, col("page").alias("target"))
        .agg(count(source).alias("weight"))
    ).rows
    nodes = transition_counts.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return nodes, filter_not_null(transition_counts, "source")


def compute_pagerank(
    logs: DataFrame, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING
) -> DataFrame:
    """Compute PageRank over page transitions to find the pages whose failure has most impact."""
    ranked = graphs.page_rank(*site_graph(logs), iterations, damping)
    return ranked.select(
        col("node").alias("page"), col("score").alias("importance"), "moves_in"
    )


def click_depth(logs: DataFrame, home: str = HOME_PAGE) -> DataFrame:
    """Return the length of the shortest observed path from `home` to each page.

    `via_page` is the page's predecessor on that path. Both it and `depth` are null for unreachable
    pages.
    """
    nodes, edges = site_graph(logs)
    reachable = graphs.breadth_first_search(nodes.filter(col("node") == home), edges)
    return nodes.join(reachable, "node", "left").select(
        col("node").alias("page"), "depth", col("via").alias("via_page")
    )

"""Compare sketch-based reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import xxhash64

from logtally.operators.events import union_events
from logtally.plans.queries import request_audit
from logtally.reports import read_topic_sql
from logtally.security.floods import heavy_hitters
from logtally.sources.tables import both_logs
from logtally.storage.versioned import LoadId
from logtally.traffic import queries
from logtally.traffic.sketches import VisitorSketches, approx_request_audit
from tests.builders import multiset, collect_rows
from tests.comparison import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, num_key_columns: int) -> dict[tuple, tuple]:
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def test_approx_audit_matches_exact_audit_within_visitor_count_tolerance(
    spark, data_dir
):
    exact = index_by_key(
        request_audit(spark, data_dir).drop("processed_at").toArrow(), 1
    )
    estimated = index_by_key(queries.approx_request_audit(spark, data_dir).toArrow(), 1)
    assert estimated.keys() == exact.keys()
    for uri, (accesses, visitors, *other_metrics) in exact.items():
        assert estimated[uri] == (
            accesses,
            pytest.approx(visitors, rel=0.05),
            *other_metrics,
        )


def test_high_cardinality_visitor_estimate_is_accurate_and_capped_at_access_count(
    spark,
):
    logs = spark.range(600_000).selectExpr(
        "string(id % 3) AS uri",
        "string(id) AS client_ip",
        "200 AS status_code",
        "1 AS response_size_bytes",
    )
    assert all(
        194_000 < row.approx_visitors <= 200_000
        for row in approx_request_audit(logs).collect()
    )


def test_sketch_rollup_covers_all_periods_within_visitor_count_tolerance(
    spark, data_dir
):
    exact = index_by_key(
        run_sql(read_topic_sql("traffic", "exact_visitors_by_period"), data_dir), 3
    )
    estimated = index_by_key(
        queries.visitor_sketch_rollup(spark, data_dir).toArrow(), 3
    )
    assert estimated.keys() == exact.keys()
    for period, (accesses, visitors) in exact.items():
        assert estimated[period] == (accesses, pytest.approx(visitors, rel=0.03))


def test_incremental_loads_merge_into_one_sketch_per_domain_and_day(
    spark, awkward_dir, tmp_path
):
    events = union_events(*both_logs(spark, awkward_dir))
    sketches = VisitorSketches(spark, str(tmp_path))
    in_first_load = xxhash64("source_file") < 0
    for load_number, predicate in [
        (1, in_first_load),
        (2, ~in_first_load),
        (2, ~in_first_load),
    ]:
        sketches.load(events.filter(predicate), LoadId("halves", load_number))
    assert set(
        collect_rows(sketches.table.read(), "log_domain", "log_date").values()
    ) == {1}
    assert collect_rows(sketches.rollup()) == collect_rows(
        queries.visitor_sketch_rollup(spark, awkward_dir)
    )


def test_approx_quantiles_are_observed_sizes_within_rank_tolerance(spark, data_dir):
    exact = index_by_key(
        run_sql(read_topic_sql("traffic", "sorted_sizes_by_outcome"), data_dir), 2
    )
    estimated = index_by_key(
        queries.approx_size_quantiles(spark, data_dir).toArrow(), 2
    )
    assert estimated.keys() == exact.keys()
    for group, (sizes,) in exact.items():
        count, *quantiles = estimated[group]
        assert count == len(sizes)
        tolerance = 0.002 * count + 1
        for probability, size in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_detects_heavy_hitters_at_support_threshold_in_high_cardinality_data(spark):
    ip_expr = "CASE WHEN id % 200 = 0 THEN 'spread' WHEN id < 1006 THEN 'early' ELSE string(id) END"
    logs = spark.range(0, 200_000, numPartitions=16).selectExpr(
        f"{ip_expr} AS client_ip"
    )
    actual = collect_rows(heavy_hitters(logs), "approx_requests", "total_requests")
    assert actual == multiset((1000, 200_000), (1000, 200_000))

"""Tests that every report with a reference SQL query returns exactly that query's result."""

import pytest

from logtally.reports import all_reports, get_reference_sql
from tests.comparison import assert_matches_sql, run_sql

REPORTS = all_reports()
REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if get_reference_sql(report)
]
REPORTS_WITH_LOOKUP_JOIN = [
    "checkout_funnel",
    "dedupe_redelivered_requests",
    "page_transitions",
    "quarantine_malformed_lines",
    "redelivered_files",
    "request_bursts",
    "stream_late_row_routing",
    "subject_access_export",
    "subject_erasure",
    "traffic_by_network",
    "visitor_sessions",
]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    sql = get_reference_sql(REPORTS[name])
    for data_dir in (sample_dir, awkward_dir):
        assert run_sql(
            sql, data_dir
        ).num_rows, f"{data_dir} does not exercise this report"
    assert_matches_sql(spark, REPORTS[name], sql, sample_dir, awkward_dir, empty_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_LOOKUP_JOIN)
def test_report_matches_sql_without_broadcasts(
    spark, awkward_dir, without_broadcasts, name
):
    assert_matches_sql(
        spark, REPORTS[name], get_reference_sql(REPORTS[name]), awkward_dir
    )

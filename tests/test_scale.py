"""Tests for query plan properties that determine scalability on large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    spark_partition_id,
    timestamp_seconds,
)

from logtally.functions.times import HOUR, MINUTE, time_bucket_index
from logtally.operators.joins import lookup_join, with_group_values
from logtally.operators.sequences import (
    merge_boundary_runs,
    find_runs_within_slices,
    with_max_before,
    with_trailing,
)
from logtally.quality.redelivery import drop_redelivered_requests
from logtally.reports import all_reports
from logtally.sources.tables import request_logs
from logtally.visitors.sessions import visitor_sessions
from tests.builders import collect_rows

ROW_COUNT = 40_000


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(report_name: str) -> str:
        all_reports()[report_name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("ecommerce_audit", 1, ["membership"]),
        (
            "request_audit",
            2,
            ["client_ip", "uri", "status_code", "response_size_bytes"],
        ),
        (
            "approx_request_audit",
            1,
            ["client_ip", "uri", "status_code", "response_size_bytes"],
        ),
        ("redact_uri_parameters", 2, ["uri"]),
        ("flag_status", 0, ["request_ts", "method", "uri", "status_code"]),
    ],
)
def test_plan_has_one_column_pruned_scan_expected_shuffles_and_no_python_udfs(
    plan_of, name, shuffles, columns
):
    plan = plan_of(name)
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert "Python" not in plan


def test_login_filter_is_pushed_down(plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: (.*)", plan_of("login_guessing_alerts")
    )
    assert "EqualTo(method,POST)" in pushed_filters
    assert "StringStartsWith(uri,/login?)" in pushed_filters


@pytest.mark.parametrize("name", ["top_error_uris", "scanner_suspects"])
def test_ranking_applies_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(name))


@pytest.mark.parametrize(
    ("job", "passes"), [(visitor_sessions, 1), (drop_redelivered_requests, 2)]
)
def test_disabling_broadcasts_adds_no_input_scans(
    spark, awkward_dir, request, job, passes
):
    logs_df = request_logs(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    expected = collect_rows(job(logs_df))
    request.getfixturevalue("without_broadcasts")
    assert collect_rows(job(logs_df.mapInArrow(count_rows, logs_df.schema))) == expected
    assert rows_read.value == passes * logs_df.count()


@pytest.fixture
def fixed_partitions(spark, without_broadcasts):
    """Disable adaptive query execution, which would coalesce a small shuffle into one partition."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


OPERATORS = {
    "lookup_join": lambda df: lookup_join(
        df.select("key"), df.select("key").distinct(), ["key"]
    ),
    "with_group_values": lambda df: with_group_values(
        df, ["key"], count("*").alias("n")
    ),
    "with_max_before": lambda df: with_max_before(
        df, "before", col("at"), ["key"], "at"
    ),
    "with_trailing": lambda df: with_trailing(
        df, ["key"], "at", MINUTE, "both", n=(F.sum, "weight")
    ),
    "runs": lambda df: merge_boundary_runs(
        find_runs_within_slices(df, ["key"], "hour"), ["key"]
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, fixed_partitions, name):
    event_time = timestamp_seconds(col("id") * 20)
    skewed_df = spark.range(0, ROW_COUNT, numPartitions=64).select(
        least("id", lit(0)).alias("key"),
        event_time.alias("at"),
        time_bucket_index(event_time, HOUR).alias("hour"),
        (col("id") % 2).alias("state"),
        lit(1).alias("weight"),
    )
    result = (
        OPERATORS[name](skewed_df).withColumn("task", spark_partition_id()).toArrow()
    )
    assert result.num_rows == ROW_COUNT
    assert (
        max(result["task"].value_counts().field("counts").to_pylist()) < ROW_COUNT / 3
    )

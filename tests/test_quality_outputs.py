"""Tests for the side outputs of the data quality jobs. The malformed lines are synthetic."""

from logtally.domains import REQUEST
from logtally.quality.cleaning import clean_accesses
from logtally.quality.redelivery import drop_redelivered_requests
from logtally.quality.validation import quarantine_lines
from tests.builders import (
    access,
    at,
    multiset,
    make_df,
    request,
    request_log,
    collect_rows,
    shop_log,
)


def test_valid_lines_are_parsed_and_malformed_lines_are_quarantined(spark, tmp_path):
    raw_lines = [
        REQUEST.header,
        '2025-03-03 00:00:00,,GET,/,200,,"a, b"',
        " ",
        ",,GET,/,two,,",
        "junk",
    ]
    files_df = make_df(
        spark,
        "file_id BIGINT, log_domain STRING, object_key STRING",
        [(1, "request", "raw/logs/a.csv")],
    )
    lines_df = make_df(
        spark,
        "file_id BIGINT, line_no BIGINT, line_text STRING",
        [(1, *line) for line in enumerate(raw_lines, 1)],
    )
    quarantined_df = quarantine_lines(files_df, lines_df, str(tmp_path))

    assert collect_rows(quarantined_df, "line_no", "line_text", "reason") == multiset(
        (4, ",,GET,/,two,,", "bad_number"), (5, "junk", "too_few_fields")
    )
    accepted_df = spark.read.parquet(f"{tmp_path}/request/verdict=accepted")
    assert collect_rows(accepted_df, *REQUEST.schema.names) == multiset(
        (at(), None, "GET", "/", 200, None, "a, b")
    )


def test_cleaning_records_all_rule_violations_and_drops_sensitive_columns(
    spark, tmp_path
):
    rows = [
        access(membership=" PREMIUM"),
        access(membership=None, age=121, returned_amount=1.0),
    ]
    clean_accesses(shop_log(spark, *rows), f"{tmp_path}/out")

    valid_df = spark.read.parquet(f"{tmp_path}/out/verdict=valid")
    (quarantined_row,) = spark.read.parquet(
        f"{tmp_path}/out/verdict=quarantined"
    ).collect()
    assert collect_rows(valid_df, "tier") == multiset(("premium",))
    assert quarantined_row.tier == "unknown"
    assert quarantined_row.broken_rules == ["impossible_age", "refund_exceeds_sales"]
    assert {"ip", "language", "pay_method"}.isdisjoint(
        [*valid_df.columns, *quarantined_row.asDict()]
    )


def test_deduplication_keeps_near_duplicate_requests(spark):
    variants = [
        {},
        {"request_ts": at(microseconds=1)},
        {"method": None},
        {"method": ""},
        {"method": "null"},
        {"method": "-1"},
        {"method": "GET/", "uri": ""},
        {"method": "/", "uri": None},
    ]
    rows = [
        request(landed_at=at(hours=hour), **variant)
        for hour, variant in enumerate(variants)
    ]
    assert drop_redelivered_requests(request_log(spark, *rows)).count() == len(rows)

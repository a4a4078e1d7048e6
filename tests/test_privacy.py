"""Tests for pseudonymization, data subject requests, retention and differential privacy.

All secrets and IP addresses are synthetic.
"""

import hmac
import statistics
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql.functions import col

from logtally.domains import ECOMMERCE, REQUEST
from logtally.functions.hashing import hmac_sha256_hex
from logtally.functions.uris import redacted, route_of
from logtally.operators.events import union_events
from logtally.operators.privacy import drop_sensitive_columns, pseudonymize
from logtally.privacy import subjects
from logtally.privacy.disclosure import PUBLIC_TIERS, private_tier_counts
from logtally.privacy.retention import RetainedLog
from logtally.sources.tables import ecommerce_logs, request_logs
from logtally.storage.versioned import LoadId
from logtally.visitors.profiles import sample_visitors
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

HASH = "f5047344122f0dee9974ba6761e61c6b8649e1f3968d13a635ebbf7be53a3a0d"


def subject_requests(spark, *rows):
    return make_df(spark, "request_id BIGINT, ip STRING, kind STRING", list(rows))


def test_pseudonymize_hashes_ips_consistently_across_logs_and_drops_sensitive_columns(
    spark,
):
    requests_df = pseudonymize(
        request_log(spark, request(), request(client_ip=None)), REQUEST
    )
    shop_df = pseudonymize(shop_log(spark, access()), ECOMMERCE)
    assert collect_rows(requests_df, "client_ip_hash") == multiset((HASH,), (None,))
    assert collect_rows(shop_df, "ip_hash") == multiset((HASH,))
    assert {"client_ip", "ip", "language", "pay_method"}.isdisjoint(
        requests_df.columns + shop_df.columns
    )


def test_drop_sensitive_columns_raises_on_unknown_column(spark):
    with pytest.raises(ValueError, match="paymethod"):
        drop_sensitive_columns(shop_log(spark, access()), ["ip", "paymethod"])


@pytest.mark.parametrize("secret", [b"", b"short", bytes(range(64)), bytes(range(200))])
def test_hmac_sha256_matches_standard_library(spark, secret):
    messages = ["", "2025-03-03|10.0.0.1", "é🧺" * 100]
    messages_df = make_df(spark, "message STRING", [(message,) for message in messages])
    hashed_df = messages_df.select(
        "message", hmac_sha256_hex(secret, col("message")).alias("mac")
    )
    assert collect_rows(hashed_df) == multiset(
        *[(m, hmac.digest(secret, m.encode(), "sha256").hex()) for m in messages]
    )


@pytest.mark.parametrize("rewrite", [redacted, route_of])
def test_uri_rewrite_is_idempotent(spark, awkward_dir, rewrite):
    rewritten_df = request_logs(spark, awkward_dir).select(
        rewrite(col("uri")).alias("uri")
    )
    assert rewritten_df.filter(~rewrite(col("uri")).eqNullSafe(col("uri"))).isEmpty()


def test_smaller_sample_is_subset_of_larger_sample(spark, sample_dir):
    logs = request_logs(spark, sample_dir)
    small_sample, large_sample, full_sample = [
        collect_rows(sample_visitors(logs, rate), "client_ip_hash")
        for rate in (0.1, 0.3, 1)
    ]
    assert (
        small_sample
        and small_sample.items() < large_sample.items() < full_sample.items()
    )
    assert full_sample.total() == logs.filter("client_ip IS NOT NULL").count()


def test_export_includes_all_fields_and_is_retrievable_by_request_id(spark, tmp_path):
    events = union_events(
        request_log(spark, request(), request(client_ip="other")),
        shop_log(spark, access()),
    )
    access_requests_df = subject_requests(
        spark,
        (1, "10.0.0.1", "access"),
        (17, "nobody", "access"),
        (-1, "other", "access"),
    )
    export_dir = str(tmp_path / "export")
    subjects.export_subject_rows(events, access_requests_df, export_dir)

    def read_exported_rows(request_id):
        return collect_rows(
            subjects.read_export(spark, export_dir, request_id),
            "address",
            "method",
            "language",
        )

    assert read_exported_rows(1) == multiset(
        ("10.0.0.1", "GET", None), ("10.0.0.1", None, "pt")
    )
    assert read_exported_rows(17) == multiset((None, None, None))
    assert read_exported_rows(-1) == multiset(("other", "GET", None))


def test_erasure_preserves_other_rows_and_is_idempotent(spark, tmp_path):
    retained_rows = [
        request(client_ip=" 10.0.0.1"),
        request(client_ip=None),
        request(client_ip=None),
    ]
    logs = request_log(spark, request(), request(source_file="b.csv"), *retained_rows)
    addresses_df = subjects.addresses_to_erase(
        subject_requests(spark, (1, "10.0.0.1", "erase"), (2, None, "erase"))
    )
    first_receipts_df = subjects.erase_subjects(
        logs, REQUEST, addresses_df, str(tmp_path / "first")
    )
    output_df = spark.read.parquet(str(tmp_path / "first"))
    second_receipts_df = subjects.erase_subjects(
        output_df, REQUEST, addresses_df, str(tmp_path / "second")
    )

    assert collect_rows(first_receipts_df) == multiset(
        ("request", "a.csv", 4, 1, 3, 1), ("request", "b.csv", 1, 1, 0, 1)
    )
    assert collect_rows(output_df) == collect_rows(request_log(spark, *retained_rows))
    assert collect_rows(second_receipts_df) == multiset(
        ("request", "a.csv", 3, 0, 3, 0)
    )


def test_erasure_raises_if_address_remains_in_output(spark, tmp_path):
    logs = request_log(spark, request())
    addresses_df = subjects.addresses_to_erase(
        subject_requests(spark, (1, "10.0.0.1", "erase"))
    )
    with mock.patch.object(subjects, "write_parquet", return_value=logs):
        with pytest.raises(subjects.IncompleteErasureError):
            subjects.erase_subjects(logs, REQUEST, addresses_df, str(tmp_path))


def test_purge_commits_summaries_before_deleting_detail_and_is_idempotent(
    spark, tmp_path
):
    retained_log = RetainedLog(spark, str(tmp_path))
    today = at(days=15).date()
    rows = [
        request(),
        request(request_ts=None, status_code=500),
        request(request_ts=at(days=1)),
    ]
    retained_log.load(request_log(spark, *rows), LoadId("archive"))
    for table in (retained_log.summaries, retained_log.detail):
        with mock.patch.object(
            table.journal, "publish", side_effect=OSError
        ), pytest.raises(OSError):
            retained_log.purge(today)
        assert retained_log.detail.read().count() == 3
    for _ in range(2):
        retained_log.purge(today)

    assert collect_rows(retained_log.contents()) == multiset(
        (at().date(), 0, 1, 2, 1), (at(days=1).date(), 1, 0, 0, 0)
    )
    stored_df = spark.read.parquet(f"{tmp_path}/detail/data")
    assert collect_rows(stored_df, "log_date") == multiset((at(days=1).date(),))


def test_purge_merges_late_row_into_summary_and_reports_partitions_from_other_runs(
    spark, tmp_path
):
    retained_log = RetainedLog(spark, str(tmp_path))
    today = at(days=15).date()
    retained_log.load(request_log(spark, request(), request()), LoadId("archive"))
    assert retained_log.purge(today) == []
    late_row = request(client_ip="late", response_size_bytes=400, status_code=500)
    RetainedLog(spark, str(tmp_path)).load(request_log(spark, late_row), LoadId("late"))

    (remaining_partition,) = retained_log.purge(today)
    assert remaining_partition.endswith("log_date=2025-03-03")
    assert collect_rows(retained_log.summary_metrics()) == multiset(
        (at().date(), "/", 3, 2, 200.0, 2, 1)
    )


def test_private_counts_include_each_visitor_once_in_latest_public_tier(
    spark, awkward_dir
):
    shop_df = ecommerce_logs(spark, awkward_dir)
    rows = collect_rows(shop_df, "accessed_date", "membership", "ip")
    valid_rows = sorted(
        row for row in rows if None not in row and row[1] in PUBLIC_TIERS
    )
    true_counts = Counter({ip: tier for _, tier, ip in valid_rows}.values())

    low_noise_rows = private_tier_counts(shop_df, epsilon=1e6).collect()
    actual = {row.membership: row.noisy_visitors for row in low_noise_rows}
    assert actual == pytest.approx(
        {tier: true_counts[tier] for tier in PUBLIC_TIERS}, abs=0.01
    )


def test_laplace_noise_has_expected_scale_and_is_fixed_per_release(spark):
    releases = [private_tier_counts(shop_log(spark), epsilon=0.1) for _ in range(40)]
    noise = [row.noisy_visitors for release in releases for row in release.collect()]
    assert len(set(noise)) == 200
    # Laplace noise of scale 10 has mean absolute value 10; the bounds allow five standard errors.
    assert 6 < statistics.fmean(map(abs, noise)) < 14.5
    assert abs(statistics.fmean(noise)) < 5.5
    assert collect_rows(releases[0]) == collect_rows(releases[0])


@pytest.mark.parametrize("epsilon", [0, -1, float("inf"), float("nan")])
def test_rejects_non_positive_or_non_finite_epsilon(spark, epsilon):
    with pytest.raises(ValueError):
        private_tier_counts(shop_log(spark), epsilon)

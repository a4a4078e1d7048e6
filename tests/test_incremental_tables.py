"""Tests for incrementally loaded tables."""

from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException

from logtally.domains import REQUEST
from logtally.operators.metrics import audit_of_partials
from logtally.plans import daily_metrics, queries
from logtally.plans.audits import request_audit
from logtally.plans.daily_metrics import DailyUriMetrics
from logtally.plans.metrics_store import MetricsStore
from logtally.plans.running_totals import RunningUriTotals
from logtally.reports import all_reports
from logtally.sources.increments import ArchiveChangedError
from logtally.storage.versioned import LoadId, day_number
from tests.awkward_tables import write_tables
from tests.builders import (
    MONDAY,
    access,
    at,
    multiset,
    with_read_counter,
    request,
    request_log,
    collect_rows,
)

MON = MONDAY.date()
TUE = at(days=1).date()
NEXT_MON = at(days=7).date()


def assert_load_fails(table, method_name: str, load_fn):
    with mock.patch.object(table, method_name, side_effect=OSError), pytest.raises(
        OSError
    ):
        load_fn()


def test_upsert_is_idempotent_across_load_ids(spark, tmp_path):
    store = MetricsStore.in_folder(spark, REQUEST, str(tmp_path))
    batch_df = request_audit(request_log(spark, request(), request(uri=None)), MONDAY)
    store.upsert(batch_df, LoadId("first"))
    initial_rows = collect_rows(store.table.read())
    store.upsert(batch_df, LoadId("second"))
    assert (
        collect_rows(store.table.read())
        == initial_rows
        == multiset(("/", 1, 1, 100.0, 1, 0, MONDAY))
    )


def test_late_load_recomputes_only_affected_days_and_deduplicates_visitors(
    spark, tmp_path
):
    daily = DailyUriMetrics(spark, str(tmp_path))
    daily.load(
        request_log(spark, request(), request(request_ts=at(days=1))), LoadId("first")
    )
    tuesday_partitions = daily.metrics.current().folders_of({day_number(TUE)})
    late_df = request_log(
        spark, request(response_size_bytes=400), request(client_ip="10.0.0.2")
    )
    assert_load_fails(
        daily.metrics, "replace", lambda: daily.load(late_df, LoadId("late"))
    )
    for _ in range(2):
        daily.load(late_df, LoadId("late"))

    assert collect_rows(daily.metrics.read()) == multiset(
        (MON, "/", 3, 2, 200.0, 3, 0), (TUE, "/", 1, 1, 100.0, 1, 0)
    )
    assert daily.metrics.current().folders_of({day_number(TUE)}) == tuesday_partitions
    assert daily.metrics.current().number == 2


def test_late_load_aggregates_only_affected_uris_and_preserves_others(spark, tmp_path):
    daily = DailyUriMetrics(spark, str(tmp_path))
    initial_df = request_log(
        spark, request(), request(uri=None), request(uri="/untouched")
    )
    daily.load(initial_df, LoadId("first"))
    daily.partials.compact()
    aggregated_uris = set()

    def audit_spy(partials_df, *args):
        aggregated_uris.update(row.uri for row in partials_df.collect())
        return audit_of_partials(partials_df, *args)

    with mock.patch.object(daily_metrics, "audit_of_partials", audit_spy):
        daily.load(request_log(spark, request(), request(uri=None)), LoadId("late"))

    assert aggregated_uris == {"/", None}
    assert collect_rows(daily.metrics.read(), "uri", "total_accesses") == multiset(
        ("/", 2), (None, 2), ("/untouched", 1)
    )


def test_next_load_completes_interrupted_load(spark, tmp_path):
    daily = DailyUriMetrics(spark, str(tmp_path))
    daily.load(request_log(spark, request()), LoadId("first"))
    late_df = request_log(spark, request())
    assert_load_fails(
        daily.metrics, "replace", lambda: daily.load(late_df, LoadId("late"))
    )
    daily.load(request_log(spark, request(uri="/next")), LoadId("next"))
    expected = multiset(("/", 2), ("/next", 1))
    assert collect_rows(daily.metrics.read(), "uri", "total_accesses") == expected
    daily.load(late_df, LoadId("late"))
    assert collect_rows(daily.metrics.read(), "uri", "total_accesses") == expected


def test_running_totals_resume_from_persisted_state(spark, tmp_path):
    first_week_df = request_log(
        spark, request(), request(uri="/once"), request(client_ip=None)
    )
    RunningUriTotals(spark, str(tmp_path)).load(first_week_df, LoadId("weeks", 1))
    totals = RunningUriTotals(spark, str(tmp_path))
    second_week_df = request_log(
        spark,
        request(landed_at=at(days=7), response_size_bytes=None),
        request(landed_at=at(days=13), client_ip="10.0.0.2", response_size_bytes=400),
    )
    assert_load_fails(
        totals.totals, "append", lambda: totals.load(second_week_df, LoadId("weeks", 2))
    )
    for _ in range(2):
        totals.load(second_week_df, LoadId("weeks", 2))

    assert collect_rows(totals.read()) == multiset(
        (MON, "/", 2, 1, 100.0, 2, 0, 1),
        (MON, "/once", 1, 1, 100.0, 1, 0, 1),
        (NEXT_MON, "/", 4, 2, 200.0, 4, 0, 1),
    )
    assert "10.0.0." not in str(collect_rows(totals.visitors.read()))
    with pytest.raises(ValueError, match="already reached"):
        totals.load(first_week_df, LoadId("weeks", 3))


def test_running_totals_skip_late_data_scan_for_new_week(spark):
    weekly_rows = [request(landed_at=at(weeks=week)) for week in range(3)]
    logs, rows_read = with_read_counter(request_log(spark, *weekly_rows))
    with mock.patch.object(queries, "request_logs", return_value=logs):
        totals_df = queries.cumulative_uri_metrics(spark, "unused")
    assert collect_rows(totals_df, "total_accesses", "new_visitors") == multiset(
        (1, 1), (2, 0), (3, 0)
    )
    # Expect one scan to list the weeks, then two per week: one for visitors and one for totals.
    assert rows_read.value / len(weekly_rows) == 1 + 2 * len(weekly_rows)


def test_running_totals_reject_rows_before_load_start_date(spark, tmp_path):
    totals = RunningUriTotals(spark, str(tmp_path))
    logs = request_log(spark, request())
    totals.load(logs, LoadId("weeks", 0), not_before=day_number(MON))
    with pytest.raises(SparkRuntimeException, match="before the first day"):
        totals.load(logs, LoadId("weeks", 1), not_before=day_number(NEXT_MON))
    assert collect_rows(totals.read(), "load_week", "total_accesses") == multiset(
        (MON, 1)
    )


@pytest.mark.parametrize("named", [False, True], ids=["weeks found", "weeks named"])
def test_running_totals_handle_nulls_duplicates_partial_week_and_empty_load(
    spark, tmp_path, named
):
    totals = RunningUriTotals(spark, str(tmp_path))

    def load_batch(load_number: int, week: int, *rows: dict):
        logs = request_log(
            spark, *[row | {"landed_at": at(weeks=week)} for row in rows]
        )
        load_kwargs = {"not_before": day_number(MON) + 7 * week} if named else {}
        totals.load(logs, LoadId("weeks", load_number), **load_kwargs)

    blank_row = request(
        uri="", client_ip=None, status_code=None, response_size_bytes=None
    )
    load_batch(0, 0, request(), request(), request(uri=None), blank_row)
    load_batch(
        1,
        1,
        request(client_ip="b", status_code=500),
        request(uri="/a"),
        request(uri="/b"),
    )
    load_batch(2, 1, request(client_ip="c"), request(), request(uri="/a"), blank_row)
    load_batch(3, 2)

    assert collect_rows(totals.read()) == multiset(
        (MON, "/", 2, 1, 100.0, 2, 0, 1),
        (MON, "", 1, 0, None, 0, 0, 0),
        (NEXT_MON, "/", 5, 3, 100.0, 4, 1, 2),
        (NEXT_MON, "/a", 2, 1, 100.0, 2, 0, 1),
        (NEXT_MON, "/b", 1, 1, 100.0, 1, 0, 1),
        (NEXT_MON, "", 2, 0, None, 0, 0, 0),
    )
    with pytest.raises(ValueError, match="already reached"):
        load_batch(4, 0, request())


def run_report_incrementally(spark, base_dir, report_name: str, landed_at):
    report = all_reports()[report_name]
    store_dir = str(base_dir / "store")
    request_rows = [request(), request(uri="/old")]
    shop_rows = [access()]
    report(
        spark,
        write_tables(base_dir, request_logs=request_rows, ecommerce_logs=shop_rows),
        store=store_dir,
    )
    request_rows += [
        request(landed_at=landed_at, client_ip=ip) for ip in ("10.0.0.1", "new")
    ]
    request_rows.append(request(landed_at=landed_at, uri="/old"))
    request_rows.append(request(landed_at=at(days=8), uri="/new"))
    shop_rows += [access(landed_at=landed_at, ip="new")]
    updated_data_dir = write_tables(
        base_dir, request_logs=request_rows, ecommerce_logs=shop_rows
    )
    return report(spark, updated_data_dir, store=store_dir)


def test_incremental_run_reports_changes_since_previous_run(spark, tmp_path):
    changes_df = run_report_incrementally(
        spark, tmp_path, "upsert_uri_changes", at(days=2)
    )
    assert collect_rows(
        changes_df, "uri", "action", "old_accesses", "new_accesses"
    ) == multiset(
        ("/", "replaced", 1, 3),
        ("/old", "replaced", 1, 2),
        ("/new", "inserted", None, 1),
    )


def test_incremental_run_merges_into_existing_sketches(spark, tmp_path):
    rollup_df = run_report_incrementally(
        spark, tmp_path, "visitor_sketch_rollup", at(days=2)
    )
    grand_total_df = rollup_df.filter("log_domain = 'both' AND grain = 'all'")
    assert collect_rows(grand_total_df, "accesses", "approx_visitors") == multiset(
        (8, 2)
    )


def test_incremental_run_raises_on_new_rows_in_already_loaded_period(spark, tmp_path):
    with pytest.raises(ArchiveChangedError, match="new store"):
        run_report_incrementally(spark, tmp_path, "visitor_sketch_rollup", at(hours=1))

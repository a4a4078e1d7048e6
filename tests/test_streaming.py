"""Micro-batch tests for streaming jobs: late data, out-of-order arrival and mid-batch failures."""

import random
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from logtally.domains import ECOMMERCE
from logtally.functions.times import SECOND
from logtally.reports import all_reports, get_reference_sql
from logtally.sources.csv_logs import stream_logs, claim_pending_files
from logtally.sources.tables import read_table, stream_table
from logtally.storage.files import Journal
from logtally.storage.scratch import scratch_path, scratch_scope
from logtally.storage.versioned import LoadId
from logtally.streaming import distinct_requests
from logtally.streaming.counters import ErrorRateStream, MembershipAccessesStream
from logtally.streaming.distinct_requests import DistinctRequestsStream
from logtally.streaming.error_streaks import ErrorStreaksStream
from logtally.streaming.errors_before_purchase import ErrorsBeforePurchaseStream
from logtally.streaming.job import StreamJob
from logtally.streaming.late_rows import LateRowRouter
from logtally.streaming.replay import replay
from logtally.streaming.request_audit import BATCHES_PER_MERGE, RequestAuditStream
from logtally.streaming.shop_visits import ShopVisitsStream
from tests.builders import (
    access,
    at,
    multiset,
    with_read_counter,
    write_log_file,
    request,
    request_log,
    collect_rows,
    shop_log,
)
from tests.comparison import assert_same_table, run_sql


def stage_input_files(job: StreamJob, *input_dfs: DataFrame) -> list[DataFrame]:
    """Append each DataFrame to its own input directory and return a stream for each directory."""
    streams = []
    for i, df in enumerate(input_dfs):
        input_dir = f"{job.folder}/inbox-{i}"
        df.coalesce(2).write.mode("append").parquet(input_dir)
        streams.append(stream_table(job.spark, input_dir, df.schema))
    return streams


def ingest_logs(job: StreamJob, *input_dfs: DataFrame) -> DataFrame:
    job.catch_up(*stage_input_files(job, *input_dfs))
    return job.read()


def ingest_with_failure_after_each_write(job: StreamJob, *input_dfs: DataFrame) -> int:
    original_publish = Journal.publish
    streams = stage_input_files(job, *input_dfs)

    def publish_and_fail(*args):
        original_publish(*args)
        raise OSError("the process was lost")

    with mock.patch.object(Journal, "publish", publish_and_fail):
        for failure_count in count():
            try:
                job.catch_up(*streams)
                return failure_count
            except StreamingQueryException as error:
                assert "the process was lost" in str(error) and failure_count < 5


def test_audit_counts_returning_visitor_once_and_rejects_null_uris(spark, tmp_path):
    job = RequestAuditStream(spark, str(tmp_path))
    initial_df = ingest_logs(
        job, request_log(spark, request(), request(uri="/other"), request(uri=None))
    )
    updated_df = ingest_logs(
        job,
        request_log(spark, request(), request(client_ip="b"), request(client_ip=None)),
    )

    columns = ("uri", "total_accesses", "unique_visitors")
    assert collect_rows(initial_df, *columns) == multiset(("/", 1, 1), ("/other", 1, 1))
    assert collect_rows(updated_df, *columns) == multiset(("/", 4, 2), ("/other", 1, 1))
    (rejected_row,) = job.rejects.read().collect()
    assert rejected_row.uri is None
    assert "10.0.0.1" not in rejected_row.asDict().values()


def test_deduplication_stores_requests_once_in_few_files_without_extra_columns(
    spark, tmp_path
):
    job = DistinctRequestsStream(spark, str(tmp_path))
    rows = [request(request_ts=at(seconds=i)) for i in range(40)]
    rows += [request(request_ts=None), request(client_ip=None), request(client_ip="")]
    ingest_logs(job, request_log(spark, *rows[10:], *rows[30:]))
    assert ingest_logs(job, request_log(spark, *rows, *rows)).count() == len(rows)
    files = list(tmp_path.joinpath("requests").rglob("part-*.parquet"))
    assert [pq.read_schema(file).names for file in files] == [job.read().columns] * 3


def test_deduplication_scans_batch_once_for_count_and_once_for_shuffle(spark, tmp_path):
    job = DistinctRequestsStream(spark, str(tmp_path))
    rows = [request(request_ts=at(minutes=i)) for i in range(40)]
    batch_df, rows_read = with_read_counter(job.plan(request_log(spark, *rows)))
    with mock.patch.object(distinct_requests, "_MOST_ROWS_PER_TASK", 10):
        job.apply(batch_df, LoadId("stream"))
    assert rows_read.value == 2 * len(rows)
    assert job.read().count() == len(rows)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_edge_case_requests_are_deduplicated_across_tasks_and_empty_batches(
    spark, awkward_dir, tmp_path, request, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("without_broadcasts")
    job = DistinctRequestsStream(spark, str(tmp_path))
    logs_df = job.plan(read_table(spark, awkward_dir, "request_logs"))
    batches = [
        logs_df.filter("status_code = 200"),
        job.plan(request_log(spark)),
        logs_df.union(logs_df),
    ]
    with mock.patch.object(
        distinct_requests, "_MOST_ROWS_PER_TASK", logs_df.count() // 5
    ):
        for batch_id, batch_df in enumerate(batches):
            job.apply(batch_df, LoadId("stream", batch_id))
    expected = run_sql(
        get_reference_sql(all_reports()["stream_dedupe_requests"]), awkward_dir
    )
    assert_same_table(job.read(), expected)


@pytest.mark.parametrize("instant", [at(), None])
def test_requests_with_same_timestamp_are_distributed_across_tasks(
    spark, tmp_path, instant
):
    job = DistinctRequestsStream(spark, str(tmp_path))
    rows = [request(request_ts=instant, uri=f"/{i}") for i in range(400)]
    with mock.patch.object(distinct_requests, "_MOST_ROWS_PER_TASK", 100):
        job.apply(job.plan(request_log(spark, *rows[:320])), LoadId("stream", 0))
        job.apply(job.plan(request_log(spark, *rows[300:])), LoadId("stream", 1))

    # The second batch deduplicates 100 rows against 320 stored rows; each task writes one file.
    assert (
        len(job.requests.read_folders(job.requests.current().added).inputFiles()) == 5
    )
    assert collect_rows(job.read(), "uri") == multiset(*[(row["uri"],) for row in rows])


def test_backfilled_job_ingests_live_files_and_rejects_second_backfill(spark, tmp_path):
    job = RequestAuditStream(spark, str(tmp_path))
    archive_df = request_log(spark, request())
    replay(job, archive_df)
    with pytest.raises(ValueError, match="already holds a job"):
        replay(job, archive_df)
    result_df = ingest_logs(
        job, request_log(spark, request(), request(client_ip="new"))
    )
    assert collect_rows(result_df, "total_accesses", "unique_visitors") == multiset(
        (3, 2)
    )


def test_backfill_does_not_write_raw_ip_addresses(spark):
    with scratch_scope(spark):
        job = RequestAuditStream(spark, scratch_path(spark, "audit"))
        replay(job, request_log(spark, request(), request(uri=None)))
        files = list(
            Path(job.folder.removeprefix("file:")).parent.rglob("part-*.parquet")
        )
        file_contents = str([pq.ParquetFile(file).read().to_pylist() for file in files])
    assert any("inbox" in str(file) for file in files)
    assert "10.0.0.1" not in file_contents


def test_audit_batch_writes_only_affected_uris_and_storage_stays_bounded(
    spark, tmp_path
):
    job = RequestAuditStream(spark, str(tmp_path), state_partitions=1)
    ingest_logs(job, request_log(spark, *[request(uri=f"/{i}") for i in range(50)]))
    single_uri_df = request_log(spark, request(uri="/7"))
    ingest_logs(job, single_uri_df)
    assert job.totals.read_folders(job.totals.current().added).count() == 1

    for i in range(2 * BATCHES_PER_MERGE):
        pq.write_table(single_uri_df.toArrow(), tmp_path / f"inbox-0/{i}.parquet")
    job.catch_up(
        stream_table(
            spark, f"{tmp_path}/inbox-0", single_uri_df.schema, max_batch_bytes=1
        )
    )
    totals = collect_rows(job.read(), "total_accesses", "unique_visitors")
    assert totals == {(1, 1): 49, (2 + 2 * BATCHES_PER_MERGE, 1): 1}
    assert len(job.totals.unused_folders()) <= BATCHES_PER_MERGE


def test_membership_stream_continuously_ingests_files_regardless_of_name(
    spark, tmp_path
):
    job = MembershipAccessesStream(spark, str(tmp_path / "job"))
    raw_dir = tmp_path / "raw"
    query = job.start(stream_logs(spark, str(raw_dir), ECOMMERCE), every=SECOND / 5)
    try:
        lines = [
            "2025-03-03 00:59:59.999,,,,,,,,,Normal",
            "2025-03-03 01:00:00" + "," * 1_000_000,
            "no time,,,,,,,,,Normal",
        ]
        write_log_file(raw_dir, "held/nested.csv", *lines, domain=ECOMMERCE)
        for file_count, filename in enumerate(["a.csv", "a.csv", "_b c.csv"], 1):
            write_log_file(raw_dir, "upload.tmp", *lines, domain=ECOMMERCE).rename(
                raw_dir / filename
            )
            claim_pending_files(spark, str(raw_dir))
            # The first call can return early if a trigger listed files just before this one landed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_rows(job.read()) == multiset(
                (at(), "Normal", file_count), (at(hours=1), None, file_count)
            )
    finally:
        query.stop()


def test_counter_sets_state_partitions_without_changing_session_config(spark, tmp_path):
    with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
        ingest_logs(
            ErrorRateStream(spark, str(tmp_path)), request_log(spark, request())
        )
    partition_dirs = list((tmp_path / "checkpoint/main/state/0").glob("[0-9]*"))
    assert len(partition_dirs) == ErrorRateStream.state_partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_delivery_split_across_batches_does_not_mark_its_own_rows_late(spark, tmp_path):
    def ingest_request(**fields):
        result_df = ingest_logs(
            LateRowRouter(spark, str(tmp_path)), request_log(spark, request(**fields))
        )
        return collect_rows(
            result_df.filter(result_df.hour_start == at()), "on_time_rows", "late_rows"
        )

    ingest_request(request_ts=at(hours=3), landed_at=at(hours=4))
    assert ingest_request(landed_at=at(hours=4)) == multiset((1, 0))
    assert ingest_request(landed_at=at(hours=5), uri="/late") == multiset((1, 1))
    assert ingest_request(landed_at=at(hours=1), uri="/out-of-order") == multiset(
        (1, 2)
    )

    late_df = LateRowRouter(spark, str(tmp_path)).late.read()
    assert collect_rows(late_df, "uri") == multiset(("/late",), ("/out-of-order",))
    assert "10.0.0.1" not in str(collect_rows(late_df))


def test_late_access_merges_two_visits_across_midnight(spark, tmp_path):
    job = ShopVisitsStream(spark, str(tmp_path))
    start_ts, end_ts = at(minutes=-30), at(minutes=30)
    initial_df = ingest_logs(
        job,
        shop_log(spark, access(accessed_date=start_ts), access(accessed_date=end_ts)),
    )
    merged_df = ingest_logs(job, shop_log(spark, access(accessed_date=at(), sales=5.0)))
    assert initial_df.count() == 2
    assert collect_rows(merged_df.drop("ip_hash")) == multiset(
        (start_ts, end_ts, 3, 5.0)
    )


def test_late_error_from_previous_day_matches_stored_purchases(spark, tmp_path):
    job = ErrorsBeforePurchaseStream(spark, str(tmp_path))
    purchase = access(accessed_date=at(minutes=5), sales=9.0)
    assert ingest_logs(
        job, request_log(spark), shop_log(spark, purchase, purchase)
    ).isEmpty()
    errors = [
        request(request_ts=at(minutes=-5, seconds=-offset), status_code=500 + offset)
        for offset in (0, 1)
    ]
    matched_df = ingest_logs(job, request_log(spark, *errors), shop_log(spark))
    assert collect_rows(matched_df.drop("ip_hash")) == {
        (at(minutes=5), 9.0, 1, at(minutes=-5), 500): 2
    }


def test_late_successes_split_then_remove_error_streak(spark, tmp_path):
    job = ErrorStreaksStream(spark, str(tmp_path), min_errors=2)

    def ingest_requests(status_code, *day_offsets):
        rows = [
            request(request_ts=at(days=day), status_code=status_code)
            for day in day_offsets
        ]
        return collect_rows(ingest_logs(job, request_log(spark, *rows)).drop("uri"))

    assert ingest_requests(500, 0, 1, 3) == multiset((at(), at(days=3), 3, None))
    assert ingest_requests(200, 2) == multiset((at(), at(days=1), 2, at(days=2)))
    assert ingest_requests(200, 1) == multiset()

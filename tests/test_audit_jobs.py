"""Test audit jobs across multiple runs, including crash recovery at each stage."""

import logging
import shutil
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from logtally.domains import ECOMMERCE
from logtally.plans.jobs import AuditJob, RunReport, run_audits
from logtally.plans.settings import JobSettings, load_settings
from logtally.sources.file_sets import TaskFolder
from logtally.sources.inventory import FileInventory
from logtally.sources.landing import ingest_once
from logtally.storage.external import ConnectorTable, KeyNotReplaceableError
from logtally.storage.files import ConcurrentWriteError
from tests.builders import at, multiset, write_log_file, collect_rows

FIRST, SECOND = at(days=1), at(days=2)


class SimulatedCrash(Exception):
    pass


def make_settings(base_dir: Path, domain: str = "request") -> JobSettings:
    return JobSettings(
        domain, *[str(base_dir / name) for name in ("raw", "archive", "table", "state")]
    )


@pytest.fixture
def settings(tmp_path):
    return make_settings(tmp_path)


def make_request_line(uri: str, size: str = "10") -> str:
    return f"2025-03-03 00:00:00,10.0.0.1,GET,{uri},200,{size},agent"


def list_relative_paths(folder: str) -> list[str]:
    paths = Path(folder).rglob("*")
    return sorted(str(path.relative_to(folder)) for path in paths if path.is_file())


def read_stored_metrics(job: AuditJob):
    return collect_rows(job.store.table.read(), "uri", "total_accesses", "processed_at")


def run_until_crash(job: AuditJob, target: object, method: str) -> None:
    with mock.patch.object(target, method, side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        job.run(FIRST)


def test_run_upserts_batch_keys_and_preserves_other_keys(spark, settings):
    job = AuditJob(spark, settings)
    write_log_file(
        settings.raw,
        "1.csv",
        make_request_line("/a"),
        make_request_line("/b"),
        make_request_line("/b"),
        make_request_line(""),
    )
    assert job.run(FIRST) == [RunReport("request", "written", 1, 4, 1, 2, 0, 0)]
    write_log_file(
        settings.raw, "2.csv", make_request_line("/b", size=""), make_request_line("/c")
    )
    assert job.run(SECOND) == [RunReport("request", "written", 1, 2, 0, 1, 1, 1)]

    assert read_stored_metrics(job) == multiset(
        ("/a", 1, FIRST), ("/b", 1, SECOND), ("/c", 1, SECOND)
    )
    assert ("/b", None) in collect_rows(
        job.store.table.read(), "uri", "avg_response_size"
    )
    assert collect_rows(job.store.rejects.read(), "uri", "total_accesses") == multiset(
        (None, 1)
    )


def test_run_archives_only_ingested_files(spark, settings):
    content = write_log_file(
        settings.raw, "a b+é.csv", make_request_line("/a")
    ).read_bytes()
    Path(settings.raw, "empty.csv").touch()
    write_log_file(
        settings.raw, "_wide.csv", make_request_line("/wide") + "," * 1_000_000
    )
    ignored_files = ["held/b.csv", "notes.txt", "upload.csv.tmp"]
    for name in ignored_files:
        write_log_file(settings.raw, name, make_request_line("/other"))
    job = AuditJob(spark, settings)
    job.run(FIRST)

    assert read_stored_metrics(job) == multiset(("/a", 1, FIRST), ("/wide", 1, FIRST))
    assert list_relative_paths(settings.raw) == ignored_files
    assert list_relative_paths(settings.archive) == [
        "_wide.csv",
        "a b+é.csv",
        "empty.csv",
    ]
    assert Path(settings.archive, "a b+é.csv").read_bytes() == content


def test_run_without_rows_only_creates_table(spark, settings):
    job = AuditJob(spark, settings)
    assert job.run(FIRST) == [RunReport("request", "skipped", 0)]
    write_log_file(settings.raw, "header-only.csv")
    assert job.run(FIRST) == [RunReport("request", "skipped", 1)]

    assert job.store.table.current().number == 1
    assert list_relative_paths(settings.raw) == ["header-only.csv"]


def test_rerun_without_new_files_is_noop(spark, settings):
    write_log_file(settings.raw, "a.csv", make_request_line("/a"))
    job = AuditJob(spark, settings)
    job.run(FIRST)
    version = job.store.table.current()
    assert job.run(SECOND) == [RunReport("request", "skipped", 0, keys_kept=1)]
    assert job.store.table.current() == version


def test_reused_filename_is_reingested_and_both_files_are_archived(spark, settings):
    job = AuditJob(spark, settings)
    contents = set()
    for uri, run_time in (("/a", FIRST), ("/b", SECOND)):
        contents.add(
            write_log_file(
                settings.raw, "export.csv", make_request_line(uri)
            ).read_text()
        )
        job.run(run_time)

    assert read_stored_metrics(job) == multiset(("/a", 1, FIRST), ("/b", 1, SECOND))
    assert {
        path.read_text() for path in Path(settings.archive).rglob("export.csv")
    } == contents


CRASH_POINTS = {
    "before any write": lambda job: (job.store.rejects, "append"),
    "before the table is published": lambda job: (job.store.table.journal, "publish"),
    "before the archival": lambda job: (job.zone, "archive"),
}


@pytest.mark.parametrize("stop", CRASH_POINTS)
def test_restart_completes_interrupted_batch_before_new_files(spark, settings, stop):
    write_log_file(
        settings.raw,
        "early.csv",
        make_request_line("/a"),
        make_request_line("/b"),
        make_request_line("/b"),
        make_request_line(""),
    )
    failing_job = AuditJob(spark, settings)
    failing_job.store.table.create()
    run_until_crash(failing_job, *CRASH_POINTS[stop](failing_job))
    assert read_stored_metrics(failing_job) in (
        multiset(),
        multiset(("/a", 1, FIRST), ("/b", 2, FIRST)),
    )
    assert list_relative_paths(settings.raw) == ["early.csv"]

    write_log_file(settings.raw, "late +1.csv", make_request_line("/b"))
    job = AuditJob(spark, settings)
    assert job.run(SECOND) == [
        RunReport("request", "written", 1, 4, 1, 2, 0, 0),
        RunReport("request", "written", 1, 1, 0, 0, 1, 1),
    ]
    assert read_stored_metrics(job) == multiset(("/a", 1, FIRST), ("/b", 1, SECOND))
    assert job.store.rejects.read().count() == 1
    assert list_relative_paths(settings.archive) == ["early.csv", "late +1.csv"]


def test_report_is_correct_after_crash_between_upsert_and_state_update(spark, settings):
    write_log_file(settings.raw, "a.csv", make_request_line("/a"))
    failing_job = AuditJob(spark, settings)
    original_upsert = failing_job.store.table.upsert

    def upsert_then_crash(*args):
        original_upsert(*args)
        raise SimulatedCrash

    with mock.patch.object(
        failing_job.store.table, "upsert", upsert_then_crash
    ), pytest.raises(SimulatedCrash):
        failing_job.run(FIRST)
    assert AuditJob(spark, settings).run(SECOND)[0] == RunReport(
        "request", "written", 1, 1, 0, 1
    )


def test_interrupted_archival_resumes_without_affecting_new_file_with_same_name(
    spark, settings
):
    for name in ("moved.csv", "copied.csv", "untouched.csv"):
        write_log_file(settings.raw, name, make_request_line("/a"))
    failing_job = AuditJob(spark, settings)
    run_until_crash(failing_job, failing_job.zone, "archive")
    claimed_df = failing_job.zone.files(failing_job.zone.unfinished())
    failing_job.zone.move_to_archive(claimed_df.filter(col("name") == "moved.csv"))
    # Object store moves are not atomic: they can be interrupted between the copy and the delete.
    shutil.copy(Path(settings.raw, "copied.csv"), settings.archive)
    write_log_file(settings.raw, "moved.csv", make_request_line("/new"))

    job = AuditJob(spark, settings)
    job.run(SECOND)
    assert read_stored_metrics(job) == multiset(("/a", 3, FIRST), ("/new", 1, SECOND))
    assert list_relative_paths(settings.raw) == []
    assert len(list_relative_paths(settings.archive)) == 4


def test_claim_fails_while_previous_batch_is_unfinished(spark, settings):
    write_log_file(settings.raw, "a.csv", make_request_line("/a"))
    AuditJob(spark, settings).zone.claim(FIRST)
    with pytest.raises(RuntimeError, match="must be finished"):
        AuditJob(spark, settings).zone.claim(SECOND)


def test_only_one_concurrent_claim_succeeds(spark, settings):
    write_log_file(settings.raw, "a.csv", make_request_line("/a"))
    slow_zone = AuditJob(spark, settings).zone
    fast_zone = AuditJob(spark, settings).zone
    original_record = slow_zone.record

    def record_after_concurrent_claim(*args):
        fast_zone.claim(FIRST)
        return original_record(*args)

    with mock.patch.object(slow_zone, "record", record_after_concurrent_claim):
        with pytest.raises(ConcurrentWriteError):
            slow_zone.claim(SECOND)
    assert fast_zone.unfinished().run_time == FIRST


def test_inventory_marks_file_arriving_mid_run_as_waiting(spark, settings, tmp_path):
    write_log_file(settings.raw, "a.csv", make_request_line("/a"), "junk")
    write_log_file(settings.raw, "header-only.csv")
    write_log_file(settings.raw, "held/b.csv", make_request_line("/b"))
    zone = AuditJob(spark, settings).zone
    inventory = FileInventory(zone, str(tmp_path / "receipts"))

    def write_with_late_arrival(df, batch):
        write_log_file(settings.raw, "late.csv", make_request_line("/late"))
        inventory.write(df, batch)

    ingest_once(zone, write_with_late_arrival, FIRST)
    assert collect_rows(inventory.read(), "name", "state", "data_rows") == multiset(
        ("a.csv", "archived", 2),
        ("header-only.csv", "archived", 0),
        ("late.csv", "waiting", None),
        ("held/b.csv", "ignored", None),
    )


def test_run_audits_processes_both_domains_at_current_time_and_logs_stages(
    spark, tmp_path, caplog
):
    request_settings = make_settings(tmp_path / "r")
    ecommerce_settings = make_settings(tmp_path / "s", "ecommerce")
    tiers = ["Normal", "Normal", "normal", ""]
    write_log_file(
        ecommerce_settings.raw,
        "a.csv",
        *[f",,,10.0.0.1,,,,,,{tier}" for tier in tiers],
        domain=ECOMMERCE,
    )
    start_time = datetime.now(UTC)
    with caplog.at_level(logging.INFO, "logtally"):
        report_df = run_audits(spark, [request_settings, ecommerce_settings])

    assert collect_rows(report_df) == multiset(
        ("request", "skipped", 0, 0, 0, 0, 0, 0),
        ("ecommerce", "written", 1, 4, 1, 2, 0, 0),
    )
    metrics_df = AuditJob(spark, ecommerce_settings).store.table.read()
    assert collect_rows(metrics_df, "membership", "total_accesses") == multiset(
        ("Normal", 2), ("normal", 1)
    )
    ((run_time,),) = collect_rows(metrics_df, "processed_at")
    assert start_time <= run_time <= datetime.now(UTC)
    assert all(
        stage in caplog.text for stage in ("skipped", "claimed", "written", "archived")
    )


def test_unreadable_file_is_reported_and_retried_without_blocking_others(
    spark, settings
):
    class LockedFolder(TaskFolder):
        def open(self, name):
            if name == "locked.csv":
                raise PermissionError(name)
            return TaskFolder.open(self, name)

    write_log_file(settings.raw, "locked.csv", make_request_line("/locked"))
    write_log_file(settings.raw, "open.csv", make_request_line("/open"))
    job = AuditJob(spark, settings)
    with mock.patch("logtally.sources.landing.TaskFolder", LockedFolder):
        (report,) = job.run(FIRST)
    assert (report.files_found, report.unreadable) == (1, ("locked.csv",))
    job.run(SECOND)
    assert read_stored_metrics(job) == multiset(
        ("/open", 1, FIRST), ("/locked", 1, SECOND)
    )


def test_large_batch_is_archived_by_parallel_tasks(spark, settings, tmp_path):
    class SpyFolder(TaskFolder):
        def holds(self, file):
            (tmp_path / f"task-{TaskContext.get().partitionId()}").touch()
            return TaskFolder.holds(self, file)

    for index in range(480):
        write_log_file(settings.raw, f"{index}.csv", make_request_line("/a"))
    zone = AuditJob(spark, settings).zone
    batch = zone.claim(FIRST)
    with mock.patch("logtally.sources.file_sets.TaskFolder.of", SpyFolder.of):
        zone.archive(batch)
    assert len(list_relative_paths(settings.archive)) == 480
    assert len(list(tmp_path.glob("task-*"))) == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("sink", ["catalog", "parquet", "json"])
def test_append_only_sink_inserts_new_keys_and_rejects_updates(
    spark, settings, tmp_path, sink
):
    if sink == "catalog":
        spark.sql(f"CREATE DATABASE audit_test LOCATION '{tmp_path / 'database'}'")
        settings = replace(settings, table="audit_test.metrics", provider="parquet")
    else:
        options = {"path": str(tmp_path / "database")}
        settings = replace(settings, table="metrics", connector=sink, options=options)
    write_log_file(
        settings.raw,
        "a.csv",
        make_request_line("/a"),
        make_request_line("/a"),
        make_request_line(""),
    )
    job = AuditJob(spark, settings)
    assert job.run(FIRST) == [RunReport("request", "written", 1, 3, 1, 1, 0, 0)]
    job.store.table.upsert(job.store.table.read(), ["uri"])
    assert job.run(SECOND) == [RunReport("request", "skipped", 0, keys_kept=1)]

    write_log_file(
        settings.raw, "b.csv", make_request_line("/a"), make_request_line("/b")
    )
    with pytest.raises(KeyNotReplaceableError, match="'/a'"):
        job.run(SECOND)
    assert read_stored_metrics(job) == multiset(("/a", 2, FIRST))
    assert list_relative_paths(settings.raw) == ["b.csv"]
    assert not list(tmp_path.rglob("uri=*"))


def test_connector_receives_options_and_missing_connector_fails_run(spark, settings):
    connector_config = {
        "connector": "org.apache.spark.sql.cassandra",
        "keyspace": "logs",
        "table": "audit",
    }
    job = AuditJob(spark, replace(settings, **connector_config, options={"ttl": "60"}))
    assert (
        isinstance(job.store.table, ConnectorTable) and job.store.table.replaces_by_key
    )
    assert job.store.table.options == {
        "keyspace": "logs",
        "table": "audit",
        "ttl": "60",
    }

    write_log_file(settings.raw, "a.csv", make_request_line("/a"))
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        job.run(FIRST)
    assert list_relative_paths(settings.raw) == ["a.csv"]


def test_load_settings_expands_environment_variables_in_paths(monkeypatch):
    settings_path = Path(__file__).parents[1] / "examples" / "audit.toml"
    monkeypatch.delenv("LOG_ROOT", raising=False)
    with pytest.raises(ValueError, match="LOG_ROOT"):
        load_settings(settings_path)
    monkeypatch.setenv("LOG_ROOT", "/logs")
    assert load_settings(settings_path)["ecommerce"].raw == "/logs/ecommerce/raw/logs"


@pytest.mark.parametrize(
    "change", [{"domain": "mail"}, {"raw": "/a/", "archive": "/a"}]
)
def test_rejects_invalid_settings(settings, change):
    with pytest.raises(ValueError):
        replace(settings, **change)

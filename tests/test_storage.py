"""Tests for versioned tables, journals and scratch storage."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, lit, raise_error

from logtally.storage import versioned
from logtally.storage.files import ConcurrentWriteError, Folder, Journal
from logtally.storage.parquet import write_parquet
from logtally.storage.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    shared_folder,
)
from logtally.storage.versioned import LoadId, VersionedTable, day_number
from tests.builders import multiset, make_df, collect_rows

SCHEMA = "day DATE, key STRING, value BIGINT"
MON, TUE = date(2025, 3, 3), date(2025, 3, 4)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), SCHEMA, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, list(values))


def test_append_ignores_duplicate_and_stale_load_ids(table, rows):
    for load_id in (
        LoadId("a", 1),
        LoadId("a", 1),
        LoadId("b"),
        LoadId("a", 2),
        LoadId("a", 1),
    ):
        table.append(rows((MON, load_id.source, load_id.sequence)), load_id)
    assert collect_rows(table.read()) == multiset(
        (MON, "a", 1), (MON, "b", 0), (MON, "a", 2)
    )


def test_upsert_is_null_safe_and_rewrites_only_affected_partitions(table, rows):
    table.append(rows((MON, "a", 1), (TUE, "b", 1), (TUE, None, 1), (None, "c", 1)))
    monday_folders = table.current().folders_of({day_number(MON)})
    table.upsert(rows((TUE, None, 2), (TUE, "d", 2), (None, "c", None)), ["day", "key"])

    assert collect_rows(table.read()) == multiset(
        (MON, "a", 1), (TUE, "b", 1), (TUE, None, 2), (TUE, "d", 2), (None, "c", None)
    )
    assert table.current().folders_of({day_number(MON)}) == monday_folders


def test_replace_clears_target_partitions_with_no_new_rows(table, rows):
    table.append(rows((MON, "a", 1), (TUE, "b", 1), (None, "c", 1)))
    table.replace(rows((TUE, "d", 2)), days={day_number(TUE), None})
    assert collect_rows(table.read()) == multiset((MON, "a", 1), (TUE, "d", 2))


def test_read_provides_snapshot_isolation(table, rows):
    table.append(rows((MON, "a", 1)))
    snapshot_df = table.read()
    table.replace(rows((MON, "a", 2)))
    assert collect_rows(snapshot_df) == multiset((MON, "a", 1))
    assert len(table.unused_folders()) == 1


def test_task_failure_during_write_leaves_table_unchanged(table, rows):
    table.append(rows((MON, "a", 1)))
    failing_df = table.read().withColumn("value", raise_error("lost disk").cast("long"))
    with pytest.raises(Exception, match="lost disk"):
        table.replace(failing_df, LoadId("retried"))
    assert collect_rows(table.read()) == multiset((MON, "a", 1))
    assert not table.current().has(LoadId("retried"))


def test_compaction_merges_small_files_per_partition_and_skips_large_files(table, rows):
    for value in range(3):
        table.append(rows((MON, "a", value), (MON, "a", value), (None, "b", value)))
    original_rows = collect_rows(table.read())
    original_version = table.current()
    table.compact(small_file_bytes=1)
    assert table.current() == original_version

    table.compact()
    assert collect_rows(table.read()) == original_rows
    assert len(table.read().inputFiles()) == 2


def test_unpartitioned_table_can_be_opened_by_path_and_compacted(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        VersionedTable.open(spark, str(tmp_path))
    for value in range(2):
        VersionedTable(spark, str(tmp_path), SCHEMA).append(rows((MON, "a", value)))
    reopened_table = VersionedTable.open(spark, str(tmp_path))
    reopened_table.compact()
    assert collect_rows(reopened_table.read()) == multiset((MON, "a", 0), (MON, "a", 1))
    assert len(reopened_table.read().inputFiles()) == 1


def test_appends_trigger_periodic_compaction_and_preserve_metadata(
    table, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "VERSIONS_PER_COMPACTION", 3)
    for value in range(3):
        table.append(rows((MON, "a", value)), last=value)
    assert (table.read().count(), len(table.read().inputFiles())) == (3, 1)
    assert table.current().notes == {"last": 2}


def test_unused_folders_excludes_writes_that_can_still_commit(table, rows):
    with mock.patch.object(table.journal, "publish"):
        table.append(rows((MON, "a", 1)))
    assert table.unused_folders() == []
    table.append(rows((MON, "a", 1)))
    assert len(table.unused_folders()) == 1


def test_days_added_by_returns_partitions_of_earlier_load(table, rows):
    table.append(rows((MON, "a", 1), (None, "a", 1)), LoadId("first"))
    table.append(rows((TUE, "a", 1)), LoadId("second"))
    assert table.days_added_by(LoadId("first")) == {day_number(MON), None}


def test_journal_finds_latest_entry_and_rejects_conflicting_write(spark, tmp_path):
    for entry_number in range(1, 12):
        assert Journal(spark, str(tmp_path)).last_number() == entry_number - 1
        Journal(spark, str(tmp_path)).publish(entry_number, {"number": entry_number})
    journal = Journal(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError):
        journal.publish(11, {"number": "other"})
    assert journal.read(11) == {"number": 11}


def test_write_parquet_does_not_overwrite_existing_path(tmp_path, rows):
    (tmp_path / "precious.txt").touch()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_parquet(rows((MON, "a", 1)), str(tmp_path))
    assert Path(tmp_path, "precious.txt").exists()


def test_materialize_writes_to_shared_folder_and_reports_uncompressed_size(spark):
    result = materialize(
        spark.range(100).select(lit("x" * 10_000).alias("text")), n=count("*")
    )
    shared_dir = Folder(spark, shared_folder(spark))
    assert (result.count, result.observed) == (100, {"n": 100})
    assert result.bytes >= 1_000_000
    assert all(
        Folder(spark, path).uri.startswith(shared_dir.uri)
        for path in result.rows.inputFiles()
    )
    assert scratch_path(spark, "a") != scratch_path(spark, "a")


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(1)).rows
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1)).rows.inputFiles()
    assert not any(Folder(spark, path).exists() for path in scoped_files)
    assert unscoped_df.count() == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)

"""Test the CLI end to end, from arguments to output files and printed tables."""

from pathlib import Path

import pytest

from logtally.cli import main
from logtally.domains import ECOMMERCE
from logtally.reports import all_reports
from logtally.sources.tables import request_logs
from logtally.storage.versioned import VersionedTable
from tests.builders import at, multiset, make_df, write_log_file, collect_rows

SETTINGS_PATH = Path(__file__).parents[1] / "examples" / "audit.toml"


@pytest.fixture
def run(spark, capsys):
    def run_command(*args: object) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_command


def test_single_domain_audit_populates_exportable_table(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setenv("LOG_ROOT", str(tmp_path))
    other_domain_file = write_log_file(tmp_path / "request/raw/logs", "a.csv", ",,,/")
    table_path = tmp_path / "ecommerce/audit_metrics"
    for name in ("a.csv", "b.csv"):
        write_log_file(
            tmp_path / "ecommerce/raw/logs", name, ",,,,,,,,,Normal", domain=ECOMMERCE
        )
        stdout = run(
            "audit",
            "--settings",
            SETTINGS_PATH,
            "--domain",
            "ecommerce",
            "--run-time",
            "2025-03-03",
        )
        assert "written" in stdout
    run("table", "read", table_path, "--output", tmp_path / "out")

    assert collect_rows(spark.read.parquet(f"{tmp_path}/out")) == multiset(
        ("Normal", 1, at())
    )
    assert other_domain_file.exists()
    assert len(run("table", "unused", table_path).splitlines()) == 1


def test_report_accepts_parameters_from_options_file(spark, run, awkward_dir, tmp_path):
    (tmp_path / "options").write_text("--top=1\n")
    run(
        "report",
        "top_error_uris",
        "--data",
        awkward_dir,
        f"@{tmp_path}/options",
        "--output",
        tmp_path / "out",
    )
    assert set(collect_rows(spark.read.parquet(f"{tmp_path}/out"), "error_rank")) == {
        (1,)
    }


def test_ingest_backfills_once_and_appends_landed_files(
    spark, run, awkward_dir, tmp_path
):
    path_options = [
        f"--{name}={tmp_path / name}" for name in ("raw", "archive", "store")
    ]
    for _ in range(2):
        write_log_file(tmp_path / "raw", "a.csv", ",,,/landed")
        run("ingest", *path_options, "--backfill", awkward_dir)
    stored_df = VersionedTable.open(spark, f"{tmp_path}/store/requests").read()
    assert stored_df.count() == request_logs(spark, awkward_dir).count() + 2


def test_stream_processes_available_csv_files(run, tmp_path):
    write_log_file(tmp_path / "raw", "a.csv", ",,,/twice", ",,,/twice")
    stdout = run(
        "stream",
        "dedupe_requests",
        "--request",
        tmp_path / "raw",
        "--store",
        tmp_path / "store",
    )
    assert stdout.count("/twice") == 1


def test_lake_ingests_ecommerce_file_and_erase_removes_subject_from_raw_layer(
    spark, run, tmp_path
):
    # The IP addresses are synthetic test data.
    lines = [f",,,{address},,,,,,Normal,,,,," for address in ("10.9.9.9", "10.0.0.1")]
    write_log_file(tmp_path / "in", "a.csv", *lines, "," * 1_000_000, domain=ECOMMERCE)
    erasure_requests_df = make_df(
        spark, "ip STRING, kind STRING", [("10.9.9.9", "erase")]
    )
    erasure_requests_df.write.parquet(f"{tmp_path}/asks")

    def run_ecommerce_command(command: str, **folders: str) -> None:
        options = [f"--{name}={tmp_path / folder}" for name, folder in folders.items()]
        run(command, "--domain", "ecommerce", *options)

    run_ecommerce_command("lake", raw="in", store="lake", output="ledger")
    run_ecommerce_command(
        "erase", archive="lake/raw", requests="asks", store="erasures"
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/ledger")) == multiset(
        (None, 3, 0, 1, 2, 1, 2)
    )
    assert (tmp_path / "lake/raw/a.csv").read_text().splitlines()[1:-1] == lines[1:]


def test_help_lists_all_reports(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in all_reports())


def test_keyed_pseudonyms_require_explicit_secret(run, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        run("report", "keyed_daily_pseudonyms", "--data", awkward_dir)
    assert "required: --secret" in capsys.readouterr().err

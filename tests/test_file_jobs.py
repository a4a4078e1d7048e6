"""Tests for lake ingestion, schema drift repair and archive erasure. All lines are synthetic."""

from hashlib import sha256
from unittest import mock

import pytest

from logtally.cli import main
from logtally.domains import ECOMMERCE, REQUEST
from logtally.plans.lake import LogLake
from logtally.privacy.archive import ArchiveErasure
from logtally.privacy.subjects import IncompleteErasureError
from logtally.storage.versioned import day_number
from tests.builders import at, multiset, make_df, write_log_file, collect_rows

MON, TUE = at().date(), at(days=1).date()


def make_request_line(day: int, client_ip: str = "10.0.0.1", uri: str = "/") -> str:
    return f"2025-03-{day:02d} 00:00:00,{client_ip},GET,{uri},200,10,agent"


def test_lake_reconciles_row_counts_after_failure_and_recomputes_affected_days(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    lines = [
        make_request_line(3),
        make_request_line(3),
        make_request_line(4),
        make_request_line(3, uri=""),
        "junk",
    ]
    content = write_log_file(landing_dir, "a.csv", *lines).read_bytes()
    lake = LogLake(spark, REQUEST, str(landing_dir), str(tmp_path))
    lake.load()
    tuesday_partitions = lake.metrics.current().folders_of({day_number(TUE)})

    (landing_dir / "again.csv").write_bytes(content.removesuffix(b"\n"))
    write_log_file(
        landing_dir,
        "a.csv",
        make_request_line(3),
        make_request_line(3, "10.0.0.2", "/b"),
    )
    with mock.patch.object(lake.ledger, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        lake.load()
    lake.load()

    assert collect_rows(lake.ledger.read()) == multiset(
        (MON, 8, 3, 1, 4, 2, 2), (TUE, 2, 1, 0, 1, 1, 1), (None, 2, 1, 1, 0, 0, 0)
    )
    metrics = collect_rows(
        lake.metrics.read(), "log_date", "uri", "total_accesses", "unique_visitors"
    )
    assert metrics == multiset((MON, "/", 3, 1), (MON, "/b", 1, 1), (TUE, "/", 1, 1))
    assert lake.metrics.current().folders_of({day_number(TUE)}) == tuesday_partitions
    assert collect_rows(lake.quarantine.read(), "reason") == multiset(
        ("missing_key",), ("too_few_fields",)
    )
    assert "10.0.0." not in str(collect_rows(lake.clean.read()))
    assert (tmp_path / "raw/a.csv").read_bytes() == content
    (clean_row,) = lake.clean.read().filter("uri = '/b'").collect()
    raw_text = (tmp_path / "raw" / clean_row.source_file).read_text()
    assert (
        raw_text[clean_row.position :] == make_request_line(3, "10.0.0.2", "/b") + "\n"
    )


def test_repair_maps_columns_by_name_or_by_position_when_header_is_missing(
    spark, tmp_path
):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / "swapped.csv").write_text(
        'extra, MEMBERSHIP ,ip,membership,duration_secs,language\n"a,b",Gold,10.0.0.1,no,7,pt\n'
    )
    (raw_dir / "headless.csv").write_text(
        "\n2025-03-03 00:00:00,,,10.0.0.2,,,,,,Gold\n,,,,,,,,,Tin\n"
    )
    path_args = [f"--{name}={tmp_path / name}" for name in ("raw", "store", "output")]
    main(["repair", "--domain", "ecommerce", *path_args], spark)

    assert collect_rows(spark.read.parquet(f"{tmp_path}/output")) == multiset(
        ("Gold", 2, 2, at(), 0), ("Tin", 1, 0, None, 1), (None, 0, 0, None, 1)
    )
    repaired_df = spark.read.parquet(f"{tmp_path}/store")
    assert ("swapped.csv", 7) in collect_rows(
        repaired_df, "source_file", "duration_secs"
    )
    assert not set(ECOMMERCE.sensitive) & set(repaired_df.columns)


@pytest.fixture
def erasure(spark, tmp_path):
    (tmp_path / "archive/old").mkdir(parents=True)
    return ArchiveErasure(spark, REQUEST, f"{tmp_path}/archive", f"{tmp_path}/state")


@pytest.fixture
def addresses(spark):
    return make_df(spark, "address STRING", [("10.9.9.9",), ("::9",), ("",)])


def test_interrupted_erasure_resumes_and_preserves_unaffected_bytes(
    tmp_path, erasure, addresses
):
    retained_bytes = b"head\r\n\n,,\xff\nt, 10.9.9.9\nt,x,10.9.9.9\n"
    files = {
        "a.csv": b"t,10.9.9.9\n" + retained_bytes + b'"a,b","::9",GET\r\nt,10.9.9.9',
        "old/_b.txt": b",::9\n",
        "clean.csv": retained_bytes,
        "empty.csv": b"",
    }
    paths = {name: tmp_path / "archive" / name for name in files}
    for name, content in files.items():
        paths[name].write_bytes(content)
    original_stat = paths["clean.csv"].stat()
    original_rewrite = erasure.rewrite

    def rewrite_one_file_then_fail(deletions_df):
        original_rewrite(deletions_df.filter("name = 'a.csv'"))
        (tmp_path / "archive/old/_b.txt.erasure-draft").write_text("half a copy")
        raise OSError

    with mock.patch.object(
        erasure, "rewrite", rewrite_one_file_then_fail
    ), pytest.raises(OSError):
        erasure.run(addresses)
    receipts_df = erasure.run(addresses)

    assert collect_rows(receipts_df.filter("run = 1").drop("run")) == multiset(
        ("a.csv", 8, 3, 5, 2, sha256(retained_bytes).hexdigest()),
        ("old/_b.txt", 1, 1, 0, 1, sha256(b"").hexdigest()),
        ("clean.csv", 5, 0, 5, 0, None),
        ("empty.csv", 0, 0, 0, 0, None),
    )
    assert collect_rows(receipts_df.filter("run = 2"), "lines_erased") == {(0,): 4}
    assert [path.read_bytes() for path in paths.values()] == [
        retained_bytes,
        b"",
        retained_bytes,
        b"",
    ]
    assert set((tmp_path / "archive").rglob("*.*")) == set(paths.values())
    assert paths["clean.csv"].stat().st_mtime_ns == original_stat.st_mtime_ns
    assert "10.9.9.9" not in str(collect_rows(erasure.plan.read()))


def test_erasure_raises_if_address_remains_in_archive(tmp_path, erasure, addresses):
    write_log_file(tmp_path / "archive", "a.csv", make_request_line(3, "10.9.9.9"))
    original_rewrite = erasure.rewrite
    with mock.patch.object(
        erasure, "rewrite", lambda df: original_rewrite(df.filter("position < 0"))
    ):
        with pytest.raises(IncompleteErasureError, match="a.csv"):
            erasure.run(addresses)

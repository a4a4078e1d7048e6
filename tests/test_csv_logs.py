"""Test reading CSV files from the landing zone. The malformed lines are synthetic."""

import re
from datetime import UTC, datetime
from itertools import product

import pytest

from logtally.domains import ECOMMERCE, REQUEST
from logtally.functions.csv_fields import parse_csv_lines
from logtally.plans.audits import request_audit
from logtally.sources import file_sets
from logtally.sources.csv_logs import scan_logs, scan_logs_by_file
from logtally.sources.file_sets import FileSet, list_files
from logtally.storage.files import Folder
from tests.builders import multiset, make_df, write_log_file, collect_rows


def test_audit_includes_parseable_fields_of_malformed_lines(spark, tmp_path):
    write_log_file(
        tmp_path,
        "a.csv",
        "2024-01-01 00:00:00,10.0.0.1,GET,/a,200,100,curl",
        '2024-01-01 00:00:01,10.0.0.1,GET,/a,201,300,"Browser/5.0 (HTML, like Glyph)"',
        "2024-01-01 00:00:02,10.0.0.2,GET,/a,404,,curl",
        "2024-01-01 00:00:03,,GET,/a,abc,200,curl",
        "not-a-date,10.0.0.3,POST,/b,500,3000000000,curl",
        "2024-01-01 00:00:05,10.0.0.3,GET,/b,302",
        "2024-01-01 00:00:06,10.0.0.4,GET,,200,50,curl",
        "2024-01-01 00:00:07,10.0.0.1,GET,/a?x=1,399,0,curl,extra",
    )
    audit_df = request_audit(scan_logs(spark, str(tmp_path), REQUEST)).drop(
        "processed_at"
    )
    assert collect_rows(audit_df) == multiset(
        (None, 1, 1, 50.0, 1, 0),
        ("/a", 4, 2, 200.0, 1, 1),
        ("/a?x=1", 1, 1, 0.0, 0, 0),
        ("/b", 2, 1, None, 0, 1),
    )


def test_only_first_non_blank_line_is_header_regardless_of_content(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"\n   \n,,,/lost\n\n,,,/kept\r\n{REQUEST.header}\n#,,,/hash"
    )
    uris = collect_rows(scan_logs(spark, str(tmp_path), REQUEST), "uri")
    assert uris == multiset(("/kept",), ("uri",), ("/hash",))


def test_timestamps_default_to_utc_unless_zone_is_specified(spark, tmp_path):
    timestamps = [
        "2025-04-01 12:00:00",
        "2025-04-01T12:00:00Z",
        "2025-04-01T09:00:00.000-03:00",
    ]
    write_log_file(
        tmp_path,
        "a.csv",
        *timestamps,
        "2025-02-30 12:00:00",
        " 2025-04-01 12:00:00",
        "2025",
    )
    noon_utc = datetime(2025, 4, 1, 12, tzinfo=UTC)
    assert collect_rows(scan_logs(spark, str(tmp_path), REQUEST), "request_ts") == {
        (noon_utc,): 3,
        (None,): 3,
    }


def test_preserves_strings_and_parses_numbers_strictly(spark, tmp_path):
    line = (
        r',+5, TCP ,"",200.0,"say \"hi\", a\\b",2147483648,null,NA,Normal,,"1,5",,-.5'
    )
    write_log_file(tmp_path, "a.csv", line, domain=ECOMMERCE)
    (row,) = scan_logs(spark, str(tmp_path), ECOMMERCE).collect()
    assert row[1:7] == (5, " TCP ", None, None, r'say "hi", a\\b', None)
    assert row[7:] == ("null", "NA", "Normal", None, None, None, -0.5, None)


@pytest.mark.parametrize("name", ["a.csv", "_a.csv"])
def test_each_line_with_visible_characters_yields_exactly_one_row(
    spark, tmp_path, name
):
    wide_line = ",,,/wide" + "," * 1_000_000
    quoted_line = '"",,,"/a,\\"b"' + ',""' * 200_000
    boundary_lines = [",,,/edge".ljust(length, ",") for length in range(4090, 4110)]
    special_char_lines = [
        ",,,/lone\rreturn\r",
        "\t\x00 ",
        '\x00,,,/nul,"\x00',
        ",\uffff,,/last",
    ]
    write_log_file(
        tmp_path, name, wide_line, quoted_line, *boundary_lines, *special_char_lines
    )
    uris = collect_rows(scan_logs(spark, str(tmp_path), REQUEST), "uri")
    expected = ["/wide", '/a,"b', *["/edge"] * 20, "/lone\rreturn", "/nul", "/last"]
    assert uris == multiset(*[(uri,) for uri in expected])


@pytest.mark.parametrize("tail", [",,", ",," + "x" * 5000], ids=["usual", "long"])
def test_parser_matches_reference_regex_for_special_character_combinations(spark, tail):
    lines = [
        "".join(chars)
        for size in range(5)
        for chars in product('",\\ \r\0a', repeat=size)
    ]
    parsed_df = parse_csv_lines(
        make_df(spark, "line_text STRING", [(x + tail,) for x in lines]), "ab"
    )
    field_pattern = r'"(?:\\"|\\(?!")|[^"\\])*"|[^",]*'
    for line, actual in zip(lines, parsed_df.select("a", "b").collect(), strict=True):
        if re.fullmatch(f"(?:(?:{field_pattern}),)*", f"{line},"):
            raw_fields = re.findall(f"({field_pattern}),", f"{line},,")[:2]
            values = [
                raw[1:-1].replace('\\"', '"') if raw.startswith('"') else raw
                for raw in raw_fields
            ]
            assert list(actual) == [value or None for value in values], repr(line)


def test_reads_all_top_level_csv_files_and_ignores_others(spark, tmp_path):
    expected_files = ["a.csv", "b c+d%20é[1].csv", ".g.csv", "_g.csv", "_g=1.csv"]
    nested_files = ["held/a.csv", "day=1/h.csv", "i.csv/j.csv", "_k.csv/l.csv"]
    for name in [*expected_files, *nested_files, "e.CSV", "f.csv.tmp", "_f.txt"]:
        write_log_file(tmp_path / "raw logs", name, ",,,/")
    logs_df = scan_logs_by_file(spark, str(tmp_path / "raw logs"), REQUEST)
    assert collect_rows(logs_df, "source_file") == multiset(
        *[(name,) for name in expected_files]
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 1000])
def test_file_set_reads_each_line_once_regardless_of_split_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(file_sets, "RANGE_BYTES", range_bytes)
    (tmp_path / "a").write_bytes(b"\n  \r\nhead\nlong first line\r\n\n\t\n\xff\rx")
    (tmp_path / "empty").touch()
    folder = Folder(spark, str(tmp_path))
    lines_df = FileSet.of(folder, list_files(folder)).lines()
    assert collect_rows(
        lines_df, "position", "length", "is_data", "line_text"
    ) == multiset(
        (0, 1, False, ""),
        (1, 4, False, "  "),
        (5, 5, False, "head"),
        (10, 17, True, "long first line"),
        (27, 1, False, ""),
        (28, 2, True, "\t"),
        (30, 3, True, "\ufffd\rx"),
    )


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    write_log_file(tmp_path, "a.csv", *[f",,,/{index}" for index in range(2000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        logs_df = scan_logs(spark, str(tmp_path), REQUEST)
        assert logs_df.rdd.getNumPartitions() > 4
        assert logs_df.distinct().count() == logs_df.count() == 2000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_missing_or_empty_folder_returns_empty_dataframe(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        logs_df = scan_logs(spark, str(folder), ECOMMERCE)
        assert logs_df.schema == ECOMMERCE.schema
        assert logs_df.isEmpty()

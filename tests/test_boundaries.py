"""Test report boundary conditions against hand-computed results. All input is synthetic."""

import math

import pytest

from logtally.domains import REQUEST
from logtally.reports import all_reports
from tests.awkward_tables import write_tables
from tests.builders import access, at, multiset, request, collect_rows


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: all_reports()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_landing_tables(
    *contents: list[str], hours: tuple[int, ...] = (0,) * 9
) -> dict[str, list[dict]]:
    """Build landing tables for request logs, with zero-based file IDs and gaps in line numbers."""
    common_fields = {"log_domain": "request", "object_key": "raw/logs/a.csv"}
    return {
        "landing_files": [
            {"file_id": file_id, "landed_at": at(hours=hour), **common_fields}
            for file_id, hour in zip(range(len(contents)), hours)
        ],
        "landing_lines": [
            {
                "file_id": file_id,
                "line_no": (file_id + 1) * line_number,
                "line_text": line,
            }
            for file_id, lines in enumerate(contents)
            for line_number, line in enumerate(lines, 1)
        ],
    }


def test_quarantines_lines_with_too_many_fields(report):
    lines = ["header", "," * 1_000_000, ',,,"/a,b",,,', ",,,/a,,,,"]
    result_df = report("quarantine_malformed_lines", **make_landing_tables(lines))
    assert collect_rows(result_df, "line_no", "field_count", "reason") == multiset(
        (2, 1_000_001, "too_many_fields"), (4, 8, "too_many_fields")
    )


def test_header_drift_assigns_first_matching_verdict(report):
    columns = REQUEST.header.split(",")
    tables = make_landing_tables(
        ["", "  "],
        [" ", REQUEST.header.upper().replace(",", " , ")],
        [",".join([*columns[:5], columns[6], columns[5]])],
        [REQUEST.header + ","],
        ['"uri",x'],
        [",".join(columns[:6])],
        [",".join([*columns[1:], columns[0], columns[0]])],
    )
    assert collect_rows(
        report("header_drift", **tables).drop("log_domain")
    ) == multiset(
        (0, "empty", 0, None),
        (1, "ok", 7, None),
        (2, "reordered", 7, 6),
        (3, "extended", 8, 8),
        (4, "headless", 2, 1),
        (5, "changed", 6, 7),
        (6, "changed", 8, 1),
    )


def test_duplicate_files_match_on_ordered_lines_and_map_to_earliest_then_lowest_id(
    report,
):
    lines = ["h", "a", "", "b"]
    other_files = [["h", "b", "", "a"], ["h", "a", "b"], ["h"], ["h"]]
    result_df = report(
        "redelivered_files",
        **make_landing_tables(lines, lines, lines, *other_files, hours=(2, *[1] * 6)),
    )
    assert collect_rows(
        result_df, "file_id", "original_file_id", "line_count"
    ) == multiset((0, 1, 4), (2, 1, 4))


def test_ip_prefixes_are_normalized_but_visitors_are_counted_by_raw_ip(report):
    addresses = [
        "10.0.0.255",
        " 10.0.0.255",
        "10.0.1.0",
        "2001:0DB8::1",
        "2001:db8:0:1:2:3:4:5",
    ]
    invalid_addresses = [
        "10.0.0.256",
        "10.0.0.01",
        "10.0.0.1:80",
        "::ffff:1.2.3.4",
        "1:2:3:4::5:6:7:8",
        None,
    ]
    rows = [
        request(client_ip=ip, status_code=399)
        for ip in [*addresses, *invalid_addresses]
    ]
    rows += [request(client_ip="::", status_code=400)] * 2
    assert collect_rows(report("masked_prefix_traffic", request_logs=rows)) == multiset(
        ("10.0.0.0/24", 2, 2, 0),
        ("10.0.1.0/24", 1, 1, 0),
        ("2001:db8:0::/48", 2, 2, 0),
        ("0:0:0::/48", 2, 1, 2),
        ("invalid", 6, 5, 0),
    )


def test_network_lookup_uses_longest_prefix_match_and_breaks_ties_by_lowest_id(report):
    cidrs_by_id = {
        1: "10.0.0.0/8",
        3: "10.1.0.0/16",
        2: "10.1.9.9/16",
        4: "10.1.0.7/32",
    }
    cidrs_by_id[5] = "11.0.0.0/08"
    addresses = [
        "10.0.255.255",
        "10.2.0.0",
        "10.1.0.0",
        "10.1.255.255",
        "10.1.0.7",
        "10.1.0.7",
    ]
    result_df = report(
        "traffic_by_network",
        request_logs=[
            request(client_ip=ip) for ip in [*addresses, "11.0.0.0", " 10.1.0.7", None]
        ],
        ip_networks=[
            {"network_id": network_id, "cidr": cidr}
            for network_id, cidr in cidrs_by_id.items()
        ],
    )
    assert collect_rows(
        result_df, "network_id", "total_accesses", "unique_visitors"
    ) == multiset((1, 2, 2), (2, 2, 2), (4, 2, 1), (None, 3, 2))


def test_error_spike_requires_five_errors_and_triple_the_trailing_24h_rate(report):
    counts_by_hour = {
        **{0: (1, 10), 24: (6, 20), 25: (9, 10), 27: (50, 50)},
        **{100: (1, 10), 101: (6, 21)},
        **{200: (0, 10), 201: (4, 4)},
        **{300: (0, 10), 325: (9, 9)},
    }
    rows = [
        request(request_ts=at(hours=hour), status_code=400 if index < errors else 399)
        for hour, (errors, total) in counts_by_hour.items()
        for index in range(total)
    ]
    result_df = report("error_incidents", request_logs=rows)
    assert collect_rows(result_df) == multiset(
        (at(hours=24), at(hours=26), 30, 15, 0.9)
    )


def test_ten_minute_failed_login_window_includes_start_and_excludes_end(report):
    def make_login_attempts(client_ip: str, *failure_seconds: int) -> list[dict]:
        attempts = [
            *[(second, 401) for second in failure_seconds],
            (600, 200),
            (600, 200),
        ]
        login_fields = {
            "client_ip": client_ip,
            "method": "POST",
            "uri": "/login?next=/",
        }
        return [
            request(request_ts=at(seconds=s), status_code=code, **login_fields)
            for s, code in attempts
        ]

    rows = [
        *make_login_attempts("inside", 0, 5, 5, 5, 599),
        *make_login_attempts("too early", -1, 5, 5, 5, 599),
        *make_login_attempts("same instant", 0, 5, 5, 5, 600),
    ]
    result_df = report("login_guessing_alerts", request_logs=rows).drop(
        "client_ip_hash"
    )
    assert collect_rows(result_df) == multiset((at(minutes=10), 5, at()))


def test_funnel_steps_may_share_timestamp_but_not_cross_midnight_or_be_skipped(report):
    steps = ["/product/1?a", "/cart", "/checkout", "/checkout/done"]
    seconds_by_visitor = {
        "all at once": (5, 5, 5, 5),
        "cart first": (5, 4, 6, 7),
        "past midnight": (86_398, 86_399, 86_400, 86_401),
        "refused": (1, 2, 3, 4),
    }
    rows = [
        request(
            client_ip=visitor, uri=uri, request_ts=at(seconds=second), status_code=399
        )
        for visitor, times in seconds_by_visitor.items()
        for uri, second in zip(steps, times)
    ]
    rows[-1]["status_code"] = None
    assert collect_rows(report("checkout_funnel", request_logs=rows)) == multiset(
        (at().date(), 4, 3, 2, 1)
    )


def test_rolling_visitor_windows_span_exactly_7_and_28_days(report):
    visits = [("a", 0), ("a", 0), ("b", 6), ("c", 7), ("b", 27), ("d", 28), (None, 30)]
    rows = [
        request(client_ip=visitor, request_ts=at(days=day)) for visitor, day in visits
    ]
    expected_by_day = {
        0: (1, 1, 1, 1),
        6: (1, 1, 2, 2),
        7: (1, 1, 2, 3),
        27: (0, 1, 1, 3),
        28: (1, 1, 2, 3),
    }
    result_df = report("rolling_active_visitors", request_logs=rows)
    assert collect_rows(result_df) == multiset(
        *[(at(days=day).date(), *counts) for day, counts in expected_by_day.items()]
    )


def test_cube_distinguishes_nulls_from_totals_and_sums_only_positive_amounts(report):
    rows = [
        access(membership=None, sales=2.5, returned_amount=1.0, duration_secs=0),
        access(sales=math.inf, returned_amount=-1.0, duration_secs=-1),
        access(sales=math.nan, ip=None, duration_secs=None),
    ]
    result_df = report("membership_sales_cube", ecommerce_logs=rows).drop(
        "country", "accessed_from"
    )
    assert collect_rows(result_df) == multiset(
        *[(level, None, 1, 1, 1, 2.5, 1.0, 0.0) for level in range(4)],
        *[(level, "Normal", 2, 1, 0, 0.0, 0.0, None) for level in range(4)],
        *[(level, None, 3, 1, 1, 2.5, 1.0, 0.0) for level in range(4, 8)],
    )

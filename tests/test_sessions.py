"""Sessions are the same for ordinary and busy visitors, and cost the former one shuffle."""

import re
from hashlib import sha256
from unittest import mock

import pytest

from logtally.reports import all_reports, get_reference_sql
from logtally.visitors import sessions
from tests.builders import at, multiset, request, request_log, collect_rows
from tests.comparison import assert_matches_sql


def patch_skew_threshold(requests: int):
    return mock.patch.multiple(
        sessions, _FEWEST_BUSY_REQUESTS=requests, _BUSY_SHARE_OF_TASK=0
    )


def test_the_requests_of_ordinary_visitors_are_shuffled_once(spark, capsys):
    log = request_log(
        spark, request(), request(request_ts=at(minutes=30)), request(client_ip="b")
    )
    sessions.visitor_sessions(log).explain("formatted")
    assert (
        len(re.findall(r"^\(\d+\) \w*Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )


@pytest.mark.parametrize(("visitors", "tasks"), [(5, 1), (35, 4), (200, 8)])
def test_the_tasks_grow_with_the_log_up_to_the_shuffle_partitions(
    spark, visitors, tasks
):
    log = request_log(
        spark, *[request(client_ip=str(number)) for number in range(visitors)]
    )
    with mock.patch.object(sessions, "_FEWEST_ROWS_PER_TASK", 10):
        assert sessions.visitor_sessions(log).rdd.getNumPartitions() == tasks


def test_the_requests_of_a_busy_visitor_are_not_sorted_in_one_task(spark):
    gateway = [
        request(request_ts=at(seconds=n), client_ip="gateway") for n in range(3600)
    ]
    with mock.patch.object(
        sessions, "with_chain_start", wraps=sessions.with_chain_start
    ) as chain:
        found = sessions.visitor_sessions(
            request_log(spark, *gateway, request(), request())
        )

    sorted_rows = [
        collect_rows(call.args[0], "client_ip") for call in chain.call_args_list
    ]
    assert sum(sorted_rows, multiset()) == {("gateway",): 2, ("10.0.0.1",): 2}
    assert collect_rows(found, "requests", "distinct_uris") == multiset(
        (3600, 1), (2, 1)
    )


@pytest.mark.parametrize(
    "limit", [0, 1, 100], ids=["all busy", "one busy", "none busy"]
)
def test_nulls_repeats_ties_and_a_pause_of_exactly_the_gap(spark, limit):
    just_beyond = at(minutes=60, microseconds=1)
    log = request_log(
        spark,
        request(uri=None, status_code=None),
        request(uri="/b", status_code=400),
        request(uri="/b", status_code=400),
        request(request_ts=at(minutes=30), uri="/b"),
        request(request_ts=at(minutes=30), uri=""),
        request(request_ts=just_beyond, uri=None),
        request(request_ts=None),
        request(client_ip=None),
        request(client_ip=""),
    )
    with patch_skew_threshold(limit):
        found = sessions.visitor_sessions(log)

    visitor = sha256(b"10.0.0.1").hexdigest()
    empty = sha256(b"").hexdigest()
    assert collect_rows(found) == multiset(
        (visitor, at(), at(minutes=30), 5, 2, 2, None, "/b"),
        (visitor, just_beyond, just_beyond, 1, 0, 0, None, None),
        (empty, at(), at(), 1, 1, 0, "/", "/"),
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_sessions_match_their_sql_whoever_is_busy(
    spark, sample_dir, awkward_dir, empty_dir, limit
):
    report = all_reports()["visitor_sessions"]
    with patch_skew_threshold(limit):
        assert_matches_sql(
            spark, report, get_reference_sql(report), sample_dir, awkward_dir, empty_dir
        )

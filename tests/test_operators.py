"""Compare shared operators with brute-force Python reference implementations."""

import math
import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from logtally.functions.times import MINUTE, time_bucket_index
from logtally.operators import graphs
from logtally.operators.joins import lookup_join, with_group_values
from logtally.operators.quantiles import exact_percentiles
from logtally.operators.rows import repeat_rows
from logtally.operators.sequences import (
    merge_boundary_runs,
    find_runs_within_slices,
    with_max_before,
    with_trailing,
)
from tests.builders import at, multiset, make_df, collect_rows

EVENTS_SCHEMA = "key STRING, at TIMESTAMP, value BIGINT"


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def events(draw):
    """Generate events on and around minute boundaries, with tied timestamps and null values."""

    def make_event():
        timestamp = at(
            minutes=draw.randrange(-150, 150), microseconds=draw.choice([-1, 0, 0, 1])
        )
        return draw.choice("aab"), timestamp, draw.choice([None, *range(9)])

    return list(dict.fromkeys(make_event() for _ in range(500)))


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("slice_width", [MINUTE, 45 * MINUTE])
def test_max_of_preceding_rows_propagates_across_slices(spark, events, slice_width):
    indexed_events = [
        (key, timestamp, None if value is None else index)
        for index, (key, timestamp, value) in enumerate(events)
    ]
    unique_events = list({row[:2]: row for row in indexed_events}.values())
    result_df = with_max_before(
        make_df(spark, EVENTS_SCHEMA, unique_events),
        "best",
        col("value"),
        ["key"],
        "at",
        slice_width=slice_width,
    )

    def get_preceding_max(key, timestamp):
        return max(
            (
                v
                for k, t, v in unique_events
                if k == key and t < timestamp and v is not None
            ),
            default=None,
        )

    assert collect_rows(result_df) == multiset(
        *[(*row, get_preceding_max(*row[:2])) for row in unique_events]
    )


@pytest.mark.parametrize("closed", ["left", "right", "both"])
def test_trailing_aggregates_respect_window_bounds(spark, events, closed):
    width = 10 * MINUTE
    aggregates = {
        "total": (F.sum, "value"),
        "low": (F.min, "value"),
        "high": (F.max, "value"),
    }
    result_df = with_trailing(
        make_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        "at",
        width,
        closed,
        **aggregates,
    )
    excluded_bounds = {"left": [timedelta(0)], "right": [width], "both": []}[closed]

    def compute_expected(key, timestamp):
        age_value_pairs = [
            (timestamp - t, v) for k, t, v in events if k == key and v is not None
        ]
        values = [
            v
            for age, v in age_value_pairs
            if timedelta(0) <= age <= width and age not in excluded_bounds
        ]
        return sum(values), min(values, default=None), max(values, default=None)

    assert collect_rows(result_df) == multiset(
        *[(*row, *compute_expected(*row[:2])) for row in events]
    )


@pytest.mark.parametrize("slice_width", [MINUTE, 7 * MINUTE, 1000 * MINUTE])
def test_runs_are_independent_of_slice_boundaries(spark, events, draw, slice_width):
    state_rows = [
        (*key_and_time, draw.random() < 0.75, draw.randrange(1, 4))
        for key_and_time in sorted({row[:2] for row in events})
    ]
    sliced_df = make_df(
        spark, "key STRING, at TIMESTAMP, state BOOLEAN, weight BIGINT", state_rows
    )
    sliced_df = sliced_df.withColumn("slice", time_bucket_index("at", slice_width))
    result_df = merge_boundary_runs(
        find_runs_within_slices(sliced_df, ["key"], "slice"), ["key"]
    )

    runs = [
        list(run) for _, run in groupby(state_rows, key=lambda row: (row[0], row[2]))
    ]
    expected = []
    for run, next_run in zip(runs, [*runs[1:], None]):
        key, first_at, state, _ = run[0]
        next_at = next_run[0][1] if next_run and next_run[0][0] == key else None
        is_first = not expected or expected[-1][0] != key
        weight = sum(row[3] for row in run)
        expected.append((key, state, first_at, run[-1][1], weight, next_at, is_first))
    assert collect_rows(result_df) == multiset(*expected)


def test_exact_percentiles_use_nearest_rank_across_buckets(spark, draw):
    groups = {
        "wide": [draw.randrange(-(2**31), 2**31) for _ in range(333)],
        "tied": [draw.choice([-1, 0, 65_535, 65_536]) for _ in range(100)],
        None: [5],
        "unsized": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        make_df(spark, "key STRING, value INT", rows), "key", "value", percents
    )

    def compute_percentiles(values):
        ranks = [
            math.ceil(len(values) * percent / 100) for percent in percents.values()
        ]
        return [sorted(values)[rank - 1] if values else None for rank in ranks]

    assert collect_rows(result_df) == multiset(
        *[
            (key, len(values), *compute_percentiles(values))
            for key, values in groups.items()
        ]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, without_broadcasts, how):
    skewed_df = spark.range(0, 3000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 1000), 7) AS key", "id"
    )
    lookup_df = make_df(
        spark,
        "key BIGINT, name STRING",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (-1, "e")],
    )
    result_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert collect_rows(result_df) == collect_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_adds_group_total_to_every_row(spark, events):
    result_df = with_group_values(
        make_df(spark, EVENTS_SCHEMA, events), ["key"], F.sum("value").alias("total")
    )
    totals = {
        key: sum(value or 0 for k, _, value in events if k == key) for key in "ab"
    }
    assert collect_rows(result_df) == multiset(
        *[(*row, totals[row[0]]) for row in events]
    )


def test_repeat_rows_is_exact_and_splits_large_counts_across_partitions(spark):
    counts = [("a", 1), ("b", 100_000), ("c", 2_000_001)]
    repeated_df = repeat_rows(
        make_df(spark, "key STRING, copies BIGINT", counts), "copies"
    )
    assert collect_rows(repeated_df.groupBy("key").count()) == multiset(*counts)
    assert get_max_partition_size(repeated_df) < 2_000_000


def test_bfs_ignores_back_edges_to_nodes_visited_many_levels_earlier(spark):
    chain = [(node, node + 1) for node in range(14)]
    edges = [
        *chain,
        *[(node, 0) for node in range(15)],
        (13, 2),
        (0, -1),
        (-1, 2),
        (99, 0),
    ]
    start_nodes_df = make_df(spark, "node BIGINT", [(0,)])
    result_df = graphs.breadth_first_search(
        start_nodes_df, make_df(spark, "source BIGINT, target BIGINT", edges)
    )
    expected_chain_rows = [(node, node, node - 1) for node in range(3, 15)]
    assert collect_rows(result_df, "node", "depth", "via") == multiset(
        (0, 0, None), (1, 1, 0), (-1, 1, 0), (2, 2, -1), *expected_chain_rows
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark, draw):
    nodes = draw.sample(range(1000), 100)
    chain = nodes[:40]
    star = nodes[40:90]
    cycle = nodes[90:99]
    isolated_node = nodes[99]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, star[0]) for leaf in star] * 2,
        (isolated_node, isolated_node),
    ]
    edges += zip(cycle, [*cycle[1:], cycle[0]])
    result_df = graphs.connected_components(
        make_df(spark, "source BIGINT, target BIGINT", edges)
    )
    assert collect_rows(result_df) == multiset(
        *[
            (node, min(component))
            for component in (chain, star, cycle)
            for node in component
        ]
    )


@pytest.mark.parametrize("with_dead_ends", [True, False])
def test_page_rank_matches_reference_when_hubs_are_sharded(
    spark, draw, monkeypatch, with_dead_ends
):
    monkeypatch.setattr(graphs, "LINKS_PER_SHARD", 3)
    num_nodes, damping = 20, 0.7
    weights = {(0, target): draw.randrange(1, 5) for target in range(1, num_nodes - 1)}
    weights |= {
        (source, draw.randrange(source)): 2
        for source in range(1, 12 if with_dead_ends else num_nodes)
    }
    edges_df = make_df(
        spark,
        "source BIGINT, target BIGINT, weight BIGINT",
        [(*edge, w) for edge, w in weights.items()],
    )
    result_df = graphs.page_rank(
        spark.range(num_nodes).toDF("node"), edges_df, steps=6, damping=damping
    )

    def get_transition_probability(source, target):
        out_weight = sum(
            weight
            for (edge_source, _), weight in weights.items()
            if edge_source == source
        )
        return (
            weights.get((source, target), 0) / out_weight
            if out_weight
            else 1 / num_nodes
        )

    scores = [1 / num_nodes] * num_nodes
    for _ in range(6):
        contributions = [
            sum(s * get_transition_probability(i, target) for i, s in enumerate(scores))
            for target in range(num_nodes)
        ]
        scores = [
            (1 - damping) / num_nodes + damping * contribution
            for contribution in contributions
        ]
    assert dict(result_df.collect()) == pytest.approx(dict(enumerate(scores)))

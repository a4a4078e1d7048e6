"""Time-ordered operations per key that avoid sorting a key's entire history in one task.

Windows are partitioned by key and time slice. State from earlier slices is carried forward through
one summary row per slice, so the size of the only window over a whole key is bounded by the time
range. Callers must combine duplicate rows first, and timestamps must not be null.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    unix_micros,
    when,
    zeroifnull,
)

from logtally.functions.numbers import floor_div
from logtally.functions.times import HOUR, to_micros, micros_between, time_bucket_index

_UNBOUNDED_PRECEDING = Window.unboundedPreceding

# Functions that merge two partial aggregates, either of which may be null.
_COMBINERS = {
    F.sum: lambda left, right: zeroifnull(left) + zeroifnull(right),
    F.min: least,
    F.max: greatest,
}


def with_max_before(
    rows: DataFrame,
    name: str,
    value: Column,
    keys: Sequence[str],
    at: str,
    ties: Sequence[Column | str] = (),
    slice_width: timedelta = HOUR,
    outline: DataFrame | None = None,
) -> DataFrame:
    """Add the maximum `value` over all preceding rows with the same key.

    Rows are ordered by `at`, then by `ties`. If `value` is a struct whose first field is the
    timestamp, this gives the previous row; if only some rows have a value, it is an as-of join.

    `rows` is evaluated a second time to carry values across slices, unless `outline` is provided.
    It can be any cheaper DataFrame with the same maximum value for every key and slice.
    """
    helper_cols = {"_slice": time_bucket_index(at, slice_width), "_value": value}
    sliced = rows.withColumns(helper_cols)
    outline = sliced if outline is None else outline.withColumns(helper_cols)
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    carryover = (
        outline.groupBy(*keys, "_slice")
        .agg(F.max("_value").alias("_value"))
        .withColumn("_value", F.max("_value").over(preceding_slices))
        .filter(col("_value").isNotNull())
    )
    # A carryover row has a null timestamp, so it sorts first in its slice.
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(at, *ties)
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    return (
        sliced.unionByName(carryover, allowMissingColumns=True)
        .withColumn(name, F.max("_value").over(preceding_rows))
        .filter(col(at).isNotNull())
        .drop("_slice", "_value")
    )


def with_trailing(
    rows: DataFrame,
    keys: Sequence[str],
    at: str,
    width: timedelta,
    closed: Literal["left", "right", "both"],
    **aggregates: tuple[Callable[[str], Column], str],
) -> DataFrame:
    """Add per-key rolling aggregates over a trailing window of length `width`.

    `closed` specifies which window bounds are inclusive. Each aggregate is a pair of a function
    (`F.sum`, `F.min` or `F.max`) and a column name. An empty sum is 0.

    Slices are as wide as the window, so a window covers the head of the current slice and the tail
    of the previous one. Each row gets a copy (`_echo`) shifted forward by `width`, so that tail is
    exactly the copies at or after the row in its slice. Both parts are running aggregates, whereas
    a sliding frame would be recomputed for every row and take quadratic time during a burst.
    """
    width_micros = to_micros(width)
    expanded = rows.withColumn("_echo", explode(array(lit(False), lit(True))))
    expanded = expanded.withColumn(
        "_at", unix_micros(at) + when(col("_echo"), width_micros).otherwise(0)
    )
    slice_window = Window.partitionBy(*keys, floor_div(col("_at"), width_micros))
    head = slice_window.orderBy("_at").rangeBetween(
        _UNBOUNDED_PRECEDING, -1 if closed == "left" else 0
    )
    tail = slice_window.orderBy(desc("_at")).rangeBetween(
        _UNBOUNDED_PRECEDING, -1 if closed == "right" else 0
    )
    rolling_cols = {
        name: _COMBINERS[agg_func](
            agg_func(when(~col("_echo"), col(column))).over(head),
            agg_func(when(col("_echo"), col(column))).over(tail),
        )
        for name, (agg_func, column) in aggregates.items()
    }
    return expanded.withColumns(rolling_cols).filter(~col("_echo")).drop("_echo", "_at")


def with_chain_start(
    spans: DataFrame,
    name: str,
    keys: Sequence[str],
    start: str,
    end: str,
    gap: timedelta,
) -> DataFrame:
    """Sessionize spans that overlap or are at most `gap` apart, adding each span's session start.

    All spans for a key are sorted in one task, so they must be known to be few, or be summaries
    whose count is bounded by the time range, such as one span per half hour.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    idle_micros = micros_between(
        F.max(end).over(window.rowsBetween(_UNBOUNDED_PRECEDING, -1)), start
    )
    session_start = when(
        idle_micros.isNull() | (idle_micros > to_micros(gap)), col(start)
    )
    return spans.withColumn(name, session_start).withColumn(
        name, F.max(name).over(window)
    )


def find_runs_within_slices(
    events: DataFrame, keys: Sequence[str], slice_col: str
) -> DataFrame:
    """Collapse consecutive events with the same state into runs, per key and slice.

    `events` must have the columns `at`, `state` and `weight`, and one row per key and timestamp.
    Each run has `state`, `first_at`, `last_at`, total `weight`, `next_at` (the start of the slice's
    next run) and `opens_slice`. Use `merge_boundary_runs` to merge the runs across slices.
    """
    slice_window = Window.partitionBy(*keys, slice_col)
    event_window = slice_window.orderBy("at")
    run_window = slice_window.orderBy("first_at")
    state_changed = ~col("state").eqNullSafe(lag("state").over(event_window))
    return (
        events.withColumn("first_at", when(state_changed, col("at")))
        .withColumn("first_at", F.max("first_at").over(event_window))
        .groupBy(*keys, slice_col, "state", "first_at")
        .agg(F.max("at").alias("last_at"), F.sum("weight").alias("weight"))
        .withColumns(
            {
                "next_at": lead("first_at").over(run_window),
                "opens_slice": lag("first_at").over(run_window).isNull(),
            }
        )
    )


def is_boundary_run() -> Column:
    """Check whether a run is first or last in its slice, and so may extend into another slice."""
    return col("opens_slice") | col("next_at").isNull()


def merge_boundary_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs that were split by a slice boundary. `next_at` is null for a key's last run.

    Only the first and last run of each slice go into the key's shared window partition. Interior
    runs are complete and each get their own, so a key that changes state on every row causes no
    skew. The output holds the runs of one wider slice per key and can be re-merged on fewer keys.
    """
    interior_run_key = when(~is_boundary_run(), col("first_at"))
    window = Window.partitionBy(*keys, "_alone").orderBy("first_at")
    is_continuation = col("opens_slice") & col("state").eqNullSafe(
        lag("state").over(window)
    )
    linked_runs = runs.withColumn("_alone", interior_run_key).withColumns(
        {
            "_start": when(~is_continuation, col("first_at")),
            "next_at": coalesce("next_at", lead("first_at").over(window)),
            "opens_slice": col("opens_slice") & lag("first_at").over(window).isNull(),
        }
    )
    return (
        linked_runs.withColumn("_start", F.max("_start").over(window))
        .groupBy(*keys, "_alone", "state", col("_start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("weight").alias("weight"),
            max_by("next_at", "last_at").alias("next_at"),
            bool_or("opens_slice").alias("opens_slice"),
        )
        .drop("_alone")
    )

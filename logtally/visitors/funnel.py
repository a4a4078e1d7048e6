"""Conversion funnel from product page view to completed order."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, when

from logtally.functions.status import is_non_error
from logtally.functions.times import utc_date
from logtally.functions.uris import extract_uri_path
from logtally.operators.joins import lookup_join
from logtally.operators.rows import filter_not_null
from logtally.storage.scratch import materialize


@dataclass(frozen=True)
class FunnelStep:
    """A funnel step, defined by its output column name and the path or path prefix it matches."""

    name: str
    page: str
    is_prefix: bool = False

    def matches(self, page: Column) -> Column:
        """Return a boolean column that is true where `page` matches this step."""
        return page.startswith(self.page) if self.is_prefix else page == self.page


CHECKOUT_STEPS = (
    FunnelStep("viewed", "/product/", is_prefix=True),
    FunnelStep("carted", "/cart"),
    FunnelStep("checked_out", "/checkout"),
    FunnelStep("ordered", "/checkout/done"),
)


def daily_funnel(
    logs: DataFrame, steps: Sequence[FunnelStep] = CHECKOUT_STEPS
) -> DataFrame:
    """Count the visitors per day who reached each step at or after reaching the previous one.

    Only non-error requests count. The log is scanned once and reduced to each visitor's earliest
    timestamp for the first step and distinct timestamps for later steps. Each step is then a join
    and a min aggregation, which avoids sorting each visitor's events by time.
    """
    keys = ["client_ip", "log_date"]
    matches = [step.matches(extract_uri_path("uri")) for step in steps]
    matched_steps = array(
        *[when(match, step_index) for step_index, match in enumerate(matches)]
    )
    step_index = col("step")
    events = materialize(
        filter_not_null(logs, "client_ip", "request_ts", "uri")
        .filter(is_non_error() & reduce(or_, matches))
        .withColumns(
            {"step": explode(matched_steps), "log_date": utc_date("request_ts")}
        )
        .filter(step_index.isNotNull())
        .groupBy(
            *keys, "step", when(step_index > 0, col("request_ts")).alias("instant")
        )
        .agg(F.min("request_ts").alias("at"))
        .drop("instant")
    ).rows

    completions = [events.filter(step_index == 0)]
    for index in range(1, len(steps)):
        previous = completions[-1].select(*keys, col("at").alias("ready_at"))
        eligible = lookup_join(
            events.filter(step_index == index), previous, keys
        ).filter("at >= ready_at")
        completions.append(eligible.groupBy(*keys, "step").agg(F.min("at").alias("at")))
    counts = [
        count_if(step_index == index).alias(step.name)
        for index, step in enumerate(steps)
    ]
    return reduce(DataFrame.unionByName, completions).groupBy("log_date").agg(*counts)

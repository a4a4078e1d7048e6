"""Count features for visitor behaviour. None of them is derived from the IP address."""

from pyspark.sql import Column
from pyspark.sql.functions import count, count_if, upper

from logtally.functions.status import is_error, is_not_found, is_access_denied


def behaviour_counts() -> dict[str, Column]:
    """Return request count aggregations that are additive across groups."""
    return {
        "requests": count("*"),
        "errors": count_if(is_error()),
        "missing": count_if(is_not_found()),
        "refused": count_if(is_access_denied()),
        "posts": count_if(upper("method") == "POST"),
        "rare_methods": count_if(~upper("method").isin("GET", "POST")),
    }


def named(columns: dict[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]

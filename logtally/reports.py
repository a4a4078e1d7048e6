"""Registry of the reports that can be run on a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

Report = Callable[..., DataFrame]

_TOPICS = (
    "plans",
    "quality",
    "privacy",
    "traffic",
    "security",
    "visitors",
    "streaming",
    "learning",
)


def all_reports() -> dict[str, Report]:
    """Return each topic's public `queries` functions by name; all take `(spark, data_dir)`."""
    modules = [import_module(f"logtally.{topic}.queries") for topic in _TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(report: Report) -> str | None:
    """Return the DuckDB SQL equivalent of a report, assuming default parameters and a UTC session.

    The SQL is a straightforward reference implementation that tests compare the report against.
    Returns None for estimates and trained models.
    """
    return read_topic_sql(report.__module__.split(".")[1], report.__name__)


def read_topic_sql(topic: str, name: str) -> str | None:
    """Read `<topic>/sql/<name>.sql`, or return None if the file does not exist."""
    path = resources.files(f"logtally.{topic}") / "sql" / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.is_file() else None

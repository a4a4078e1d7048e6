"""Incremental loading from an append-only archive, using `landed_at` as the high-water mark."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    zeroifnull,
)

from logtally.storage.files import Journal
from logtally.storage.versioned import LoadId


class ArchiveChangedError(RuntimeError):
    """Raised when the already loaded part of an archive has changed."""


@dataclass(frozen=True)
class Increment:
    """The `rows` that landed between two runs."""

    number: int
    rows: DataFrame

    def load(self, part: int = 0) -> LoadId:
        """Return the load ID of the increment or one of its parts, numbered in ascending order."""
        return LoadId(f"increment-{self.number}", part)


def iter_increments(
    archive_df: DataFrame, store_path: str | None
) -> Iterator[Increment]:
    """Replay the previous increment in case its load was interrupted, then yield any new rows.

    Load each increment before requesting the next. The store records the `landed_at` high-water
    mark and the row count up to it; `ArchiveChangedError` is raised if that count has changed.
    Without a persistent store, the whole archive is yielded as a single increment.
    """
    if store_path is None:
        yield Increment(1, archive_df)
        return
    journal = Journal(archive_df.sparkSession, f"{store_path}/increments")
    number = journal.last_number()
    checkpoint = (
        journal.read(number) if number else {"after": None, "until": None, "rows": 0}
    )
    is_loaded = _landed_between(None, checkpoint["until"]) if number else lit(False)
    loaded_count, total_count, high_water_mark = archive_df.agg(
        count_if(is_loaded), count("*"), zeroifnull(unix_micros(F.max("landed_at")))
    ).first()
    if loaded_count != checkpoint["rows"]:
        raise ArchiveChangedError(
            f"{store_path} has loaded {checkpoint['rows']} rows from a period that now has {loaded_count}; "
            "load this archive into a new store"
        )
    if number:
        yield Increment(
            number,
            archive_df.filter(
                _landed_between(checkpoint["after"], checkpoint["until"])
            ),
        )
    if total_count > loaded_count:
        journal.publish(
            number + 1,
            {
                "after": checkpoint["until"],
                "until": high_water_mark,
                "rows": total_count,
            },
        )
        yield Increment(
            number + 1,
            archive_df.filter(_landed_between(checkpoint["until"], high_water_mark)),
        )


def _landed_between(after: int | None, until: int) -> Column:
    """Match `landed_at` in (after, until], in epoch microseconds. Nulls go to the first increment."""
    landed_at = col("landed_at")
    within_upper_bound = landed_at <= timestamp_micros(lit(until))
    if after is None:
        return within_upper_bound | landed_at.isNull()
    return within_upper_bound & (landed_at > timestamp_micros(lit(after)))

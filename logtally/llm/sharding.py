"""Balanced sharding by consistent hashing, based on Eisenbud et al., "Maglev" (2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. In round-robin order,
each shard claims the first free slot in its permutation. Slot counts differ by at most one, and
adding or removing a shard moves few rows between the other shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from logtally.llm.corpus import nest_rows, unnest_rows
from logtally.storage.parquet import write_parquet

# Caps the size of the broadcast lookup table, which never depends on the data.
MAX_SLOTS = 2_000_003


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to the shard that owns it."""

    owners: tuple[int, ...]

    @classmethod
    def build(cls, shards: Iterable[int], slots: int = 65_537) -> "ShardTable":
        """Build the lookup table for the given shard ids. Their order does not matter.

        With at least 100 slots per shard, slot counts differ by at most 1%. Keep `slots` fixed when
        adding or removing shards, otherwise all rows are reassigned.
        """
        shards = sorted(set(shards))
        if not 0 < len(shards) <= slots <= MAX_SLOTS or not _is_prime(slots):
            raise ValueError(
                f"slots must be a prime from the number of shards to {MAX_SLOTS}"
            )
        owners: list[int | None] = [None] * slots
        round_robin = cycle(
            [(shard, _slot_permutation(shard, slots)) for shard in shards]
        )
        for shard, permutation in islice(round_robin, slots):
            owners[next(slot for slot in permutation if owners[slot] is None)] = shard
        return cls(tuple(owners))

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return the table as a DataFrame of `slot` and `shard`, exploded from a single literal."""
        owners = split(lit(",".join(map(str, self.owners))), ",").cast("array<int>")
        return spark.range(0, 1, 1, 1).select(posexplode(owners).alias("slot", "shard"))


def assign_shards(df: DataFrame, table: ShardTable, key: str = "doc_id") -> DataFrame:
    """Add `slot` and `shard` columns based on the hash of `key`, without a shuffle.

    Rows with equal keys, including null keys, share a shard. Keys are hashed as strings, so
    widening an integer type does not reassign rows. Existing `slot` and `shard` columns are
    replaced.
    """
    slot = pmod(xxhash64(col(key).cast("string")), lit(len(table.owners))).cast("int")
    sharded = nest_rows(df, slot=slot).join(
        broadcast(table.as_frame(df.sparkSession)), "slot"
    )
    return unnest_rows(sharded, slot=col("slot"), shard=col("shard"))


def write_shards(
    df: DataFrame, table: ShardTable, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write `df` to a new directory as Parquet partitioned by `shard`, and read it back.

    A small shard is written as one file. A large shard, such as one with a hot key, is written by
    many tasks. An empty shard has no `shard=<n>` directory.
    """
    return write_parquet(assign_shards(df, table, key), path, partition_by="shard")


def _slot_permutation(shard: int, slots: int) -> Iterator[int]:
    """Return a shard's probe sequence. Any stride visits every slot because `slots` is prime."""
    digest = sha256(str(shard).encode()).digest()
    start = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1)
    return (position % slots for position in count(start, stride + 1))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, isqrt(number) + 1)
    )

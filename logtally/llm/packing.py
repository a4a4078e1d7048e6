"""Pack documents into fixed-length training sequences, splitting only those that do not fit.

Pieces are hashed into partitions of bounded size, and each partition runs best-fit decreasing. A
lower bound then either proves the partition's sequence count optimal or leaves an optimality gap.
Partitions with a gap reshuffle the pieces of all their partially filled sequences for repacking. An
optimal partition contributes only its least-filled sequence, which holds the slack from rounding up
to a whole number of sequences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from logtally.llm.bin_packing import best_fit_decreasing, bin_count_lower_bound
from logtally.llm.corpus import nest_rows, checkpoint_rows, select_texts, unnest_rows
from logtally.llm.tasks import map_batches
from logtally.llm.vocabularies import TOKEN_ID, JsonTokenizer
from logtally.storage.scratch import materialize

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_SCHEMA = (
    "key BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, offered BOOLEAN"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed `pieces`, the number of `sequences` used, and a `lower_bound` for any packing."""

    pieces: DataFrame
    sequences: int
    lower_bound: int


def tokenize_and_split(
    docs: DataFrame, tokenizer: JsonTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's last piece can be shorter than `capacity`. Each piece has its `doc_id`, its
    index (`piece`), its token offset in the document (`start`), its `length` and its binary `ids`.
    A null or empty text yields only `end_id`. Every row is treated as a document, even if its id is
    null or duplicated, and other columns are ignored.
    """
    end_token = np.array([end_id], TOKEN_ID)

    def split_batch(batch: pa.RecordBatch) -> Iterator[list]:
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), tokenizer.encode_all(batch["text"])
        ):
            ids = np.concatenate([ids, end_token])
            for piece_index, start in enumerate(range(0, len(ids), capacity)):
                piece = ids[start : start + capacity]
                pieces.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
        yield [list(column) for column in zip(*pieces)]

    return map_batches(select_texts(docs), split_batch, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    max_repacks: int = 8,
) -> PackingResult:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` that is contiguous from 0.

    Repacking stops early when the global lower bound is reached or a round saves no sequences. Each
    round shuffles only keys and lengths; all other columns are shuffled once, at the end. Duplicate
    rows are separate pieces, existing `sequence_id` and `offset` columns are replaced, and empty
    input yields no sequences. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """

    def repack(partition: pa.Table) -> pa.Table:
        return _repack_partition(partition, capacity)

    keyed = checkpoint_rows(
        nest_rows(
            pieces, key=monotonically_increasing_id(), length=col("length").cast("long")
        )
    )
    histogram = _length_histogram(keyed, capacity)
    lower_bound = bin_count_lower_bound(histogram)

    # Start with one sequence per piece, all eligible for repacking.
    pending = keyed.select("key", "length", col("key").alias("sequence_id"))
    n_pending_pieces = n_sequences = n_pending_sequences = int(histogram.sum())
    finalized, is_first = [], col("offset") == 0
    while True:
        n_partitions = max(ceil(n_pending_pieces / partition_pieces), 1)
        partition = pmod(
            xxhash64("sequence_id", lit(len(finalized))), lit(n_partitions)
        )
        shuffled = pending.withColumn("partition", partition).repartition(
            n_partitions, "partition"
        )
        packed = materialize(
            shuffled.groupBy("partition").applyInArrow(repack, _PLACEMENT_SCHEMA),
            sequences=count_if(is_first),
            offered=count_if("offered"),
            offered_sequences=count_if(is_first & col("offered")),
        )
        n_saved = n_pending_sequences - packed.observed["sequences"]
        n_sequences -= n_saved
        is_done = (
            n_partitions == 1
            or len(finalized) == max_repacks
            or (finalized and not n_saved)
        )
        if n_sequences == lower_bound or is_done:
            break
        finalized.append(packed.rows.filter(~col("offered")))
        pending = packed.rows.filter("offered").select("key", "length", "sequence_id")
        n_pending_pieces = packed.observed["offered"]
        n_pending_sequences = packed.observed["offered_sequences"]

    placements = reduce(DataFrame.unionByName, finalized, packed.rows).drop("length")
    packed_pieces = unnest_rows(
        keyed.join(placements, "key"),
        sequence_id=col("sequence_id"),
        offset=col("offset"),
    )
    return PackingResult(packed_pieces, n_sequences, lower_bound)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and its `pieces` in order."""
    placement = struct("offset", "length", "doc_id", "piece")
    return packed_pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`) AS ids"),
        array_sort(collect_list(placement)).alias("pieces"),
    )


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    return histogram


def _repack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of whole sequences, keeping the current packing if it uses fewer."""
    partition = partition.sort_by("key")
    keys = partition["key"].to_numpy()
    lengths = partition["length"].to_numpy()
    _, current_bins = np.unique(
        partition["sequence_id"].to_numpy(), return_inverse=True
    )
    bins = min(best_fit_decreasing(lengths, capacity), current_bins, key=np.max)

    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    needs_repack = bin_loads < capacity
    if len(bin_loads) == bin_count_lower_bound(
        np.bincount(lengths, minlength=capacity + 1)
    ):
        needs_repack &= np.arange(len(bin_loads)) == bin_loads.argmin()

    order = np.argsort(bins, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bins = bins[order]
    token_offsets = np.cumsum(lengths) - lengths
    bin_starts = np.searchsorted(bins, bins)
    return pa.table(
        {
            "key": keys,
            "length": lengths,
            # Use the first piece's key as the sequence id so partitions need not coordinate ids.
            "sequence_id": keys[bin_starts],
            "offset": token_offsets - token_offsets[bin_starts],
            "offered": needs_repack[bins],
        }
    )

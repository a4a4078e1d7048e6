"""Helpers for running Python functions in Spark tasks over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

_SLICE_BYTES = 8 * 2**20
_OUTPUT_ROWS = 4096


def slices(batch: pa.RecordBatch | pa.Array) -> Iterator[pa.RecordBatch | pa.Array]:
    """Split a batch into slices of at most `_SLICE_BYTES`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
        midpoint = len(batch) // 2
        yield from slices(batch.slice(0, midpoint))
        yield from slices(batch.slice(midpoint))
    elif len(batch):
        yield batch
        # Workers are reused across stages and would otherwise retain each stage's peak memory.
        pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[list]], schema: str
) -> DataFrame:
    """Apply a function that takes a batch slice and yields lists of output columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply a function that takes a row's values as arguments and yields zero or more rows."""
    return _map_stream(df, lambda rows: starmap(func, rows), schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[..., Iterable[tuple]],
    schema: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Call `func` once per group with the key tuple and a list of each row's non-key values.

    The caller must bound the group size. Groups are streamed through shared batches, which is much
    cheaper than `applyInArrow` for millions of tiny groups. Spark sizes partitions by bytes, so
    set `num_partitions` when groups are small but expensive to process.
    """
    num_keys = len(keys)

    def apply_to_groups(rows: Iterator[tuple]) -> Iterator[Iterable[tuple]]:
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield func(key, [row[num_keys:] for row in group])

    keyed_df = df.select(*keys, *[name for name in df.columns if name not in keys])
    partitioned_df = (
        keyed_df.repartition(num_partitions, *keys)
        if num_partitions
        else keyed_df.repartition(*keys)
    )
    return _map_stream(
        partitioned_df.sortWithinPartitions(*keys), apply_to_groups, schema
    )


def map_sorted_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    partition_by: Column | None = None,
) -> DataFrame:
    """Like `map_batches`, but batches are sorted by a numeric key and never split a group.

    Groups with the same `partition_by` value go to the same partition. That expression must depend
    only on the key.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_groups(batches, key):
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)
            pa.default_memory_pool().release_unused()

    partitioned_df = df.repartition(key if partition_by is None else partition_by)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )


def make_column_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar function, which takes one value per input column, in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = [
            pa.array(starmap(func, _iter_row_tuples(part)), arrow_type)
            for part in slices(batch)
        ]
        return pa.concat_arrays([pa.array([], arrow_type), *results])

    # Mark as nondeterministic so that a filter on the result does not evaluate the UDF twice.
    return arrow_udf(run, return_type).asNondeterministic()


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        if last_group_start := int(keys.searchsorted(keys[-1])):
            yield _joined([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield _joined(pending)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    columns = zip(*[batch.columns for batch in batches])
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def _iter_row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*[column.to_pylist() for column in batch.columns])


def _map_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Iterable[tuple]]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part in slices(batch)
            for row in _iter_row_tuples(part)
        )
        for output in _batch_rows(chain.from_iterable(func(rows))):
            yield pa.record_batch(
                [list(column) for column in zip(*output)], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, estimated_bytes = [], 0
    for row in rows:
        batch.append(row)
        estimated_bytes += sum(len(value) for value in row if hasattr(value, "__len__"))
        if len(batch) == _OUTPUT_ROWS or estimated_bytes >= _SLICE_BYTES:
            yield batch
            batch, estimated_bytes = [], 0
    if batch:
        yield batch

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from logtally.llm.queries import sharded_documents
from logtally.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    get_physical_plan,
    with_colliding_columns,
)


def test_slot_assignment_is_balanced_and_order_independent():
    table = ShardTable.build(range(10), 1009)
    assert set(Counter(table.owners).values()) == {100, 101}
    assert table == ShardTable.build([*reversed(range(10)), 3], 1009)


def test_removing_shard_reassigns_few_slots_between_remaining_shards():
    before = ShardTable.build(range(50))
    after = ShardTable.build(set(range(50)) - {7})
    reassigned_count = sum(
        old not in (new, 7) for old, new in zip(before.owners, after.owners)
    )
    assert 7 not in after.owners
    assert reassigned_count < 0.01 * len(before.owners)


@pytest.mark.parametrize(
    ("shards", "slots"), [(3, 1000), (0, 7), (8, 7), (1, 1), (2, 2**31 - 1)]
)
def test_shard_table_rejects_invalid_shard_or_slot_count(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        ShardTable.build(range(shards), slots)


def test_assign_shards_balances_rows_without_shuffle_or_python_udfs(spark):
    table = ShardTable.build(range(8), 1009)
    sharded_df = assign_shards(spark.range(40_000), table, key="id")
    rows = sharded_df.collect()
    assert all(table.owners[row.slot] == row.shard for row in rows)
    assert all(
        4700 < size < 5300 for size in Counter(row.shard for row in rows).values()
    )
    assert "BroadcastHashJoin" in get_physical_plan(sharded_df)
    assert not any(
        node in get_physical_plan(sharded_df)
        for node in ("hashpartitioning", "Python", "RDD")
    )


def test_write_shards_preserves_edge_case_rows_and_colocates_equal_keys(
    spark, tmp_path
):
    docs_df = with_colliding_columns(documents(spark, edge_case_rows()))
    table = ShardTable.build(range(4), 101)
    path = tmp_path / "shards"
    written_df = write_shards(docs_df.withColumn("Shard", lit("old")), table, str(path))
    assert collect_rows(written_df.drop("slot", "shard")) == collect_rows(docs_df)
    assignments = set(collect_rows(written_df.select("doc_id", "shard")))
    assert len(assignments) == len({doc_id for doc_id, _ in edge_case_rows()})
    assert {folder.name for folder in path.glob("shard=*")} == {
        f"shard={s}" for _, s in assignments
    }


def test_write_shards_handles_empty_input(spark, tmp_path):
    table = ShardTable.build(range(4), 101)
    assert (
        write_shards(documents(spark, []), table, str(tmp_path / "shards")).collect()
        == []
    )


def test_each_sample_document_is_in_exactly_one_shard(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert collect_rows(
        sharded_documents(spark, sample_dir).drop("slot", "shard")
    ) == collect_rows(docs_df)

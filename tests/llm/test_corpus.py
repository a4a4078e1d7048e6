from unittest import mock

import pytest
from pyspark import SparkContext

from logtally.llm.corpus import read_documents
from tests.llm.corpora import (
    collect_rows,
    documents,
    edge_case_rows,
    with_colliding_columns,
)


@pytest.mark.parametrize(("files", "parts"), [(1, 8), (2, 2)])
def test_repartitions_only_when_input_has_too_few_partitions(
    spark, tmp_path, files, parts
):
    docs = with_colliding_columns(documents(spark, edge_case_rows()))
    docs.repartition(files).write.parquet(f"{tmp_path}/documents.parquet")
    with mock.patch.object(SparkContext, "defaultParallelism", 8):
        result = read_documents(spark, str(tmp_path))
    assert len(result.inputFiles()) == parts
    assert collect_rows(result) == collect_rows(docs)

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from logtally.llm.corpus import read_table, checkpoint_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_colliding_columns


@pytest.fixture(scope="module")
def good_texts(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels").filter("quality = 1")
    docs = read_table(spark, sample_dir, "documents").join(labels, "doc_id")
    by_language = (
        docs.filter("n_chars BETWEEN 2000 AND 5000").groupBy("lang").agg(F.max("text"))
    )
    return [text for _, text in sorted(by_language.collect())]


def test_each_stage_processes_previous_stage_output(spark, sample_dir, good_texts):
    first, second, third = good_texts[:3]
    quote = " ".join(first.split()[20:90])
    # The low-quality text, the duplicates and the quoting document are synthetic.
    rows = [
        (1, "### ".join(first.split())),
        *[(2, first)] * 2,
        (3, f"{first} The end."),
        (4, f"{quote} {second}"),
        (5, " ".join(first.split(" ")[:150])),
        (None, third),
        *enumerate(EDGE_CASE_TEXTS, 100),
    ]
    docs = with_colliding_columns(
        documents(spark, rows).withColumn("n_chars", length("text"))
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(checkpoint_rows(stage(spark, outputs[-1], sample_dir)))

    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    filtered, deduped, trimmed, packed = [
        df.filter("nvl(doc_id, 0) < 100").collect() for df in outputs[1:]
    ]
    assert sorted(row.doc_id or 0 for row in filtered) == [0, 2, 2, 3, 4, 5]
    assert sorted(row.doc_id or 0 for row in deduped) == [0, 2, 4, 5]
    expected = {2: first, 4: second, None: third}
    assert {row[:3] for row in trimmed} == {
        (i, text, len(text)) for i, text in expected.items()
    }
    assert {row.doc_id for row in packed} == set(expected)


def test_empty_tables_produce_no_sequences(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

from logtally.llm.__main__ import main
from logtally.llm.queries import NUM_SHARDS


def test_job_writes_result_to_output_directory(spark, sample_dir, tmp_path):
    for job in ("sharded_documents", "document_token_counts"):
        main([job, "--data", sample_dir, "--output", str(tmp_path / job)], spark)
        assert spark.read.parquet(str(tmp_path / job)).count() == 1000
    assert len(list(tmp_path.glob("sharded_documents/shard=*"))) == NUM_SHARDS

"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Outputs are checkpointed to shared storage,
so losing an executor only recomputes part of one stage. Null or empty text, null ids and duplicate
rows are handled as each operator defines. Empty input yields empty output, and every stage except
the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from logtally.llm.corpus import read_documents, checkpoint_rows
from logtally.llm.jaccard_join import deduplicate_by_similarity
from logtally.llm.passages import without_repeated_passages
from logtally.llm.quality import filter_by_quality_score
from logtally.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_classifier,
    build_sequence_plan,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    model = train_quality_classifier(read_documents(spark, sf_dir), sf_dir)
    return filter_by_quality_score(docs, model, QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    deduped_df = without_repeated_passages(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    text_length = length("text").cast(deduped_df.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", coalesce(text_length, "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_sequence_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_rows(stage(spark, docs, sf_dir))
    return docs

"""Queries that run the operators with production parameters on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, floor, lit, sha2, transform

from logtally.llm.byte_bpe import (
    TreeCodec,
    decode_token_ids,
    encode_documents,
    token_count,
)
from logtally.llm.corpus import read_documents, read_table
from logtally.llm.curve_search import find_approximate_neighbours
from logtally.llm.jaccard_join import cluster_near_duplicates
from logtally.llm.packing import tokenize_and_split, pack_pieces
from logtally.llm.quality import QualityModel, score_quality
from logtally.llm.sharding import ShardTable, write_shards
from logtally.llm.token_counts import count_tokens
from logtally.llm.vectors import is_finite_vector
from logtally.llm.vocabularies import JsonTokenizer, RankVocabulary, vocabulary_path
from logtally.llm.voronoi_search import exact_top_k
from logtally.storage.scratch import scratch_path

QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 64
TOKEN_LIMIT = 512

# Brute-force DuckDB equivalent of `quantized_top_matches`.
QUANTIZED_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.levels, c.levels)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = TreeCodec(
        RankVocabulary.from_file(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    )
    return encode_documents(read_documents(spark, data_dir), codec).select(
        "doc_id",
        token_count(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(decode_token_ids(col("ids"), codec), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in the training sequences."""
    return build_sequence_plan(read_documents(spark, data_dir))


def build_sequence_plan(docs: DataFrame) -> DataFrame:
    """Pack `docs` and return each piece's placement, with a checksum instead of its token ids."""
    tokenizer = JsonTokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    pieces = tokenize_and_split(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    piece_checksums = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(piece_checksums, SEQUENCE_TOKENS).pieces


def sharded_documents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Shard all documents to `path` (default: scratch) and return them with `slot` and `shard`."""
    docs = read_table(spark, data_dir, "documents")
    table = ShardTable.build(range(NUM_SHARDS))
    return write_shards(docs, table, path or scratch_path(spark, "shards"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_quality_classifier(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the classifier on the labels in `data_dir`, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    return QualityModel.fit(docs, labels)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours of every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_approximate_neighbours(
        embeddings, col("vec_id") % 20 == 0, k=20
    ).matches


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    tokenizer = JsonTokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    counts = count_tokens(read_documents(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def quantized_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 matches for every 50th embedding, after quantizing to steps of 1/256."""
    levels = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    finite = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(col("embedding"))
    )
    quantized = finite.select("vec_id", levels.alias("embedding"))
    return exact_top_k(quantized, col("vec_id") % 50 == 0, k=5)


def _is_held_out() -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))

"""Split long texts into chunks so that multiple tasks can process one document in parallel."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, sequence

from logtally.llm.tasks import map_rows


def spread_chunks(texts: DataFrame, chunk_chars: int, overlap: int = 0) -> DataFrame:
    """Split each `text` into chunks and shuffle them across partitions.

    The other columns must identify the text. Adds the `chunk` index, the total number of `chunks`
    in the text, and the `offset` of the chunk's first character. Each chunk extends `overlap`
    characters into both adjacent chunks. Chunks from duplicate rows are deduplicated and counted in
    `copies`.
    """
    key_fields = [field for field in texts.schema if field.name != "text"]

    def split_text(text: str, *key) -> Iterator[tuple]:
        starts = range(0, max(len(text), 1), chunk_chars)
        for index, start in enumerate(starts):
            offset = max(start - overlap, 0)
            yield *key, index, len(starts), offset, text[
                offset : start + chunk_chars + overlap
            ]

    key_schema = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in key_fields
    )
    chunks = map_rows(
        texts.select("text", *[field.name for field in key_fields]),
        split_text,
        f"{key_schema}, chunk INT, chunks INT, offset BIGINT, text STRING",
    )
    return chunks.groupBy(*chunks.columns).agg(count("*").alias("copies"))


def one_row_per_copy(rows: DataFrame) -> DataFrame:
    """Repeat each row `copies` times and drop that column."""
    copy_number = explode(sequence(lit(1), col("copies")))
    return rows.withColumn("copies", copy_number).drop("copies")

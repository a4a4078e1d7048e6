"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from logtally.sources.literals import literal_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "a",
    "it's we'll  they'RE 'll ''s 1,234.50 x\x1c y\u00a0 z\u3000 \u2028 end  ",
    "before<|endoftext|>after <|startoftext|> <|endoftext",
    "Cafe\u0301 café ΣΟΦΟΣ İstanbul 👩‍👩‍👧 \x00 \r\n",
    "日本語の文章です。句読点、あり。" * 12,
    "x" * 700 + " " * 300 + "!?" * 200 + "9" * 200,
]

# Names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMN_NAMES = [
    "row",
    "key",
    "document",
    "copies",
    "chunk",
    "ids",
    "score",
    "_salt",
    "odd.name",
]

_SYLLABLES = "ka to mi ren sol va ne du ish or ple an ti ber go".split()


def generate_words(num_words: int, seed: int) -> list[str]:
    """Generate synthetic words. Outputs for different seeds share no long word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(generate_words(num_words, seed))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return literal_frame(spark, records, "doc_id BIGINT, text STRING").coalesce(2)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case and long texts, with duplicate rows and duplicate, extreme and null IDs."""
    long_text = generate_text(900, 1)
    duplicates = [
        (50, long_text),
        (50, long_text),
        (50, generate_text(700, 2)),
        (51, "twice"),
        (51, "twice"),
    ]
    extreme_id_rows = [
        (2**63 - 1, generate_text(60, 3)),
        (-(2**63), generate_text(60, 4)),
    ]
    null_id_rows = [(None, long_text), (None, "short"), (None, None)]
    return [*enumerate(EDGE_CASE_TEXTS), *duplicates, *extreme_id_rows, *null_id_rows]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def collect_rows(df: DataFrame) -> Counter:
    """Collect rows as a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

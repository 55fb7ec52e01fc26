"""Test documents. All text in this module is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickrank.operators.bounded import create_local_df

# Names that the operators use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "spans",
        "score",
        "quality",
        "x",
        "salt",
        "count",
        "kept",
        "keep_id",
        "_key",
        "_word",
        "node",
        "parent",
    ),
    *(
        "key",
        "digest",
        "first",
        "block",
        "hash",
        "bytes",
        "slot",
        "shard_id",
        "n_bytes",
        "ids",
        "task",
        "start",
        "host",
    ),
    *(
        "path",
        "rule",
        "verdict",
        "prefix",
        "rank",
        "shard",
        "query_id",
        "decoded",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        words = [
            "".join(
                rng.choices(
                    "ba de ki lo mu né ra so ti vu".split(), k=rng.randint(1, 4)
                )
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).rstrip()


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, "a row without an id"),
    (None, None),
    (4, "twice the same row"),
    (4, "twice the same row"),
    (5, "twice the same row"),
    (6, "é \U0001f9ed \x00 ▁ İ ΟΔΟΣ <|endoftext|> ^ it's\u00a0so"),
    (-(2**63), "x" * 20_000),
    (2**63 - 1, LONG_TEXT),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )

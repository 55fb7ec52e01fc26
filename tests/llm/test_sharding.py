"""Compare extendible hashing with a reference implementation that splits buckets recursively."""

import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, octet_length, xxhash64

from clickrank.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import EDGE_CASE_ROWS, documents

ROWS = [
    (doc_id, "é" * size)
    for doc_id, size in enumerate(
        random.Random(0).choices([0, 5, 5, 5, 40, 480, 700], k=400)
    )
]


def split(rows: list[tuple], max_bytes: int, prefix: str = "") -> list[tuple]:
    """Assign ``(doc_id, hash_bits, n_bytes)`` rows to shards, splitting oversized buckets on the next hash bit."""
    total = sum(size for _, _, size in rows)
    if total <= max_bytes or len(rows) == 1:
        return [
            (doc_id, size, int(f"1{prefix}", 2), len(prefix), total, total > max_bytes)
            for doc_id, _, size in rows
        ]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        assignment
        for bit, bucket in buckets.items()
        for assignment in split(bucket, max_bytes, prefix + bit)
    ]


def test_only_oversized_buckets_are_split(spark):
    docs_df = documents(spark, ROWS)
    hashed_df = docs_df.select(
        "doc_id", lpad(F.bin(xxhash64("doc_id", "text")), 64, "0"), octet_length("text")
    )
    actual = sorted(assign_shards(docs_df, 1000).drop("text").collect())
    assert actual == sorted(split(hashed_df.collect(), 1000))
    assert all(row.oversized == (row.n_bytes > 1000) for row in actual)


def test_duplicate_texts_are_distributed_and_written_as_one_file_per_shard(
    spark, tmp_path
):
    rows = [(doc_id, "the same text") for doc_id in range(300)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 1000)
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    rows_per_shard = Counter(row.shard_id for row in written)
    assert (
        sorted(row[:2] for row in written) == rows
        and max(rows_per_shard.values()) * len("the same text") <= 1000
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(rows_per_shard)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    actual = assign_shards(odd_docs, 30).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    assert all(
        row.hash == row["a.b"] == "extra"
        and row.n_bytes == len((row.text or "").encode())
        for row in actual
    )
    assert Counter(row.doc_id for row in actual if row.oversized) == Counter(
        [4, 4, 6, -(2**63), 2**63 - 1]
    )
    assert assign_shards(no_docs).collect() == []

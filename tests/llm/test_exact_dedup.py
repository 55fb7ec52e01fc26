"""Tests for exact deduplication and its Bloom filter."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when, xxhash64

from clickrank.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    split_by_bloom_filter,
)
from tests.llm.made_up import EDGE_CASE_ROWS, documents


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark, plan_of):
    df = spark.range(20_000).select(
        when(col("id") < 2_000, col("id") % 700).otherwise(col("id")).alias("value")
    )
    unique, candidates = split_by_bloom_filter(df, xxhash64("value"))
    assert unique.filter("value < 2000").count() == 0
    assert (
        2_000 <= candidates.count() == 20_000 - unique.count() < 2_000 + 0.02 * 18_000
    )
    assert "hashpartitioning" not in plan_of(unique)


@pytest.mark.parametrize("max_filter_words", [1, 1000], ids=["saturated", "roomy"])
def test_deduplicates_skewed_input(spark, max_filter_words):
    rows = [
        (doc_id, f"text {doc_id % 500 if doc_id % 3 else 0}") for doc_id in range(900)
    ]
    counts = Counter(text for _, text in rows)
    max_ids = {text: doc_id for doc_id, text in rows}
    actual = find_exact_duplicates(documents(spark, rows), max_filter_words).drop(
        "text_sha256"
    )
    assert sorted(actual.collect()) == [
        (n, max_ids[text], counts[text], n == max_ids[text]) for n, text in rows
    ]
    deduplicated = drop_exact_duplicates(documents(spark, rows), max_filter_words)
    assert sorted(deduplicated.collect()) == sorted(
        (doc_id, text) for text, doc_id in max_ids.items()
    )


def test_keeps_one_row_per_text_with_duplicate_or_null_ids(spark):
    docs = documents(
        spark, [(7, "a"), (7, "a"), (None, "a"), (None, "b"), (None, "b"), (7, "A")]
    )
    assert Counter(
        find_exact_duplicates(docs).drop("text_sha256").collect()
    ) == Counter(
        [
            (7, 7, 3, True),
            (7, 7, 3, False),
            (None, 7, 3, False),
            (None, None, 2, True),
            (None, None, 2, False),
            (7, 7, 1, True),
        ]
    )
    assert Counter(drop_exact_duplicates(docs).collect()) == Counter(
        [(7, "a"), (None, "b"), (7, "A")]
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = find_exact_duplicates(odd_docs).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert Counter(
        (row.doc_id, row.keep_id) for row in actual if not row.kept
    ) == Counter([(1, 2), (None, 2), (4, 5), (4, 5)])
    assert find_exact_duplicates(no_docs).collect() == []

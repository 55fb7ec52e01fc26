"""Exact inner-product search by exhaustive term-at-a-time accumulation.

Vectors are partitioned into shards and queries into blocks, both of bounded size, and every (block, shard) pair is
processed in a task. The task indexes the shard as one posting list per dimension. Each query accumulates the weighted
postings of its non-zero dimensions into a dense score array, from which ``np.partition`` selects the top k. The
per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

VALUES_PER_PARTITION = 1 << 20

_MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)
_EXCLUDED = np.iinfo(np.int64).min


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising each component of ``embedding`` as ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return embeddings.filter(is_finite).select(
        "vec_id", transform(values, lambda x: floor(x * scale)).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    values_per_part: int = VALUES_PER_PARTITION,
) -> DataFrame:
    """Return the top ``k`` inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller ID,
    and a query with fewer than ``k`` candidates returns all of them. Vectors with the query's own ID are excluded.
    Shorter vectors are treated as zero-padded. Rows with a null ID, vector or component are dropped. Duplicate vectors
    are ranked separately, queries are deduplicated, and the result is empty if either input is empty.
    Components large enough that a score could overflow 64 bits raise an error.
    """
    queries = _filter_valid_vectors(queries).distinct()
    num_shards = _num_partitions(_filter_valid_vectors(vectors), values_per_part)
    num_blocks = _num_partitions(queries, values_per_part)
    # At most k duplicates of a row can be ranked, so cap them first to avoid skewed shards.
    vector_counts = (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id", "vector")
        .agg(least(count("*"), lit(k)).cast("int").alias("n"))
    )
    vectors = vector_counts.select(
        explode(array_repeat("vec_id", col("n"))).alias("vec_id"), "vector"
    )

    query_blocks = queries.select(
        "*",
        _hash_partition_id(num_blocks).alias("block"),
        _explode_partition_ids(num_shards).alias("shard"),
    )
    vector_shards = vectors.select(
        "*",
        _explode_partition_ids(num_blocks).alias("block"),
        _hash_partition_id(num_shards).alias("shard"),
    )
    cogrouped = query_blocks.groupBy("block", "shard").cogroup(
        vector_shards.groupBy("block", "shard")
    )
    matches = cogrouped.applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id long, vec_id long, score long",
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return df.filter(is_valid).select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )


def _num_partitions(df: DataFrame, values_per_part: int) -> int:
    return math.ceil(
        (df.agg(F.sum(size("vector") + 1)).first()[0] or 1) / values_per_part
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id", "vector"), lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    rows, terms, weights = _nonzero_entries(shard["vector"])
    query_rows, query_terms, query_weights = _nonzero_entries(block["vector"])
    if _max_norm(rows, weights) * _max_norm(query_rows, query_weights) >= 2.0**63:
        raise OverflowError(
            "the inner products may not fit 64 bits; quantise with a smaller scale"
        )

    postings = _build_posting_lists(rows, terms, weights, len(ids))
    query_offsets = np.searchsorted(query_rows, np.arange(len(block) + 1))
    matches = []
    for query_id, start, stop in zip(
        block["vec_id"].to_pylist(), query_offsets, query_offsets[1:]
    ):
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(
            query_terms[start:stop].tolist(), query_weights[start:stop]
        ):
            if term in postings:
                posting_rows, posting_weights = postings[term]
                scores[posting_rows] += weight * posting_weights
        scores[ids.searchsorted(query_id) : ids.searchsorted(query_id, "right")] = (
            _EXCLUDED
        )
        top_indices = _top_k_indices(scores, k)
        matches.append(
            (np.full(len(top_indices), query_id), ids[top_indices], scores[top_indices])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)], schema=_MATCH_SCHEMA
    )


def _nonzero_entries(
    vectors: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, dimension and value of each non-zero component, ordered by row."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    nonzero_indices = np.flatnonzero(values)
    rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_indices]
    return (
        rows,
        nonzero_indices - (np.cumsum(lengths) - lengths)[rows],
        values[nonzero_indices],
    )


def _max_norm(rows: np.ndarray, weights: np.ndarray) -> float:
    return math.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))


def _build_posting_lists(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, row_count: int
) -> dict[int, tuple]:
    """Build an inverted index from each term to its rows and weights. Posting lists that cover many rows are stored as
    dense arrays, so they can be accumulated without index lookups."""
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = {}
    for term, entries in zip(unique_terms.tolist(), np.split(order, starts[1:])):
        if 4 * len(entries) < row_count:
            postings[term] = rows[entries], weights[entries]
        else:
            dense_weights = np.zeros(row_count, np.int64)
            dense_weights[rows[entries]] = weights[entries]
            postings[term] = slice(None), dense_weights
    return postings


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores without sorting, breaking ties by lowest index."""
    kth = max(len(scores) - k, 0)
    threshold = np.partition(scores, kth)[kth]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)[:k]]
    )[:k]
    return top_indices[scores[top_indices] != _EXCLUDED]

"""Compare top-k inner product search with a brute-force reference."""

import numpy as np
import pytest

from clickrank.llm.top_k import top_inner_products
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def test_sparse_and_dense_terms_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-3, 4, (300, 12)) * (
        rng.random((300, 12)) < np.linspace(0.02, 1, 12)
    )
    matrix[rng.permutation(300)[:100]] = matrix[0]
    vectors_df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id < 80"), vectors_df, 5, values_per_part=500
    )

    scores = matrix[:80] @ matrix.T
    top_ids = np.argsort(np.where(np.eye(80, 300), np.inf, -scores), kind="stable")[
        :, :5
    ]
    expected = [
        (query, rank + 1, vec_id, scores[query, vec_id])
        for (query, rank), vec_id in np.ndenumerate(top_ids)
    ]
    assert sorted(result_df.collect()) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [2**31, 1]),
        (1, [2**31, 1]),
        (2, [2**30 + 1]),
        (2, [2**30 + 1]),
        (3, []),
        (4, [0, -1, 9]),
    ]
    vectors_df = make_vectors_df(spark, [*rows, (None, [5]), (5, None), (6, [1, None])])
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (1, 5, 6) OR vec_id IS NULL"), vectors_df, 5
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 2**61 + 2**31),
        (1, 2, 2, 2**61 + 2**31),
        (1, 3, 3, 0),
        (1, 4, 4, -1),
    ]


def test_returns_empty_result_without_queries_or_candidates(spark):
    df = make_vectors_df(spark, [(1, [0])])
    empty_df = make_vectors_df(spark, [])
    assert [
        top_inner_products(*pair, 5).collect()
        for pair in ((df, empty_df), (empty_df, df), (df, df))
    ] == [[], [], []]


def test_raises_on_possible_score_overflow(spark):
    vectors_df = make_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="may not fit 64 bits"):
        top_inner_products(vectors_df, vectors_df, 1).collect()

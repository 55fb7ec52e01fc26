"""Example-based tests for the feature, selection, validation and ranking operators."""

import math

import pytest
from pyspark.sql.functions import col, format_string, lit

from clickrank.operators.bounded import create_local_df
from clickrank.operators.consolidate import (
    RowCountError,
    merge_partial_counts,
    require_one_row_per_key,
    union_by_name,
)
from clickrank.operators.encoding import Levels
from clickrank.operators.events import recode_events, default_aliases
from clickrank.operators.manifest import Manifest
from clickrank.operators.matrix import SparseMatrix
from clickrank.operators.selection import candidate_features, chi2, select_k_best
from clickrank.operators.splits import take_first_rows, is_holdout, with_folds
from clickrank.plans.rankings import constant_baseline, export_top5_rankings
from clickrank.plans.validation import holdout_split
from clickrank.sources.tables import Tables
from tests.made_up import EDGE_CASE_STRINGS


def make_sparse_matrix(spark, names: list[str], *rows: tuple) -> SparseMatrix:
    data = [
        (label, {name: float(value) for name, value in zip(names, values) if value})
        for label, *values in rows
    ]
    return SparseMatrix(
        create_local_df(spark, data, "label string, cells map<string,double>"),
        Manifest.of("x", names),
    )


def test_recodes_actions_with_default_aliases(spark, small_data):
    raw_actions = ["10", None, "view", "search_results", "13", "View"]
    log_df = create_local_df(
        spark, enumerate(raw_actions), "seq int, action string"
    ).withColumn("user_id", lit("u"))
    recoded = [
        row.action
        for row in sorted(recode_events(log_df, default_aliases(spark)).collect())
    ]
    assert recoded == ["message_post", "message_post", "views", "search", "13", "View"]
    assert sorted(default_aliases(spark).collect()) == sorted(
        Tables(spark, small_data)["action_aliases"].collect()
    )


def test_one_hot_encoding_skips_first_level_nulls_and_unseen_values(spark):
    def make_users_df(*apps):
        return create_local_df(spark, enumerate(apps), "id int, app string")

    levels = Levels.fit(make_users_df("iOS", "Web", "Android", None), ["app"])
    assert levels.indicators() == ["app_Web", "app_iOS"]
    encoded = sorted(
        levels.encode(make_users_df("Android", "Web", "iOS", None, "TV")).collect()
    )
    expected = [
        ("dropped", None),
        ("encoded", 0),
        ("encoded", 1),
        ("missing", None),
        ("unseen", None),
    ]
    assert [(row.status, row.slot) for row in encoded] == expected


def test_wide_format_preserves_edge_case_feature_names(spark):
    wide_matrix = make_sparse_matrix(
        spark, EDGE_CASE_STRINGS, ("A", *range(len(EDGE_CASE_STRINGS)))
    ).widen()
    actual = {
        row.feature: row.value
        for row in wide_matrix.cells("label", always=EDGE_CASE_STRINGS[:1]).collect()
    }
    assert actual == {name: value for value, name in enumerate(EDGE_CASE_STRINGS)}


def test_candidates_are_shared_features_excluding_age():
    train = Manifest.of("x", ["age", "a", "c", "b"])
    score = Manifest.of("x", ["b", "c", "d", "age"])
    assert candidate_features(train, score).names == ["c", "b"]


@pytest.mark.parametrize(
    "form", [lambda matrix: matrix, SparseMatrix.widen], ids=["sparse", "wide"]
)
def test_chi2_uses_per_class_feature_sums(spark, form):
    names = ["even", "uneven", "slight", "zero", "negative", "infinite", "in one class"]
    class_a = [("A", 1, 0, 1, 0, -1, 0, 4), ("A", 3, 10, 1, 0, 0, 0, 0)]
    class_b = [("B", 2, 0, 0, 0, 1, math.inf, 0), ("B", 2, 30, 1, 0, 0, 0, 0)]
    matrix = form(make_sparse_matrix(spark, names, *class_a, *class_b))
    scores = [row.score for row in sorted(chi2(matrix, matrix.manifest).collect())]
    assert scores == [0, 10, pytest.approx(1 / 3), None, None, None, 4]


def test_select_k_best_preserves_order_and_prefers_later_feature_on_ties(spark):
    matrix = make_sparse_matrix(
        spark, ["tie 1", "tie 2", "zero", "best"], ("A", 1, 1, 0, 9), ("B", 0, 0, 0, 0)
    )
    assert [feature[:3] for feature in select_k_best(matrix, matrix.manifest, 2)] == [
        ("tie 2", 0, 2),
        ("best", 1, 1),
    ]
    assert [
        feature.score_rank for feature in select_k_best(matrix, matrix.manifest, 99)
    ] == [3, 2, 4, 1]


def test_folds_are_contiguous_with_remainder_in_first_folds(spark):
    users = [(f"a{i}", 0, "A") for i in range(7)] + [("b1", 9, "B"), ("b2", 1, "B")]
    folds_df = with_folds(
        create_local_df(spark, users, "id string, seq int, label string")
    )
    assert [row.fold for row in sorted(folds_df.collect())] == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
        1,
        0,
    ]


def test_take_first_rows_orders_by_seq_then_id(spark):
    df = spark.range(1000).select(
        format_string("u%03d", "id").alias("id"), (col("id") % 2).alias("seq")
    )
    first_rows = sorted(take_first_rows(df, 502).select("position", "id").collect())
    assert first_rows[-3:] == [(499, "u998"), (500, "u001"), (501, "u003")]


def test_holdout_is_about_ten_percent_overall_and_per_group(spark, medium_data):
    split_pdf = (
        holdout_split(spark, medium_data)
        .join(Tables(spark, medium_data)["train_users"], "id")
        .toPandas()
    )
    holdout_mask = split_pdf.side == "holdout"
    is_second_half = split_pdf.seq > split_pdf.seq.median()
    groups = [
        holdout_mask,
        *(
            group
            for key in (split_pdf.label, is_second_half)
            for _, group in holdout_mask.groupby(key)
        ),
    ]
    assert all(
        abs(group.sum() - len(group) / 10) <= 1 + 1.2 * len(group) ** 0.5
        for group in groups
    )


def test_holdout_depends_only_on_id_and_seed(spark):
    ids_df = spark.range(2000).select(col("id").cast("string"))
    holdout_rows = set(ids_df.where(is_holdout()).collect())
    assert holdout_rows == set(ids_df.repartition(7).where(is_holdout()).collect())
    assert holdout_rows != set(ids_df.where(is_holdout(seed=1)).collect())


def test_partial_counts_are_summed_by_feature_name(spark):
    schema = "id string, cells map<string,bigint>"
    first_df = create_local_df(spark, [("u1", {"x": 2})], schema)
    second_df = create_local_df(
        spark, [("u1", {"x": 1, "y": 4}), ("u2", {"x": 5})], schema
    ).select("cells", "id")
    merged_df = merge_partial_counts(union_by_name([first_df, second_df]), "id")
    assert sorted(merged_df.collect()) == [
        ("u1", {"x": 3, "y": 4}, 2),
        ("u2", {"x": 5}, 1),
    ]


@pytest.mark.parametrize("ids", [[0], [0, 0], [0, 1, 1], [0, 1, 2]])
def test_row_count_check_rejects_missing_duplicate_and_unexpected_keys(spark, ids):
    with pytest.raises(RowCountError):
        require_one_row_per_key(
            create_local_df(spark, zip(ids), "id bigint"), spark.range(2), "id"
        )

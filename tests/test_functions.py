"""Tests for row-level column expressions."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from clickrank.functions.dates import calendar_date, packed_date
from clickrank.functions.gains import baseline_gain, discounted_gain, top_classes
from clickrank.functions.gaps import is_break, is_session, minutes
from clickrank.functions.values import array_literal, dense_values
from clickrank.operators.bounded import create_local_df
from tests.made_up import EDGE_CASE_STRINGS


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, values):
        df = create_local_df(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def test_threshold_and_missing_gaps_end_visit_but_do_not_count_as_sessions(apply):
    gaps = [-5.0, 1199.9, 1200.0, 1200.1, math.nan, None]
    assert apply(is_break, "double", gaps) == [False, False, True, True, True, True]
    assert apply(is_session, "double", gaps) == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]


def test_minutes_preserves_fraction_and_sign(apply):
    assert apply(minutes, "double", [90.0, -30.0, math.nan, None]) == [
        1.5,
        -0.5,
        None,
        None,
    ]


def test_calendar_date_requires_valid_date_in_exact_format(apply):
    invalid = [
        "2011-02-29",
        "2012-2-29",
        "2012-02-29 ",
        "2012-02-29\n",
        "2012-02-29T00",
        "2012",
        "0000-00-00",
        "",
        None,
    ]
    assert apply(calendar_date, "string", ["2012-02-29", *invalid]) == [
        date(2012, 2, 29)
    ] + [None] * len(invalid)


def test_packed_date_requires_valid_timestamp(apply):
    invalid = [
        20090319240000,
        20090319006000,
        20090319000060,
        20090230000000,
        20090319,
        200903190432550,
        -(2**63),
        None,
    ]
    assert apply(packed_date, "bigint", [20090319043255, *invalid]) == [
        date(2009, 3, 19)
    ] + [None] * len(invalid)


def test_packed_date_accepts_timestamp_in_dst_gap(spark, apply):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert apply(packed_date, "bigint", [20171015003000]) == [date(2017, 10, 15)]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_gain_decreases_with_rank(apply):
    expected = [1, 0.630930, 0.5, 0.430677, 0.386853, 0]
    assert apply(discounted_gain, "int", [1, 2, 3, 4, 5, None]) == pytest.approx(
        expected, abs=1e-6
    )
    assert apply(
        baseline_gain, "string", ["NDF", "US", "other", "FR", "IT", "us"]
    ) == pytest.approx(expected, abs=1e-6)


def test_ties_and_zeros_are_ranked_in_class_order(apply):
    classes = ["ES", "FR", "IT", "NDF", "US", "other"]
    [top_k] = apply(
        lambda probs: top_classes(probs, classes),
        "array<double>",
        [[0, 0, 0, 0.5, 0.25, 0.25]],
    )
    assert [tuple(pred) for pred in top_k] == [
        ("NDF", 0.5),
        ("US", 0.25),
        ("other", 0.25),
        ("ES", 0),
        ("FR", 0),
    ]


def test_array_literal_preserves_edge_case_strings(apply):
    assert apply(lambda _: array_literal(EDGE_CASE_STRINGS, "string"), "int", [0]) == [
        EDGE_CASE_STRINGS
    ]


def test_dense_values_follow_requested_feature_order(apply):
    names = [f"name{i}" for i in range(300, 0, -1)]
    feature_map = {"unknown": 9.0, "name1": 1.0, "name299": 2.0}
    actual = apply(
        lambda col: dense_values(col, names), "map<string,double>", [feature_map, {}]
    )
    assert actual == [[feature_map.get(name, 0) for name in names], [0] * 300]

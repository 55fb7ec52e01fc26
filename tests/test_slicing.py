"""Prefix sums and joins stay correct and well distributed when one key is heavily skewed."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, pmod, when

from clickrank.operators.bounded import collect_at_most, create_local_df, lookup_join
from clickrank.operators.slicing import (
    with_row_index,
    plan_slices,
    filter_by_keys,
    with_exclusive_prefix_sum,
)

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def log(spark):
    """Skewed event log: a bot has a third of the events, nearly all in one burst; other users have a few each."""
    user_id = when(col("id") < NUM_ROWS // 3, "robot").otherwise(
        concat(lit("u"), col("id") % 5000)
    )
    seq = when(col("id") == 0, -(2**62)).otherwise(col("id"))
    return spark.range(NUM_ROWS).select(user_id.alias("user_id"), seq.alias("seq"))


def test_plan_slices_splits_only_skewed_key_and_bounds_slice_size(log):
    plan = plan_slices(log, "user_id", ["seq"])
    assert [
        row.user_id
        for row in log.filter(plan.is_split).select("user_id").distinct().collect()
    ] == ["robot"]
    assert (
        log.groupBy("user_id", plan.number).count().agg(F.max("count")).first()[0]
        < NUM_ROWS / 15
    )


def test_exclusive_prefix_sum_matches_window_sum(log):
    amount = pmod(F.hash("seq"), lit(5))
    expected = F.sum(amount).over(Window.partitionBy("user_id").orderBy("seq")) - amount
    result_df = with_exclusive_prefix_sum(
        log, "user_id", ["seq"], amount, "earlier"
    ).withColumn("plain", expected)
    assert result_df.filter("earlier = plain").count() == NUM_ROWS


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.sets(
        st.tuples(st.integers(-2, 2), st.text(max_size=3)), min_size=40, max_size=120
    )
)
def test_row_index_orders_by_integer_then_code_point(spark, sort_keys):
    indexed_df = with_row_index(
        create_local_df(spark, sort_keys, "seq int, id string"), ["seq", "id"], "place"
    )
    assert sorted(indexed_df.collect()) == [
        (*row, index) for index, row in enumerate(sorted(sort_keys))
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [0, 1000], ids=["salted", "broadcast"])
def test_lookup_join_matches_standard_join(spark, log, how, max_bytes):
    lookup_df = create_local_df(
        spark, [("robot", 1), ("u7", 2), ("nobody", 3)], "user_id string, value int"
    )
    joined_df = lookup_join(log, lookup_df, "user_id", how, max_bytes)
    assert Counter(joined_df.collect()) == Counter(
        log.join(lookup_df, "user_id", how).collect()
    )


@pytest.mark.parametrize("users", [["robot", "u7", "nobody"], ["u7"], []])
@pytest.mark.parametrize("max_bytes", [-1, 1000], ids=["shuffled", "broadcast"])
def test_filter_by_keys_matches_isin_filter(spark, log, users, max_bytes):
    filtered_df = filter_by_keys(
        log, create_local_df(spark, zip(users), "user_id string"), "user_id", max_bytes
    )
    assert Counter(filtered_df.collect()) == Counter(
        log.filter(col("user_id").isin(users)).collect()
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_at_most(spark.range(4), 3, "numbers")

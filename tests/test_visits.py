"""Tests for sessionizing events into visits and computing visit statistics."""

import math
import random
import statistics

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor

from clickrank.operators.bounded import create_local_df
from clickrank.operators.visits import (
    compact_summaries,
    aggregate_visits,
    visit_stats_from_summaries,
    summarise_slices,
    visit_stats,
)
from tests.made_up import GAPS


def make_session_log_df(spark, gaps_by_user: dict[str, list]):
    events = [
        (seq, user_id, gap)
        for user_id, gaps in gaps_by_user.items()
        for seq, gap in enumerate(gaps)
    ]
    return create_local_df(
        spark, reversed(events), "seq bigint, user_id string, secs_elapsed double"
    )


def reference_visit_stats(gaps: list) -> tuple:
    boundaries = [
        index for index, gap in enumerate(gaps) if gap is None or not gap < 1200
    ]
    visit_lengths = [
        end - start - 1 for start, end in zip([-1, *boundaries], boundaries)
    ]
    session_count = sum(gap is not None and gap > 1200 for gap in gaps)
    return (
        len(gaps),
        session_count,
        len(boundaries),
        statistics.median(visit_lengths) if visit_lengths else None,
    )


def test_visit_stats_match_hand_computed_examples(spark):
    log_df = make_session_log_df(
        spark,
        {
            "even median": [60, 120, 1800, 30, 3000, 10],
            "boundary": [60, 1200, 60, None, 60],
            "no break": [10, 20],
            "empty visits": [1500, 1500],
            "only NaN": [math.nan],
            None: [1500],
        },
    )
    assert {row[0]: row[1:] for row in visit_stats(log_df).collect()} == {
        "even median": (6, 2, 2, 1.5),
        "boundary": (5, 0, 2, 1.0),
        "no break": (2, 0, 0, None),
        "empty visits": (2, 2, 2, 0.0),
        "only NaN": (1, 0, 1, 0.0),
    }


def test_gap_threshold_is_configurable(spark):
    visits_df = aggregate_visits(
        make_session_log_df(spark, {"u": [10, 100, 100, 10]}), gap_secs=60
    )
    assert sorted(visits_df.collect()) == [
        ("u", 0, 0, 1, 1, True),
        ("u", 1, 2, 2, 0, True),
        ("u", 2, 3, 3, 1, False),
    ]


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(GAPS), min_size=1, max_size=40),
        min_size=10,
        max_size=20,
    ),
    st.integers(1, 9),
)
def test_visit_stats_are_independent_of_slice_boundaries(
    spark, gap_sequences, slice_length
):
    gaps_by_user = {f"u{index}": gaps for index, gaps in enumerate(gap_sequences)}
    summaries_df = summarise_slices(
        make_session_log_df(spark, gaps_by_user), floor(col("seq") / slice_length)
    )
    actual = {
        row[0]: row[1:] for row in visit_stats_from_summaries(summaries_df).collect()
    }
    assert actual == {
        user_id: reference_visit_stats(gaps) for user_id, gaps in gaps_by_user.items()
    }


def test_single_visit_can_span_all_slices_of_skewed_user(spark):
    gaps = [1] * 5000 + [1500] + [1] * 10
    assert visit_stats(make_session_log_df(spark, {"robot": gaps})).collect() == [
        ("robot", 5011, 1, 1, 5000.0)
    ]


def test_compact_summaries_merges_small_slices_of_skewed_user(spark):
    gaps = random.Random(3).choices(GAPS, k=9000)
    compacted_df = compact_summaries(
        summarise_slices(
            make_session_log_df(spark, {"robot": gaps}), floor(col("seq") / 7)
        )
    )
    assert 1 < compacted_df.select("slice").distinct().count() < 50
    assert visit_stats_from_summaries(compacted_df).collect() == [
        ("robot", *reference_visit_stats(gaps))
    ]

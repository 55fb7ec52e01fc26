"""Check that approximate distinct counts and quantiles stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clickrank.operators.sketches import estimate_distinct_counts
from clickrank.plans.profiling import approx_action_reach, approx_gap_quantiles
from clickrank.plans.shared_sql import RECODED
from tests.comparing import to_tuples, run_sql


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_action_reach_is_within_error_bound(spark, data_dir):
    sql = f"WITH {RECODED} SELECT action, count(*), count(DISTINCT user_id) FROM recoded GROUP BY ALL"
    exact_counts = run_sql(data_dir, sql)
    estimates = sorted(approx_action_reach(spark, data_dir).collect())
    for row, (action, event_count, user_count) in zip(
        estimates, sorted(to_tuples(exact_counts)), strict=True
    ):
        assert (row.action, row.events) == (action, event_count)
        assert abs(row.users - user_count) <= max(2, 0.05 * user_count)


def test_high_cardinality_distinct_count_is_within_error_bound(spark):
    events_df = spark.range(900_000).select(
        lit("view").alias("action"), (col("id") % 300_000).alias("user_id")
    )
    assert estimate_distinct_counts(
        events_df, "action", "user_id"
    ).first().users == pytest.approx(300_000, rel=0.03)


def test_approx_gap_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"WITH {RECODED} SELECT action, list(secs ORDER BY secs) FROM recoded WHERE secs IS NOT NULL GROUP BY ALL"
    gaps = dict(to_tuples(run_sql(data_dir, sql)))
    estimates = sorted(approx_gap_quantiles(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == [
        (action, percentile)
        for action in sorted(gaps)
        for percentile in (50, 75, 90, 99)
    ]
    assert estimates == sorted(estimates, key=lambda row: (row.action, row.secs))
    for action, percentile, count, secs in estimates:
        lower_rank, upper_rank = (
            np.searchsorted(gaps[action], secs, side) for side in ("left", "right")
        )
        assert count == len(gaps[action]) and lower_rank < upper_rank
        assert (
            lower_rank <= (percentile + 1) / 100 * count + 1
            and upper_rank >= (percentile - 1) / 100 * count - 1
        )

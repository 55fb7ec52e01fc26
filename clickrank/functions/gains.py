"""Column expressions for per-user rankings and NDCG."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

from clickrank.functions.values import array_literal
from clickrank.settings import BASELINE_RANKING, TOP_K


def discounted_gain(hit_rank: Column) -> Column:
    """Return ``1 / log2(rank + 1)`` for a hit at a 1-based rank, or 0 for a miss (null or 0).

    Each user has one true class, so the ideal DCG is 1 and this value equals the user's NDCG.
    """
    return when(hit_rank >= 1, 1 / log2(hit_rank + 1.0)).otherwise(0.0)


def ranking_gain(predictions: Column, label: Column) -> Column:
    """Return the discounted gain of an array of predictions, ordered best first, for the true class ``label``."""
    return discounted_gain(array_position(predictions, label))


def baseline_gain(label: Column, ranking: Sequence[str] = BASELINE_RANKING) -> Column:
    """Return the discounted gain of the fixed baseline ranking for the true class ``label``."""
    return ranking_gain(array_literal(ranking, "string"), label)


def top_classes(
    probabilities: Column, classes: Sequence[str], k: int = TOP_K
) -> Column:
    """Return the ``k`` most probable classes as an array of ``(country, prob)``. Ties go to the earlier class."""
    entries = arrays_zip(
        probabilities.alias("prob"),
        array_literal(range(len(classes), 0, -1), "int").alias("precedence"),
        array_literal(classes, "string").alias("country"),
    )
    top_k = F.slice(sort_array(entries, asc=False), 1, k)
    return transform(
        top_k,
        lambda entry: struct(
            entry["country"].alias("country"), entry["prob"].alias("prob")
        ),
    )

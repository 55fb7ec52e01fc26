"""Validation splits for labelled users. Splits depend only on the data, never on its physical layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from clickrank.functions.values import unit_hash
from clickrank.operators.bounded import collect_at_most, lookup_join
from clickrank.operators.slicing import with_row_index, with_exclusive_prefix_sum
from clickrank.settings import TRAINING_ROW_LIMIT, NUM_FOLDS, HOLDOUT_FRACTION, SEED

# A model holds one probability per class for every user.
MAX_CLASSES = 10_000

_FILE_ORDER = ("seq", "id")
# In a sort, a user row with features takes about as much space as this many event rows.
_USER_WEIGHT = 10


def class_sizes(df: DataFrame) -> DataFrame:
    """Count the users in each class, returning ``(label, users)``."""
    return df.groupBy("label").agg(count("*").alias("users"))


def fit_classes(df: DataFrame) -> dict[str, int]:
    """Return class sizes keyed by label in code-point order, the order used by every probability array."""
    return dict(sorted(collect_at_most(class_sizes(df), MAX_CLASSES, "classes")))


def is_holdout(fraction: float = HOLDOUT_FRACTION, seed: int = SEED) -> Column:
    """Flag holdout users by a hash of ``id``, so assignments stay stable as users are added."""
    return unit_hash(col("id"), seed=seed) < fraction


def with_folds(df: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Add a stratified ``fold``: split each class into contiguous blocks in file order, larger blocks first.

    Equivalent to ``ntile`` per class, but avoids sending the majority class to a single task.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")
    indexed = with_exclusive_prefix_sum(
        df, "label", _FILE_ORDER, lit(1), "place", _USER_WEIGHT
    )
    with_sizes = lookup_join(indexed, class_sizes(df), "label")
    size = f"(users div {num_folds})"
    remainder = f"(users % {num_folds})"
    fold = expr(
        f"if(place < {remainder} * ({size} + 1), place div ({size} + 1), (place - {remainder}) div {size})"
    )
    return with_sizes.select(*df.columns, fold.cast("int").alias("fold"))


def take_first_rows(df: DataFrame, n: int = TRAINING_ROW_LIMIT) -> DataFrame:
    """Return the first ``n`` rows in file order, with a zero-based ``position``.

    ``orderBy`` with ``limit`` would send ``n`` rows from every partition to a single task.
    """
    first_rows = with_row_index(df, _FILE_ORDER, "position").filter(col("position") < n)
    return first_rows.withColumn("position", col("position").cast("int"))

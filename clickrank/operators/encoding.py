"""One-hot encoding of the categorical user columns, with each column's first level dropped."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, when

from clickrank.operators.bounded import collect_at_most, create_local_df, lookup_join
from clickrank.settings import CATEGORICAL_COLUMNS

# Every level becomes a feature; columns whose combined cardinality exceeds this cannot be treated as categorical.
MAX_LEVELS = 100_000


def unpivot_attributes(
    users: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Unpivot to ``(id, attribute, level)``, with one row per input row and categorical column, including nulls."""
    return users.unpivot("id", list(columns), "attribute", "level")


def indicator_name(attribute: Column, level: Column) -> Column:
    """Return the indicator name ``<attribute>_<level>``, or null if the level is null."""
    return concat(attribute, lit("_"), level)


@dataclass(frozen=True)
class Levels:
    """The known values of each categorical column, in code-point order."""

    by_attribute: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, users: DataFrame, columns: Sequence[str] = CATEGORICAL_COLUMNS
    ) -> "Levels":
        """Learn the levels of all columns in one pass."""
        pairs = unpivot_attributes(users, columns).drop("id").dropna().distinct()
        by_attribute = {column: [] for column in columns}
        for attribute, level in sorted(
            collect_at_most(pairs, MAX_LEVELS, "categorical levels")
        ):
            by_attribute[attribute].append(level)
        return cls(by_attribute)

    def indicators(self) -> list[str]:
        """Return the indicator feature names, grouped by source column."""
        return [
            f"{attribute}_{level}"
            for attribute, levels in self.by_attribute.items()
            for level in levels[1:]
        ]

    def encode(self, users: DataFrame) -> DataFrame:
        """Encode each categorical value as ``(id, attribute, level, status, slot)``.

        ``slot`` is the indicator's index within its column. When it is null, ``status`` gives the reason.
        """
        indexed_levels = [
            (attribute, level, level_index)
            for attribute, levels in self.by_attribute.items()
            for level_index, level in enumerate(levels)
        ]
        level_lookup = create_local_df(
            users.sparkSession,
            indexed_levels,
            "attribute string, level string, level_no int",
        )
        status = (
            when(col("level").isNull(), "missing")
            .when(col("level_no").isNull(), "unseen")
            .when(col("level_no") == 0, "dropped")
            .otherwise("encoded")
        )
        slot = when(col("level_no") > 0, col("level_no") - 1)
        join_key = struct("attribute", "level").alias("pair")
        unpivoted = unpivot_attributes(users, list(self.by_attribute)).select(
            "*", join_key
        )
        joined = lookup_join(
            unpivoted, level_lookup.select(join_key, "level_no"), "pair", "left"
        )
        return joined.select(
            "id", "attribute", "level", status.alias("status"), slot.alias("slot")
        )

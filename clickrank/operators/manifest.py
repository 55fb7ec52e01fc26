"""The ordered list of a table's features. It depends on the data, so it is fitted once and persisted."""

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickrank.operators.activity import MAX_ACTIONS
from clickrank.operators.bounded import collect_at_most, create_local_df
from clickrank.operators.encoding import MAX_LEVELS, Levels
from clickrank.operators.users import DATE_FEATURES
from clickrank.settings import NUMERIC_COLUMNS
from clickrank.sources.stored import StoredTable

ACTION_PREFIX = "action_"
VISIT_FEATURES = ("sessions", "median_pages_per_visit")
MAX_FEATURES = (
    len(NUMERIC_COLUMNS)
    + len(DATE_FEATURES)
    + MAX_LEVELS
    + MAX_ACTIONS
    + len(VISIT_FEATURES)
)

_COLUMN_HINT_LENGTH = 40


class Feature(NamedTuple):
    name: str
    kind: str


@dataclass(frozen=True)
class Manifest:
    """An ordered feature list. Feature names are arbitrary strings, so each maps to a sanitised, unique column name."""

    features: tuple[Feature, ...]

    @classmethod
    def of(cls, kind: str, names: Iterable[str]) -> "Manifest":
        return cls(tuple(Feature(name, kind) for name in names))

    @classmethod
    def load(cls, table: StoredTable) -> "Manifest":
        rows = collect_at_most(
            table.read().select("position", "feature", "kind"), MAX_FEATURES, "features"
        )
        return cls(tuple(Feature(row.feature, row.kind) for row in sorted(rows)))

    def save(self, table: StoredTable) -> DataFrame:
        """Write the manifest to ``table`` and return the DataFrame read back from storage."""
        return table.replace(self.to_frame(table.spark).coalesce(1))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the manifest as ``(position, feature, kind, column)``, with at most ``MAX_FEATURES`` rows."""
        columns = self.columns
        rows = [
            (position, name, kind, columns[name])
            for position, (name, kind) in enumerate(self.features)
        ]
        return create_local_df(
            spark, rows, "position int, feature string, kind string, column string"
        )

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def columns(self) -> dict[str, str]:
        """The column name for each feature.

        The position prefix prevents collisions between names that differ only in case or punctuation.
        """
        return {
            name: f"f{position}_{re.sub('[^a-z0-9]+', '_', name.lower())[:_COLUMN_HINT_LENGTH]}"
            for position, name in enumerate(self.names)
        }

    def shared_with(self, other: "Manifest") -> "Manifest":
        """Return the intersection with ``other``, preserving this manifest's order."""
        return self.only(other.names)

    def only(self, names: Collection[str]) -> "Manifest":
        return self.without(set(self.names) - set(names))

    def without(self, names: Collection[str]) -> "Manifest":
        return Manifest(
            tuple(feature for feature in self.features if feature.name not in names)
        )

    def __add__(self, other: "Manifest") -> "Manifest":
        return Manifest(self.features + other.features)

    def __len__(self) -> int:
        return len(self.features)


def profile_manifest(users: DataFrame) -> Manifest:
    """Build the manifest of profile features: numeric columns, date parts and indicators fitted on ``users``."""
    indicators = Manifest.of("indicator", Levels.fit(users).indicators())
    return (
        Manifest.of("numeric", NUMERIC_COLUMNS)
        + Manifest.of("date", DATE_FEATURES)
        + indicators
    )


def event_manifest(actions: Iterable[str]) -> Manifest:
    """Build the manifest of clickstream features: one count per action, then the visit statistics."""
    return Manifest.of(
        "action", (ACTION_PREFIX + action for action in actions)
    ) + Manifest.of("visit", VISIT_FEATURES)

"""The user-feature matrix in two formats: sparse for computation and wide for storage.

Both expose their non-zero ``cells`` and a dense ``vector``, which is all that feature selection and the models need.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, posexplode_outer

from clickrank.functions.values import array_literal, dense_values
from clickrank.operators.manifest import Manifest
from clickrank.operators.vectors import map_to_dense_features, map_to_sparse_features
from clickrank.sources.workspace import Workspace


@dataclass(frozen=True)
class WideMatrix:
    """A feature matrix whose ``rows`` have key columns and one non-null column per manifest feature."""

    rows: DataFrame
    manifest: Manifest

    @classmethod
    def load(cls, workspace: Workspace, name: str) -> "WideMatrix":
        return cls(
            workspace.table(name).read(),
            Manifest.load(workspace.table(f"{name}_manifest")),
        )

    def save(self, workspace: Workspace, name: str) -> "WideMatrix":
        """Save the matrix and return the stored copy. The manifest is written first so a complete table always has one."""
        self.manifest.save(workspace.table(f"{name}_manifest"))
        return WideMatrix(workspace.table(name).replace(self.rows), self.manifest)

    def vector(self, names: Sequence[str]) -> Column:
        """Return the named features as an array. Only their columns are read."""
        columns = self.manifest.columns
        return (
            expr(f"array({', '.join(columns[name] for name in names)})")
            if names
            else array_literal([], "bigint")
        )

    def cells(self, *keys: str, always: Sequence[str] = ()) -> DataFrame:
        """Unpivot to ``(*keys, feature, value)``, dropping zeros except for features in ``always``."""
        return self.numbered_cells(*keys, always=always).drop("position")

    def numbered_cells(self, *keys: str, always: Sequence[str] = ()) -> DataFrame:
        """Return the rows of :meth:`cells` with each feature's manifest ``position``."""
        names = self.manifest.names
        return explode_vector(self.rows, keys, self.vector(names), names, always)


@dataclass(frozen=True)
class SparseMatrix:
    """A feature matrix whose ``rows`` have key columns and a ``cells`` map of name to value. Absent features are 0."""

    rows: DataFrame
    manifest: Manifest

    def vector(self, names: Sequence[str]) -> Column:
        """Return the named features as an array of doubles."""
        return map_to_dense_features(col("cells"), names)

    def sparse_vectors(self, names: Sequence[str], *keys: str) -> DataFrame:
        """Return ``(*keys, features)``, with the named features as a sparse MLlib vector."""
        return self.rows.select(
            *keys, map_to_sparse_features(col("cells"), names).alias("features")
        )

    def cells(self, *keys: str) -> DataFrame:
        """Explode the feature maps to ``(*keys, feature, value)``, including features not in the manifest."""
        return self.rows.select(*keys, explode("cells").alias("feature", "value"))

    def widen(self) -> WideMatrix:
        """Convert to wide format in manifest order, dropping unlisted features and filling absent ones with 0."""
        keys = [name for name in self.rows.columns if name != "cells"]
        dense = self.rows.select(
            *keys, dense_values(col("cells"), self.manifest.names).alias("dense")
        )
        columns = (
            f"dense[{position}] AS {column}"
            for position, column in enumerate(self.manifest.columns.values())
        )
        return WideMatrix(dense.selectExpr(*keys, *columns), self.manifest)


Matrix = WideMatrix | SparseMatrix


def explode_vector(
    df: DataFrame,
    keys: Sequence[str],
    vector: Column,
    names: Sequence[str],
    always: Sequence[str] = (),
) -> DataFrame:
    """Explode a vector to ``(*keys, position, feature, value)``, dropping zeros except for features in ``always``."""
    keep_condition = (col("value") != 0) | col("position").isin(
        [names.index(name) for name in always]
    )
    feature = array_literal(names, "string")[col("position")]
    # This query structure builds the vector once per row and explodes it in generated code, regardless of table width.
    return (
        df.select(*keys, vector.alias("vector"))
        .select(*keys, posexplode_outer("vector").alias("position", "value"))
        .filter(keep_condition)
        .select(*keys, "position", feature.alias("feature"), "value")
    )

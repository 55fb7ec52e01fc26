"""Conversions for the two supported ``features`` column types: arrays of doubles and MLlib vectors."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, unwrap_udt
from pyspark.sql.types import ArrayType

from clickrank.models.arrays import maps_to_coo


def feature_vector(df: DataFrame) -> Column:
    """Return ``features`` as an MLlib vector."""
    return (
        array_to_vector(col("features")) if _has_array_features(df) else col("features")
    )


def feature_array(df: DataFrame) -> Column:
    """Return ``features`` as an array."""
    return (
        col("features") if _has_array_features(df) else vector_to_array(col("features"))
    )


def features_for_matrix(df: DataFrame) -> Column:
    """Return ``features`` in the cheapest form to pass to ``to_matrix``; sparse vectors stay sparse."""
    return col("features") if _has_array_features(df) else unwrap_udt(col("features"))


def map_to_dense_features(feature_map: Column, feature_names: Sequence[str]) -> Column:
    """Convert a map to an array of doubles ordered by the distinct ``feature_names``, with 0 for missing keys.

    The lookup is vectorised over a batch of maps, which is several times faster than Spark's per-row map functions.
    """
    keys = list(feature_names)
    num_features = len(feature_names)

    @arrow_udf("array<double>")
    def to_dense(maps: pa.Array) -> pa.Array:
        row_indices, col_indices, values = maps_to_coo(maps, keys)
        dense = np.zeros((len(maps), num_features))
        dense[row_indices, col_indices] = values
        return pa.ListArray.from_arrays(
            np.arange(len(maps) + 1, dtype=np.int32) * num_features, dense.ravel()
        )

    return to_dense(feature_map)


def map_to_sparse_features(feature_map: Column, feature_names: Sequence[str]) -> Column:
    """Like :func:`map_to_dense_features`, but build a sparse MLlib vector without materialising the zeros."""
    keys = list(feature_names)
    num_features = len(feature_names)

    @arrow_udf(VectorUDT())
    def to_sparse(maps: pa.Array) -> pa.Array:
        row_indices, col_indices, values = maps_to_coo(maps, keys)
        order = (row_indices * num_features + col_indices).argsort(kind="stable")
        offsets = row_indices.searchsorted(np.arange(len(maps) + 1)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array[order])
            for array in (col_indices, values.astype(float))
        ]
        vector_type = np.zeros(len(maps), np.int8)
        size = np.full(len(maps), num_features, np.int32)
        return pa.StructArray.from_arrays(
            [vector_type, size, *list_arrays], ["type", "size", "indices", "values"]
        )

    return to_sparse(feature_map)


def compress_features(df: DataFrame, num_features: int) -> DataFrame:
    """Convert ``features`` arrays to vectors, sparse where smaller. Most counts are 0, and training rereads them."""
    if not _has_array_features(df):
        return df
    dense_vector = feature_vector(df).alias(
        "_dense", metadata={"ml_attr": {"num_attrs": num_features}}
    )
    assembler = VectorAssembler(inputCols=["_dense"], outputCol="features")
    return assembler.transform(df.select("*", dense_vector).drop("features")).select(
        *df.columns
    )


def _has_array_features(df: DataFrame) -> bool:
    return isinstance(df.schema["features"].dataType, ArrayType)

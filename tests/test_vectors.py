"""Tests for converting feature maps to sparse vectors, and vectors to the matrices used in Spark tasks."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector, Vectors
from pyspark.sql.functions import col

from clickrank.functions.values import dense_values
from clickrank.models.arrays import to_matrix
from clickrank.operators.vectors import features_for_matrix, map_to_sparse_features


@pytest.mark.parametrize("names", [["b", "absent", "a"], []])
def test_sparse_vectors_contain_only_selected_nonzero_features(spark, names):
    feature_maps = [
        {"a": 1.5, "other": 7.0, "b": -2.0},
        {},
        {"a": None},
        {"a": 0.0, "b": 3.0},
    ]
    df = spark.createDataFrame(
        [(features,) for features in feature_maps], "cells map<string,double>"
    ).coalesce(1)
    rows = df.select(
        map_to_sparse_features(col("cells"), names), dense_values(col("cells"), names)
    ).collect()
    assert len(rows) == 4
    for vector, dense in rows:
        assert (
            isinstance(vector, SparseVector)
            and vector.values.all()
            and vector.toArray().tolist() == dense
        )


def test_to_matrix_handles_mixed_sparse_and_dense_vectors(spark):
    vectors = [
        Vectors.sparse(3, {2: 5.0}),
        Vectors.dense(1, 0, 2),
        Vectors.sparse(3, {}),
        Vectors.sparse(3, {1: -1.0}),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], ["features"]
    ).coalesce(1)
    (column,) = df.select(features_for_matrix(df)).toArrow().columns
    for offset in range(4):
        assert np.array_equal(
            to_matrix(column[offset:]),
            [vector.toArray() for vector in vectors[offset:]],
        )

"""Tests for persisted row blocks and the model fitting that uses them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf, col

from clickrank.functions.values import dense_values
from clickrank.operators.vectors import map_to_dense_features


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator that counts each evaluation of a row's features."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    @arrow_udf("array<double>")
    def count_reads(features: pa.Array) -> pa.Array:
        read_counter.add(len(features))
        return features

    return df.withColumn("features", count_reads("features")), read_counter


@pytest.mark.parametrize("names", [["b", "absent", "a"], []])
def test_batched_dense_features_match_per_row_conversion(spark, names):
    feature_maps = [{"a": 1.5, "other": 7.0, "b": -2.0}, {}, {"a": None}, {"b": 3.0}]
    df = spark.createDataFrame(
        [(cells,) for cells in feature_maps], "cells map<string,double>"
    ).coalesce(1)
    pairs = df.select(
        map_to_dense_features(col("cells"), names), dense_values(col("cells"), names)
    ).collect()
    assert len(pairs) == 4 and all(batched == per_row for batched, per_row in pairs)

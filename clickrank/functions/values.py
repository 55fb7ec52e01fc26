"""Small helpers for missing values, constant arrays and sparse rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    isnan,
    lit,
    map_values,
    map_zip_with,
    shiftrightunsigned,
    when,
    xxhash64,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so apply this before any comparison."""
    return when(~isnan(value), value)


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array as a single expression, regardless of its length or any special characters."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def dense_values(sparse_map: Column, keys: Sequence[str]) -> Column:
    """Convert a sparse map to a dense array in ``keys`` order, filling missing keys with 0.

    Zipping with a map of zeros hashes each key once, whereas ``sparse_map[key]`` would scan the map for every key.
    """
    zeros = from_json(lit(json.dumps(dict.fromkeys(keys, 0))), "map<string,int>")
    filled = map_zip_with(
        zeros, sparse_map, lambda _, zero, value: coalesce(value, zero)
    )
    return F.slice(map_values(filled), 1, len(keys))


def unit_hash(*columns: Column, seed: int) -> Column:
    """Hash the column values and seed to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)

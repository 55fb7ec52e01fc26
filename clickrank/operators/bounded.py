"""Size checks for data that is collected, broadcast or sorted in a single task."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickrank.sources.workspace import materialise

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_TASK = 500_000
_ROW_OVERHEAD_BYTES = 32

# Number of salt buckets for joining a lookup table that is too large to broadcast.
_SALTS = 32


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver. Raise ``ValueError`` rather than truncate if there are more than ``limit``."""
    collected = rows.take(limit + 1)
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory values, such as fitted parameters, without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def required_task_count(size: int) -> int:
    """Return the number of tasks needed to process ``size`` rows with at most ``ROWS_PER_TASK`` each."""
    return math.ceil(size / ROWS_PER_TASK)


def exceeds_parallelism(spark: SparkSession, size: int) -> bool:
    """Return whether ``size`` rows need more tasks than the session runs concurrently after a shuffle."""
    parallelism = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_task_count(size) > parallelism


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], size: int = 0
) -> DataFrame:
    """Repartition by ``keys``, targeting ``ROWS_PER_TASK`` rows per partition given a total row count of ``size``.

    Spark sizes tasks by compressed bytes, but narrow rows need far more memory than that to sort and group. Spark
    chooses the partition count only if there are too few rows to use all cores, or if ``size`` is omitted.
    """
    if exceeds_parallelism(rows.sparkSession, size):
        return rows.repartition(required_task_count(size), *keys)
    return rows.repartition(*keys)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a potentially skewed fact table to a lookup table with one row per ``key``.

    The lookup is materialised once and broadcast if it fits in ``max_bytes``. Otherwise it is replicated per salt and
    each fact row is salted by its hash, which spreads a hot key over many tasks. ``how`` is ``inner`` or ``left``.
    """
    lookup = materialise(lookup)
    if fits_broadcast(lookup, max_bytes):
        return facts.join(broadcast(lookup), key, how)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*facts.columns), lit(_SALTS)))
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_SALTS - 1)))
    )
    return salted_facts.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def fits_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast limit.

    This scans the input, so it should be materialised or cheap to compute.
    """
    row_text = concat_ws("", *(col(name).cast("string") for name in rows.columns))
    return (
        rows.agg(F.sum(octet_length(row_text) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits within the broadcast limit; otherwise joins shuffle as usual."""
    return broadcast(rows) if fits_broadcast(rows) else rows

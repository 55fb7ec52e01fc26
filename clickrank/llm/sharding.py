"""Split a corpus into size-bounded shards using extendible hashing. Uses only DataFrame functions.

A bucket holds the documents whose hash starts with its prefix, and only oversized buckets are split on the next bit.
As the corpus grows, shards that stay within the size limit therefore keep their documents. A bucket ID is its prefix
with a leading 1 bit: the root is 1, and the children of bucket n are 2n and 2n + 1.

The directory maps hash prefixes to buckets. Each directory level is indexed by a longer prefix and covers only the
slots left unresolved by the previous level, so a single deep bucket does not double the whole directory.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickrank.operators.bounded import broadcast_if_small
from clickrank.sources.workspace import materialise

MAX_SHARD_BYTES = 16 << 20

_HASH_BITS = 62
_SPARE_BITS = 2
_BITS_PER_LEVEL = 8


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length), ``shard_id``, ``shard_depth``, ``shard_bytes`` and ``oversized`` to ``docs``.

    A shard is the bucket with the shortest prefix that holds at most ``max_bytes``. The hash covers both ID and text,
    so duplicate texts are spread across shards. A single document, or a group of rows with the same ID and text, cannot
    be split; if it exceeds the limit, it gets its own shard, flagged as ``oversized``.

    Null text counts as zero bytes, null IDs are hashed like any other value, and empty input produces empty output.
    Input columns are preserved unless they share a name with one of the five added columns, which replace them.
    """
    hashed_df = docs.select(
        struct("*").alias("row"),
        _shard_hash().alias("hash"),
        _text_byte_length().alias("bytes"),
    )
    levels = _build_directory(materialise(hashed_df.drop("row")), max_bytes)
    for level in levels:
        entries = level.entries.filter(col("shard").isNotNull()).toDF(
            f"slot_{level.depth}", f"shard_{level.depth}"
        )
        hashed_df = hashed_df.join(
            broadcast_if_small(entries),
            _hash_prefix(level.depth) == col(f"slot_{level.depth}"),
            "left",
        )

    shard = coalesce(*(f"shard_{level.depth}" for level in levels))
    shard_columns = {
        "n_bytes": col("bytes"),
        "shard_id": shard["bucket"],
        "shard_depth": length(F.bin(shard["bucket"])) - 1,
        "shard_bytes": shard["bytes"],
        "oversized": shard["bytes"] > max_bytes,
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in shard_columns
    ]
    return hashed_df.select(
        *passthrough_columns,
        *(value.alias(name) for name, value in shard_columns.items()),
    )


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write one Parquet file per shard, sorted by ID, to ``<path>/shard_id=<number>``. ``path`` must not exist."""
    sharded_df = assign_shards(docs, max_bytes).drop(
        "n_bytes", "shard_depth", "shard_bytes", "oversized"
    )
    sorted_df = sharded_df.repartition("shard_id").sortWithinPartitions(
        "shard_id", "doc_id"
    )
    sorted_df.write.partitionBy("shard_id").parquet(path)


@dataclass(frozen=True)
class _DirectoryLevel:
    """``entries`` maps each non-empty ``slot`` of ``depth`` bits to its ``shard``, or null if it needs splitting."""

    depth: int
    entries: DataFrame


def _shard_hash() -> Column:
    bits = shiftrightunsigned(
        xxhash64(col("doc_id").cast("long"), "text"), 64 - _HASH_BITS
    )
    return bits.bitwiseOR(1 << _HASH_BITS)


def _text_byte_length() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long")


def _hash_prefix(depth: int) -> Column:
    return shiftright("hash", _HASH_BITS - depth)


def _build_directory(sizes: DataFrame, max_bytes: int) -> list[_DirectoryLevel]:
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    levels = []
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + _SPARE_BITS
    while True:
        depth = min(depth, _HASH_BITS)
        levels.append(
            _DirectoryLevel(
                depth,
                materialise(_resolve_slot_shards(sizes, min_depth, depth, max_bytes)),
            )
        )
        unresolved_slots = (
            levels[-1].entries.filter(col("shard").isNull()).select("slot")
        )
        if unresolved_slots.isEmpty():
            return levels
        sizes = materialise(
            sizes.join(
                broadcast_if_small(unresolved_slots),
                _hash_prefix(depth) == col("slot"),
                "left_semi",
            )
        )
        min_depth = depth + 1
        depth = depth + _BITS_PER_LEVEL


def _resolve_slot_shards(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each slot to the shallowest enclosing bucket that fits within ``max_bytes`` or cannot be split.

    Rows are aggregated per slot once, and all splits from ``min_depth`` to ``depth`` are derived from those totals.
    """
    slot_stats = sizes.groupBy(_hash_prefix(depth).alias("slot")).agg(
        F.sum("bytes").alias("bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    ancestors = array(
        *(shiftright("slot", shift) for shift in range(depth - min_depth + 1))
    )
    slot_buckets = slot_stats.withColumn("bucket", explode(ancestors))
    eligible_buckets = (
        slot_buckets.groupBy("bucket")
        .agg(
            F.sum("bytes").alias("bytes"),
            (F.min("low") == F.max("high")).alias("indivisible"),
        )
        .filter((col("bytes") <= max_bytes) | col("indivisible"))
        .select("bucket", struct("bucket", "bytes").alias("shard"))
    )
    candidate_shards = slot_buckets.select("slot", "bucket").join(
        eligible_buckets, "bucket", "left"
    )
    return candidate_shards.groupBy("slot").agg(F.min("shard").alias("shard"))

"""Versioned Parquet tables that jobs share and update.

Every write goes to a new subfolder and is committed only once Spark adds its ``_SUCCESS`` marker, so an interrupted
write leaves the table unchanged. Files are deleted only by an explicit ``vacuum``.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from clickrank.sources.filesystem import (
    delete_folder,
    list_folders_containing,
    list_subfolders,
)

_FULL = "full"
_ADDED = "added"
_CHANGED = "changed"
_WRITE_NO = "_write_no"
_PART = "part"

# Beyond this many writes, an upsert compacts them into one full snapshot to keep reads cheap.
_MAX_PENDING_WRITES = 16


class _Write(NamedTuple):
    number: int
    kind: str
    path: str


class StoredTable:
    """A single-writer table at ``path``. Supports upserts with a non-nullable ``key``, or appends without one."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._schema: StructType | None = None
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._current_writes())

    def latest_folder(self) -> str:
        """Return the folder of the latest committed write, for readers that need plain Parquet files."""
        return self._current_writes()[-1].path

    def replace(self, df: DataFrame, **options) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``options`` are passed to Spark's writer."""
        self._write(df, _FULL, self._next_number(), **options)
        return self.read()

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df``. Idempotent per batch, provided that every append passes a ``batch_id``."""
        if self.key:
            raise ValueError(f"{self.path} has a key; use upsert")
        self._write(df, _ADDED, self._next_number() if batch_id is None else batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether an append with this ``batch_id`` has been committed."""
        return any(write.number == batch_id for write in self._current_writes())

    def append_in_parts(
        self, df: DataFrame, partition_col: Column, batch_id: int
    ) -> None:
        """Like ``append``, but partitioned by the integer ``partition_col``. Read the data with ``read_parts``."""
        self._write(
            df.withColumn(_PART, partition_col), _ADDED, batch_id, partitionBy=_PART
        )

    def read_parts(self, partitions: Collection[int], schema: StructType) -> DataFrame:
        """Read the given partitions without opening files in any other partition."""
        names = {f"{_PART}={partition}" for partition in partitions}
        folders = [
            f"{write.path}/{name}"
            for write in self._current_writes()
            for name in names & list_subfolders(self.spark, write.path)
        ]
        return self.spark.read.schema(schema).parquet(*folders)

    def upsert(self, df: DataFrame) -> None:
        """Replace all rows for each key in ``df``, writing only the new rows. This operation is idempotent."""
        if not self.key:
            raise ValueError(f"{self.path} has no key; use append")
        self._write(df, _CHANGED, self._next_number())
        if len(self._current_writes()) > _MAX_PENDING_WRITES:
            self.replace(self.read())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` selects rows by key. It is applied first, so versions are resolved only for matching rows.
        """
        writes = self._current_writes()
        if not writes:
            raise FileNotFoundError(f"no finished table at {self.path}")
        if self._schema is None:
            self._schema = (
                self.spark.read.parquet(writes[-1].path).drop(_WRITE_NO).schema
            )
        base = key_filter(
            self.spark.read.schema(self._schema).parquet(
                *(w.path for w in writes if w.kind != _CHANGED)
            )
        )
        change_paths = [w.path for w in writes if w.kind == _CHANGED]
        if not change_paths:
            return base
        versioned_schema = StructType(list(self._schema)).add(_WRITE_NO, "long")
        changes = key_filter(
            self.spark.read.schema(versioned_schema).parquet(*change_paths)
        )
        is_latest = col(_WRITE_NO) == F.max(_WRITE_NO).over(
            Window.partitionBy(*self.key)
        )
        latest_changes = (
            changes.withColumn(_WRITE_NO, is_latest).filter(_WRITE_NO).drop(_WRITE_NO)
        )
        if len(change_paths) == len(writes):
            return latest_changes
        return latest_changes.unionByName(base.join(changes, self.key, "left_anti"))

    def vacuum(self) -> None:
        """Delete superseded folders written by this instance. This may invalidate previously read DataFrames."""
        for folder in self._own_folders - {
            write.path for write in self._current_writes()
        }:
            delete_folder(self.spark, folder)
            self._own_folders.remove(folder)

    def _write(self, df: DataFrame, kind: str, version: int, **options) -> None:
        output_df = (
            df.withColumn(_WRITE_NO, lit(version).cast("long"))
            if kind == _CHANGED
            else df
        )
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        folder = f"{self.path}/{version:08d}_{kind}_{uuid.uuid4().hex[:8]}"
        writer.save(folder, "parquet", **options)
        self._own_folders.add(folder)
        self._schema = df.schema

    def _next_number(self) -> int:
        writes = self._current_writes()
        return writes[-1].number + 1 if writes else 0

    def _current_writes(self) -> list[_Write]:
        """List committed writes from the latest full snapshot onwards, oldest first, deduplicated by version."""
        writes_by_version = {}
        for folder in list_folders_containing(
            self.spark, f"{self.path}/*_*_*/_SUCCESS"
        ):
            version, kind, _ = folder.split("_")
            writes_by_version[version] = _Write(
                int(version), kind, f"{self.path}/{folder}"
            )
        writes = sorted(writes_by_version.values())
        snapshot_index = max(
            (index for index, write in enumerate(writes) if write.kind == _FULL),
            default=0,
        )
        return writes[snapshot_index:]

"""Storage shared by all executors: per-run output folders and the session's checkpoint directory."""

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickrank.sources.stored import StoredTable


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="clickrank-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_and_release(df: DataFrame) -> DataFrame:
    """Call :func:`materialise`, then remove the shuffle files that would otherwise remain until garbage collection."""
    checkpointed_df = materialise(df)
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


class Workspace:
    """The output folder for one run. ``root`` defaults to a new folder under the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root)
            if root
            else f"{get_checkpoint_dir(spark)}/clickrank-{uuid.uuid4().hex}"
        )
        self._tables: dict[tuple[str, ...], StoredTable] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        """Return the named table. The instance is cached to avoid re-reading its schema from the files."""
        return self._tables.setdefault(
            (name, *key), StoredTable(self.spark, self.path(name), key)
        )

    def vacuum(self) -> None:
        """Delete superseded table versions that were written through this instance."""
        for table in self._tables.values():
            table.vacuum()

"""Helpers for reading tables as streams and running queries until all available data is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickrank.sources.filesystem import (
    path_fingerprint,
    list_folders_containing,
    total_bytes,
)
from clickrank.sources.stored import StoredTable
from clickrank.sources.tables import Tables, get_table_schema
from clickrank.sources.workspace import Workspace

DEFAULT_NUM_BATCHES = 3
MAX_DELIVERY_BYTES = 16 << 30

_STAGED_FILES_PER_BATCH = 2


class SourceChangedError(RuntimeError):
    """Raised when a single-file source was rewritten after a stream read it."""


def read_parquet_stream(
    spark: SparkSession, name: str, folder: str, max_bytes: int = MAX_DELIVERY_BYTES
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the declared schema of the table ``name``.

    Each micro-batch reads files totalling at most ``max_bytes``, or a single file that exceeds the limit.
    """
    return (
        spark.readStream.schema(get_table_schema(name))
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(folder)
    )


def stream_table(
    tables: Tables,
    name: str,
    workspace: Workspace,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream an input table in about ``deliveries`` micro-batches, or more if they would exceed ``MAX_DELIVERY_BYTES``.

    A directory is read in place, and the next run picks up any new files. A single-file table is first staged as
    several files with the same rows, once per workspace. Changing the source after that raises ``SourceChangedError``,
    because new rows cannot be distinguished from those already processed.
    """
    df, folder = tables[name], tables.path(name)
    if [file.rsplit("/", 1)[-1] for file in df.inputFiles()] == [f"{name}.parquet"]:
        staged = _stage_source_files(
            tables, name, workspace, deliveries * _STAGED_FILES_PER_BATCH
        )
        df, folder = staged.read(), staged.latest_folder()
    # Allow half a file of headroom so that small differences in file size do not trigger an extra micro-batch.
    batch_fraction = 1 / deliveries + 0.5 / max(1, len(df.inputFiles()))
    max_bytes = min(
        MAX_DELIVERY_BYTES, int(batch_fraction * total_bytes(tables.spark, folder)) + 1
    )
    return read_parquet_stream(tables.spark, name, folder, max_bytes)


def run_available_now(
    writer: DataStreamWriter, workspace: Workspace, name: str
) -> None:
    """Resume from the checkpoint for ``name``, process all available data, then stop."""
    query = (
        writer.option("checkpointLocation", workspace.path(f"{name}_progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
    mode: str = "append",
) -> None:
    """Call ``handler`` for each available micro-batch. An interrupted batch is replayed on restart.

    Table versions written and then superseded by this run are vacuumed after each batch.
    """

    def process_and_vacuum(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, batch_id)
        workspace.vacuum()

    run_available_now(
        stream.writeStream.outputMode(mode).foreachBatch(process_and_vacuum),
        workspace,
        name,
    )


def _stage_source_files(
    tables: Tables, name: str, workspace: Workspace, num_files: int
) -> StoredTable:
    """Stage the source in a directory named after its fingerprint, so that later runs can detect changes."""
    staging_dir = f"{name}_deliveries"
    fingerprint = path_fingerprint(tables.spark, tables.path(name)).replace(":", "-")
    staged = workspace.table(f"{staging_dir}/{fingerprint}")
    if not staged.exists():
        if list_folders_containing(
            tables.spark, workspace.path(f"{staging_dir}/*/*/_SUCCESS")
        ):
            raise SourceChangedError(
                f"{tables.path(name)} has changed since it was streamed into {workspace.root}; "
                "use a new work folder, or make the table a folder and add new rows as new files"
            )
        staged.replace(
            tables[name], maxRecordsPerFile=tables[name].count() // num_files + 1
        )
    return staged

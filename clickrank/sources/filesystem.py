"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


def list_folders_containing(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted parent folder names of the files matching the glob ``pattern``."""
    path, file_system = _resolve_path(spark, pattern)
    return sorted(
        status.getPath().getParent().getName()
        for status in file_system.globStatus(path) or ()
    )


def list_subfolders(spark: SparkSession, folder: str) -> set[str]:
    """Return the names of the immediate subfolders of ``folder``."""
    path, file_system = _resolve_path(spark, folder)
    return {
        status.getPath().getName()
        for status in file_system.listStatus(path)
        if status.isDirectory()
    }


def total_bytes(spark: SparkSession, location: str) -> int:
    path, file_system = _resolve_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def path_fingerprint(spark: SparkSession, location: str) -> str:
    """Fingerprint a path by file count, size and modification time, to detect changes without reading content."""
    path, file_system = _resolve_path(spark, location)
    status = file_system.getFileStatus(path)
    summary = file_system.getContentSummary(path)
    return (
        f"{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"
    )


def rename_if_present(spark: SparkSession, src: str, dst: str) -> None:
    src_path, file_system = _resolve_path(spark, src)
    if file_system.exists(src_path) and not file_system.rename(
        src_path, _resolve_path(spark, dst)[0]
    ):
        raise OSError(f"could not rename {src} to {dst}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Use only on folders that the caller created."""
    path, file_system = _resolve_path(spark, folder)
    file_system.delete(path, True)


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())

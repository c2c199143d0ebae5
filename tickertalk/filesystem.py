"""File and directory operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier.

    Raises `FileExistsError` if the path already exists.
    """
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(path)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return lambda: filesystem.delete(
        hadoop_path, True
    ) and filesystem.cancelDeleteOnExit(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker file indicating that `folder` has been fully written."""
    filesystem, marker_path = _resolve_hadoop_path(spark, f"{folder}/{COMPLETE_MARKER}")
    filesystem.create(marker_path, False).close()


def iter_complete_folders(spark: SparkSession, parent: str) -> Iterator[str]:
    """Lazily yield the names of the immediate subdirectories of `parent` marked complete, in descending order."""
    filesystem, pattern = _resolve_hadoop_path(spark, f"{parent}/*")
    for status in reversed(filesystem.globStatus(pattern) or ()):
        if status.isDirectory() and filesystem.exists(
            status.getPath().suffix(f"/{COMPLETE_MARKER}")
        ):
            yield status.getPath().getName()


def list_subfolders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the immediate subdirectories of `parent`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, parent)
    return [
        status.getPath().getName()
        for status in filesystem.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def glob_paths(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the file and directory paths matching a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()

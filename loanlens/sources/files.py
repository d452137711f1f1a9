"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from collections.abc import Iterable
from itertools import batched
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

_LINES_PER_WRITE = 1000


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def contains_any_file(spark: SparkSession, folder: str, uris: Iterable[str]) -> bool:
    """Return whether any of the file URIs, as returned by ``DataFrame.inputFiles``, is under ``folder``."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    root = urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
    return any(
        file[:2] == root[:2] and file.path.startswith(f"{root.path}/")
        for file in map(urlsplit, uris)
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the entries in a folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising ``OSError`` if the target already exists or the rename fails."""
    file_system, source = _get_fs_and_path(spark, path)
    _, target = _get_fs_and_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines to a single UTF-8 text file, in batches to limit memory use."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        for chunk in batched(lines, _LINES_PER_WRITE):
            stream.write("".join(f"{line}\n" for line in chunk).encode())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 text file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(file_system.open(hadoop_path), "UTF-8")
    )
    try:
        return reader.readLine() or ""
    finally:
        reader.close()

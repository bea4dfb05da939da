"""Hadoop FileSystem helpers for marker files on HDFS, object stores or local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, independent of the working directory."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.exists(jvm_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, jvm_path = hadoop_path(spark, folder)
    if not fs.exists(jvm_path):
        return []
    entries = fs.listStatus(jvm_path)
    return [entries[index].getPath().getName() for index in range(len(entries))]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, jvm_path = hadoop_path(spark, path)
    if not fs.exists(jvm_path):
        return None
    stream = fs.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.tmp"
    fs, jvm_path = hadoop_path(spark, temp_path)
    stream = fs.create(jvm_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move_path(spark, temp_path, path)


def move_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, source_path = hadoop_path(spark, source)
    _, target_path = hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")

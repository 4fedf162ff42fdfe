"""Questions about stored files, answered by the file system that Spark reads them from."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def exists(spark: SparkSession, path: str) -> bool:
    """True if there is a file or folder at ``path``; any other trouble raises an error."""
    system, where = _located(spark, path)
    return system.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    system, where = _located(spark, path)
    return system.exists(where) and system.getFileStatus(where).isDirectory()


def fingerprint(spark: SparkSession, path: str) -> tuple | None:
    """Changes whenever files at ``path`` are added, removed or replaced; None if nothing is there."""
    system, where = _located(spark, path)
    if not system.exists(where):
        return None
    content = system.getContentSummary(where)
    return system.getFileStatus(where).getModificationTime(), content.getLength(), content.getFileCount()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    system, where = _located(spark, path)
    return [found.getPath().getName() for found in system.listStatus(where)] if system.exists(where) else []


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step."""
    system, where = _located(spark, path)
    system.createNewFile(where)


def oldest_file(spark: SparkSession, path: str) -> tuple | None:
    """Time, name and size of the file that came first to ``path``: it stays the same while a feed only grows."""
    system, where = _located(spark, path)
    if not system.exists(where):
        return None
    files = [(f.getModificationTime(), f.getPath().getName(), f.getLen()) for f in system.listStatus(where) if f.isFile()
             and not f.getPath().getName().startswith(("_", "."))]
    return min(files, default=None)

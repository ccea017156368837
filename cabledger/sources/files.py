"""File listing utilities for any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def _list_entries(file_system: JavaObject, folder: JavaObject) -> dict[str, JavaObject]:
    """Return the paths of the direct children of ``folder`` by name; empty if it doesn't exist."""
    statuses = file_system.listStatus(folder) if file_system.exists(folder) else ()
    paths = (status.getPath() for status in statuses)
    return {path.getName(): path for path in paths}


def get_entry_sizes(
    spark: SparkSession, folder: str, pattern: re.Pattern
) -> dict[str, int]:
    """Return the size in bytes of each file or subfolder whose name fully matches ``pattern``."""
    file_system, path = resolve(spark, folder)
    return {
        name: file_system.getContentSummary(entry).getLength()
        for name, entry in _list_entries(file_system, path).items()
        if pattern.fullmatch(name)
    }


def read_leading_bytes(
    spark: SparkSession, paths: Sequence[str], length: int = 4096
) -> Iterator[tuple[str, bytes]]:
    """Yield the path and first ``length`` bytes of each non-hidden file in ``paths``.

    Paths may be files or folders, and must all be on the same file system.
    """
    if not paths:
        return
    file_system, _ = resolve(spark, paths[0])
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    for status in (
        entry for path in paths for entry in file_system.listStatus(to_path(path))
    ):
        file_path = status.getPath()
        if status.isFile() and not file_path.getName().startswith(("_", ".")):
            stream = file_system.open(file_path)
            try:
                yield file_path.toString(), bytes(stream.readNBytes(length))
            finally:
                stream.close()


def list_partition_values(
    spark: SparkSession, table_path: str, column: str
) -> list[int]:
    """Return the values of a table's ``<column>=N`` partitions in ascending order."""
    name_parts = (
        name.partition("=") for name in _list_entries(*resolve(spark, table_path))
    )
    return sorted(int(value) for name, _, value in name_parts if name == column)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the path, size and modification time of non-hidden, non-empty files under ``root``.

    Spark lists the tree recursively and in parallel, without opening any file.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    return files.select(
        col("path").alias("file_path"),
        col("length").alias("size_bytes"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )

"""Numbered table versions in a folder (``v=000000000001`` ...).

A version is complete when Spark's ``_SUCCESS`` marker is present; readers
take the newest complete one.  Listing goes through the Hadoop file system of
the path, so the same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v={version:012d}"


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def bucket_paths(spark: SparkSession, table_dir: str, below: int | None = None) -> dict[int, str]:
    """The folder of each bucket's newest complete version, of those before ``below`` if given."""
    versions = [v for v in committed_versions(spark, table_dir) if below is None or v < below]
    if not versions:
        raise FileNotFoundError(f"no complete version under {table_dir}")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for version in versions:
        root = jvm.org.apache.hadoop.fs.Path(version_path(table_dir, version))
        for status in root.getFileSystem(conf).listStatus(root):
            name = status.getPath().getName()
            if name.startswith("bucket="):
                found[int(name[7:])] = f"{version_path(table_dir, version)}/{name}"
    return found


def remove_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Delete folders that the calling run has written."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for path in map(jvm.org.apache.hadoop.fs.Path, paths):
        path.getFileSystem(conf).delete(path, True)

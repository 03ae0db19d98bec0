"""Folders of any file system that Spark can reach, through Hadoop's API.

A path without a scheme belongs to the session's default file system, which
on a cluster is not the driver's disk, so Python's ``os`` is never used here.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in ``folder``; empty when it does not exist."""
    fs, path = _locate(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def is_file(spark: SparkSession, name: str) -> bool:
    fs, path = _locate(spark, name)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def make_folder(spark: SparkSession, folder: str) -> str:
    fs, path = _locate(spark, folder)
    fs.mkdirs(path)
    return folder


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` has finished."""
    return "_SUCCESS" in list_names(spark, folder)


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Let ``folder`` count as a finished write."""
    fs, path = _locate(spark, f"{folder}/_SUCCESS")
    fs.create(path, True).close()

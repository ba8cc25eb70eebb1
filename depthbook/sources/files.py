"""Finished tables and moves of files, on whatever file system a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a job has finished writing a table to this folder."""
    fs, marker = _path(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the Parquet files of a folder, with the partition folders they lie in, to another."""
    fs, root = _path(spark, source)
    prefix = fs.makeQualified(root).toString()
    listing = fs.listFiles(root, True)
    found = []
    while listing.hasNext():
        file = listing.next().getPath()
        if file.getName().endswith(".parquet"):
            found.append(file)
    for file in found:
        _, moved = _path(spark, target + file.toString()[len(prefix):])
        fs.mkdirs(moved.getParent())
        if not fs.rename(file, moved):
            raise OSError(f"could not move {file.toString()} to {moved.toString()}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder; only for those that the running job has made itself."""
    fs, path = _path(spark, folder)
    fs.delete(path, True)

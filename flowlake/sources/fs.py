"""Small file-system queries through Hadoop's FileSystem API.

They work on any storage the cluster's Hadoop configuration can reach
(local disk, HDFS, object stores), which is what the table commit and the
cursor state need: listing committed version folders.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, which HDFS and local disks do in one step; the target must not exist."""
    fs, hpath = _fs_and_path(spark, target)
    fs.mkdirs(hpath.getParent())
    if not fs.rename(_fs_and_path(spark, source)[1], hpath):
        raise OSError(f"cannot move {source} to {target}")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-folders of ``path`` (empty when it is absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]

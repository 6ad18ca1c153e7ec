"""Small file-system helpers that work on any Hadoop file system.

They go through the JVM's Hadoop ``FileSystem`` so the same code serves local
disks, HDFS and object stores.  Only markers and listings pass through here;
data is always written by Spark tasks.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on its file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small marker file, or None when absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def create_small_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file; false, and nothing written, if it exists already."""
    fs, p = _fs_path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def claim_small_text(spark: SparkSession, path: str, text: str) -> bool:
    """Put a small file in place whole, or not at all if there is one already.

    It is written beside its place first and then renamed, so no reader ever sees
    a part of it.  Renaming never replaces a file on HDFS; file systems without
    that promise need one writer at a time."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    whole = f"{path}.{uuid.uuid4().hex}"
    write_small_text(spark, whole, text)
    fs, target = _fs_path(spark, path)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    try:
        context.rename(jvm.org.apache.hadoop.fs.Path(whole), target, gateway.new_array(rename, 0))
        return True
    except Py4JJavaError:
        if fs.exists(target):
            return False
        raise


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def move_file(spark: SparkSession, source: str, target: str, modified_ms: int) -> None:
    """Move a file within one file system and set its modification time, by which streams order files."""
    fs, p = _fs_path(spark, source)
    to = _fs_path(spark, target)[1]
    fs.setTimes(p, modified_ms, -1)
    if not fs.rename(p, to):
        raise OSError(f"{source} could not be moved to {target}")


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in a path, sorted (empty when the path is absent)."""
    fs, p = _fs_path(spark, path)
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of a path, sorted (empty when the path is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    """True when the path exists and is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def match_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Folders whose path matches a pattern with ``*``, sorted."""
    fs, p = _fs_path(spark, pattern)
    return sorted(str(s.getPath().toString()) for s in fs.globStatus(p) or [] if s.isDirectory())


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder and what it holds; only for folders that the caller made itself in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)

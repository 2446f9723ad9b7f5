"""Folder listings through Hadoop's file system API, so cluster paths work too."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, str, bool]]:
    """``(name, path, is_dir)`` of the visible entries directly in ``folder``, by name.

    Names starting with ``_`` or ``.`` (commit markers, temporary output) are
    skipped; a missing folder lists as empty.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    entries = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            entries.append((name, status.getPath().toString(), status.isDirectory()))
    return sorted(entries)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete ``folder`` with all it holds; only for folders that the caller has just made."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small UTF-8 file."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file that readers see either whole or not at all; fails if it exists."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    hidden = jvm.org.apache.hadoop.fs.Path(file.getParent(), f".{file.getName()}.{uuid.uuid4().hex}")
    fs = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(hidden, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(file) or not fs.rename(hidden, file):
        raise FileExistsError(f"{path} was published meanwhile")


def replace_folder(spark: SparkSession, new: str, path: str) -> None:
    """Move the folder ``new`` to ``path``; what was there moves to a hidden name beside it."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(new), jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    old = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}-replaced-{uuid.uuid4().hex}")
    if fs.exists(target) and not fs.rename(target, old):
        raise OSError(f"cannot move {path} aside")
    if not fs.rename(source, target):
        raise OSError(f"cannot move {new} to {path}")

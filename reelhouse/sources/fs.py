"""Thin access to the Hadoop file system the session is configured for.

Listing a folder, checking a marker or renaming one output file are metadata
operations done by Spark's driver; they work the same on a local disk, HDFS
or an object store because they go through Hadoop's ``FileSystem``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    size: int
    modification_time_ms: int
    is_dir: bool


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _jvm_path(spark, path).getFileSystem(conf)


def qualify(spark: SparkSession, path: str) -> str:
    """Fully qualified URI of ``path`` (``file:/...`` on a local disk)."""
    p = _jvm_path(spark, path)
    return str(_fs(spark, path).makeQualified(p).toString())


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_jvm_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_jvm_path(spark, path))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    out = _fs(spark, path).create(_jvm_path(spark, path), True)
    try:
        if text:
            out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_jvm_path(spark, path))
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    if not _fs(spark, src).rename(_jvm_path(spark, src), _jvm_path(spark, dst)):
        raise OSError(f"could not rename {src} to {dst}")


def delete(spark: SparkSession, path: str) -> None:
    """Remove a file or folder this package created itself during the current run."""
    _fs(spark, path).delete(_jvm_path(spark, path), True)


def data_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every file below a folder, in order of paths."""
    found = []
    if exists(spark, path):
        files = _fs(spark, path).listFiles(_jvm_path(spark, path), True)
        while files.hasNext():
            status = files.next()
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def list_dir(spark: SparkSession, path: str) -> list[FileEntry]:
    """Entries of a folder, sorted by name; hidden (``_``/``.``) entries skipped."""
    fs = _fs(spark, path)
    p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        out.append(FileEntry(str(status.getPath().toString()), name, int(status.getLen()),
                             int(status.getModificationTime()), bool(status.isDirectory())))
    return sorted(out, key=lambda e: e.name)

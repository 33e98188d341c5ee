"""Small file-system queries on the storage Spark reads and writes (via Hadoop's API)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _resolve(spark, path)
    return bool(fs.exists(p))


def has_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a path or glob names at least one existing file or folder."""
    fs, p = _resolve(spark, pattern)
    matches = fs.globStatus(p)
    return matches is not None and len(matches) > 0


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


@dataclass(frozen=True, order=True)
class StoredFile:
    """A file's folder and name, its length in bytes and the time of its last change."""

    folder: str
    name: str
    length: int
    modified: int


def files_below(spark: SparkSession, path: str) -> list[StoredFile]:
    """All files in ``path`` and its subfolders (none when it does not exist)."""
    fs, p = _resolve(spark, path)
    if not fs.exists(p):
        return []
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        file = listing.next()
        at = file.getPath()
        found.append(StoredFile(at.getParent().toString(), at.getName(), file.getLen(), file.getModificationTime()))
    return found


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder with all its files; for folders that the caller has written itself."""
    fs, p = _resolve(spark, path)
    fs.delete(p, True)


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text as the file ``path``, in place of an earlier one."""
    fs, p = _resolve(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()

"""Small file-system helpers: existence checks, directory listings and tiny
marker files.

They use Hadoop's FileSystem API through the session's Hadoop configuration, so
the same calls work on a local disk, HDFS or an object store, with one metadata
call each.  Only metadata passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists (a literal path, not a glob)."""
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the directories directly under ``path`` (empty if absent)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """The whole content of a small text file, or None when it is absent."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text marker unless it exists; True when this call made it."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made."""
    fs, p = _path(spark, path)
    fs.delete(p, True)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority added)."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p).toString())

"""Small file operations on any Hadoop file system (local, HDFS, object stores).

They go through the JVM's Hadoop ``FileSystem`` of the session, so the same code works
for ``file:``, ``hdfs:`` and ``s3a:`` paths. Only metadata-sized files (commit records)
are written or read here; table data is always written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class CommitConflict(RuntimeError):
    """Another writer published the same version first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str, tmp_name: str) -> None:
    """Write ``text`` to a temporary file beside ``path``, then rename it into place.

    The rename fails when ``path`` already exists, which is how concurrent writers of the
    same version are told apart.
    """
    fs, p = _fs(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), tmp_name)
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise CommitConflict(path)

"""Small file-system helpers over Hadoop's FileSystem API.

They work for every file system the cluster can reach (HDFS, object stores,
local disk), so table metadata can sit beside the data files.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (scheme and authority included)."""
    fs, hpath = _path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def remove_file(spark: SparkSession, path: str) -> None:
    """Remove a file that the caller wrote."""
    fs, hpath = _path(spark, path)
    fs.delete(hpath, False)


def modified(spark: SparkSession, path: str) -> float | None:
    """When a file was last written, in seconds; None if it is gone."""
    fs, hpath = _path(spark, path)
    try:
        return fs.getFileStatus(hpath).getModificationTime() / 1000
    except Py4JJavaError as error:
        if "FileNotFoundException" in str(error.java_exception):
            return None
        raise


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see the old or the new content."""
    fs, hpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{jvm.java.util.UUID.randomUUID().toString()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    option = jvm.org.apache.hadoop.fs.Options.Rename
    replacing = spark.sparkContext._gateway.new_array(option, 1)
    replacing[0] = option.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(hpath), replacing)


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under a folder (hidden and marker files skipped)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith((".", "_")) and name.endswith(suffix):
            out.append(str(status.getPath().toString()))
    return sorted(out)


def input_bytes(df: DataFrame) -> int:
    """Bytes a DataFrame reads, as the plan's statistics estimate them (no data and no file names read)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())

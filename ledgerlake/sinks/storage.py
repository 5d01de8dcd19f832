"""Small driver-side file operations through Hadoop's FileSystem API, so
they work on every storage Spark can read (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_directory) of the entries directly under ``path``, by name."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` as UTF-8 to the file ``path``, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def check_file_target(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` can name a file: non-empty, not ending in '/',
    not an existing folder, and on a file system Spark can reach."""
    if not path or not path.strip():
        raise ValueError("the manifest path is empty")
    if path.endswith("/"):
        raise ValueError(f"the manifest path names a folder, not a file: {path!r}")
    try:
        fs, p = _fs_and_path(spark, path)
    except Exception as exc:
        raise ValueError(f"the manifest path is not usable: {path!r}") from exc
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        raise ValueError(f"the manifest path is an existing folder: {path!r}")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write ``data`` to the file ``path``, replacing it."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of the small file ``path``."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)

"""Landed files: listing, landing copies, and reading raw lines.

File bytes move only on executors.  The driver sees file lists, never file
contents.  Storage is reached through ``pyarrow.fs``, so the same code writes
to a local folder, HDFS or an object store named by URI.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import re
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ledgerlake
from ledgerlake.session import ship_package

_CHUNK = 8 * 1024 * 1024


def filesystem(uri: str):
    """(pyarrow filesystem, path) for a URI or absolute local path, neither of
    them URL-encoded."""
    from pyarrow import fs

    if uri.startswith("file:") or uri.startswith("/"):
        path = uri.removeprefix("file:")
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def literal_path(path: str) -> str:
    """``path`` for a Spark reader that would take ``[``, ``*``, ``?`` and braces
    in a file's name as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def object_key(path: Column | str) -> Column:
    """The landing key 'raw/<package>/<file>' of a URL-encoded file URI, decoded.

    A literal '+' in a URI is a plus sign, not an encoded space."""
    p = F.col(path) if isinstance(path, str) else path
    tail = F.regexp_extract(p, r"(raw/[^/]*/[^/]*)\z", 1)
    return F.url_decode(F.regexp_replace(tail, r"\+", "%2B"))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively: path (URI), object_key and
    size_bytes.  Contents are not read: the binaryFile source prunes the
    ``content`` column when it is not selected."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(
        F.col("path"), F.regexp_extract("path", r"(raw/[^/]*/[^/]*)\z", 1).alias("object_key"), F.col("length").alias("size_bytes")
    )


def _opened(url: str, timeout: float, storage_urls: bool):
    """A stream of what ``url`` serves: a web address, or with ``storage_urls``
    also a path or URI of any storage."""
    if url.lower().startswith(("http://", "https://")):
        return urllib.request.urlopen(url, timeout=timeout)
    if not storage_urls:
        raise ValueError(f"not a web address: {url!r}")
    fs, path = filesystem(url)
    return fs.open_input_stream(path, compression=None)


def _copy(url: str, destination: str, timeout: float, storage_urls: bool) -> tuple[int, str]:
    """Copy ``url`` to ``destination`` through a temporary name, so a reader
    never sees a half-written file; returns the bytes copied and their SHA-256."""
    fs, path = filesystem(destination)
    parent = path.rsplit("/", 1)[0]
    temporary = f"{parent}/_tmp_upload_{uuid.uuid4().hex[:10]}.part"
    copied, digest = 0, hashlib.sha256()
    with _opened(url, timeout, storage_urls) as response:
        fs.create_dir(parent, recursive=True)
        try:
            with fs.open_output_stream(temporary) as out:
                while chunk := response.read(_CHUNK):
                    out.write(chunk)
                    digest.update(chunk)
                    copied += len(chunk)
            fs.move(temporary, path)
        except BaseException:
            if fs.get_file_info(temporary).is_file:
                fs.delete_file(temporary)
            raise
    return copied, digest.hexdigest()


def _checked(name: str) -> str:
    """``name`` if it names a file or folder right below another one."""
    if not name or name in (".", "..") or "/" in name or "\\" in name:
        raise ValueError(f"not a plain file name: {name!r}")
    return name


def _spread(files: DataFrame, *columns: str) -> DataFrame:
    """The files dealt over as many tasks as a shuffle has.  The number is given
    outright, as adaptive execution would merge such small partitions into one."""
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


LANDED_COLUMNS = ["resource_id", "object_key", "bytes", "retrieved_at"]
_ATTEMPT_SCHEMA = "resource_id string, object_key string, bytes bigint, retrieved_at string, sha256 string, error string"


def _attempts(resources: DataFrame, landing_root: str, timeout: float, storage_urls: bool, keep_going: bool) -> DataFrame:
    def copy_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                key = size = landed_at = sha256 = error = None
                try:
                    key = f"raw/{_checked(r.package_name)}/{_checked(r.name)}"
                    size, sha256 = _copy(r.url, join_path(landing_root, key), timeout, storage_urls)
                    landed_at = _dt.datetime.now(_dt.timezone.utc).isoformat()
                except Exception as e:
                    if not keep_going:
                        raise
                    error = f"{type(e).__name__}: {e}"
                out.append((r.resource_id, key, size, landed_at, sha256, error))
            frame = pd.DataFrame(out, columns=[*LANDED_COLUMNS, "sha256", "error"])
            yield frame.astype({"bytes": "Int64"})

    ship_package(resources.sparkSession, ledgerlake)
    spread = _spread(resources.select("resource_id", "package_name", "name", "url"), "package_name", "name")
    return spread.mapInPandas(copy_all, _ATTEMPT_SCHEMA)


def land_files(resources: DataFrame, landing_root: str, timeout: float = 60.0, storage_urls: bool = False) -> DataFrame:
    """Copy each resource's url to ``<landing_root>/raw/<package_name>/<name>``,
    overwriting, on executors.

    ``resources`` holds resource_id, package_name, name and url.  Each copy
    has a ``timeout``-second network timeout; any error fails its task, and
    after Spark's task retries, the run.  A retried copy simply overwrites.
    A package or file name that would lead out of its folder fails too, and so
    does a url that isn't http or https, unless ``storage_urls`` allows paths
    and URIs of any storage.
    Returns one row per landed file with the time it landed (ISO 8601 UTC).
    The result must be materialised once (written or checkpointed) before it
    is used twice, or the copies run again.
    """
    return _attempts(resources, landing_root, timeout, storage_urls, keep_going=False).select(*LANDED_COLUMNS)


def try_landing(resources: DataFrame, landing_root: str, timeout: float = 60.0, storage_urls: bool = False) -> DataFrame:
    """Like :func:`land_files`, but a failed copy doesn't stop the others: every
    resource gives a row, with the SHA-256 of the landed bytes or an ``error``."""
    return _attempts(resources, landing_root, timeout, storage_urls, keep_going=True)


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines of every file under ``root``: (object_key, line_no, line),
    each line with its terminator, numbered from 1.

    Each file is streamed by one task in fixed-size chunks, so memory stays
    bounded however large the file; files are spread over tasks.
    """
    ship_package(spark, ledgerlake)
    paths = _spread(list_files(spark, root).select("path", "object_key"), "path")

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                fs, path = filesystem(r.path)
                keys, numbers, lines = [], [], []
                number, pending = 0, b""
                with fs.open_input_stream(path) as stream:
                    while True:
                        chunk = stream.read(_CHUNK)
                        if not chunk:
                            break
                        parts = (pending + chunk).split(b"\n")
                        pending = parts.pop()
                        for part in parts:
                            number += 1
                            keys.append(r.object_key)
                            numbers.append(number)
                            lines.append(part + b"\n")
                        if len(lines) >= 100_000:
                            yield pd.DataFrame({"object_key": keys, "line_no": numbers, "line": lines})
                            keys, numbers, lines = [], [], []
                if pending:
                    number += 1
                    keys.append(r.object_key)
                    numbers.append(number)
                    lines.append(pending)
                if lines:
                    yield pd.DataFrame({"object_key": keys, "line_no": numbers, "line": lines})

    return paths.mapInPandas(split, "object_key string, line_no bigint, line binary")


def raw_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as raw bytes, without its
    terminator: (object_key, line).

    Spark's text source splits large files across tasks and keeps each line's
    bytes as they are (it does not decode them), so byte-level checks run in
    the JVM at full parallelism.  Line numbers are not available this way;
    use :func:`read_lines` where they are needed.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(root)
    return text.select(object_key(F.col("_metadata.file_path")).alias("object_key"), F.col("value").cast("binary").alias("line"))


def first_lines(spark: SparkSession, root: str) -> DataFrame:
    """The first line (header) of every file under ``root``: (object_key,
    line_no = 1, line with its terminator).  Each task opens its files and
    reads only up to the first line break."""
    ship_package(spark, ledgerlake)
    paths = _spread(list_files(spark, root).select("path", "object_key"), "path")

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, lines = [], []
            for r in batch.itertuples(index=False):
                fs, path = filesystem(r.path)
                with fs.open_input_stream(path) as stream:
                    chunks = []
                    while chunk := stream.read(64 * 1024):
                        chunks.append(chunk)
                        if b"\n" in chunk:
                            chunks[-1] = chunk[: chunk.index(b"\n") + 1]
                            break
                keys.append(r.object_key)
                lines.append(b"".join(chunks))
            yield pd.DataFrame({"object_key": keys, "line_no": [1] * len(keys), "line": lines})

    return paths.mapInPandas(heads, "object_key string, line_no bigint, line binary")

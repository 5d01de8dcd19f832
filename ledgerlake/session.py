"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sinks import storage

# SQL settings the jobs rely on.  Adaptive execution re-plans joins and
# coalesces shuffle partitions at run time; skew-join splitting protects the
# grouped jobs from a hot agency or account.
SQL_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # windows-1250 is outside the charsets Spark 4 allows by default.
    "spark.sql.legacy.javaCharsets": "true",
    # Dynamic overwrite is chosen per write; this keeps the default safe.
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "ledgerlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs expect.

    Extra settings go in ``conf`` with their full keys, for example
    ``build_session(**{"spark.sql.shuffle.partitions": "2000"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SQL_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_sql_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SQL_SETTINGS.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor sees.  Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlake-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created here; Spark's writers create it.
    """
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return path


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end of the block, the work folders that it made.

    For a job whose result is written inside the block to a path from outside:
    nothing read later may depend on those folders."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            storage.remove(spark, path)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back.

    Like a checkpoint this cuts the lineage, but it computes ``df`` once, and the
    written size lets Spark broadcast a small table in later joins.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` stored with a number of its own for every row, and the name of that
    column, which holds all others' names and so is new."""
    name = "_".join(["row", *df.columns])
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def local_path(uri: str) -> str:
    """Path part of a ``file:`` URI, or the argument when it has no scheme."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def ship_package(spark: SparkSession, package) -> None:
    """Make ``package`` (an imported package module) importable by Python
    workers on every executor, once per SparkContext.

    The package is zipped into the shared checkpoint folder and added with
    ``addPyFile``, which is how Spark distributes Python code to executors.
    """
    import hashlib
    import io
    import zipfile

    sc = spark.sparkContext
    shipped = getattr(sc, "_ledgerlake_shipped", set())
    name = package.__name__
    if name in shipped:
        return
    base = os.path.dirname(os.path.abspath(package.__file__))
    parts = name.split(".")
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        # Parent packages need their __init__ files inside the zip as well.
        for depth in range(1, len(parts)):
            zf.writestr("/".join(parts[:depth]) + "/__init__.py", "")
        for folder, _, names in os.walk(base):
            for file_name in sorted(names):
                if file_name.endswith((".py", ".sql")):
                    full = os.path.join(folder, file_name)
                    zf.write(full, "/".join(parts) + "/" + os.path.relpath(full, base).replace(os.sep, "/"))
    data = buffer.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    target = f"{checkpoint_root(spark)}/pyfiles/{name.replace('.', '_')}-{digest}.zip"
    if not storage.exists(spark, target):
        storage.write_bytes(spark, target, data)
    sc.addPyFile(target)
    shipped.add(name)
    sc._ledgerlake_shipped = shipped

"""Streaming silver build that follows republished files.

Published versions arrive in any order.  Silver holds, for each file, the rows of
the newest version that could be read; a newer one takes the place of all its rows,
an older or unreadable one changes nothing.  Which version a file has is kept as
snapshots beside silver.  They are written after the rows: a batch that is repeated
after a failure exchanges the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.clean import raw_to_silver
from ledgerlake.operators.versions import newest
from ledgerlake.schema import SOURCE_FILE
from ledgerlake.session import stored
from ledgerlake.sinks import replace, snapshot
from ledgerlake.sinks.silver import read_silver
from ledgerlake.sources import published
from ledgerlake.streaming.changelog import changelog_writer, limit_files, run_available

_CURRENT = "object_key string, resource_id string, published_at timestamp, version_id bigint"
_FILES = (
    "version_id bigint, resource_id string, object_key string, url string, published_at timestamp, http_status int, content binary"
)


def silver_of_versions(files: DataFrame) -> DataFrame:
    """Silver rows of all readable versions in ``files``, source_file being the
    object_key."""
    records = published.published_records(files, ["object_key"])
    return raw_to_silver(records.withColumnRenamed("object_key", SOURCE_FILE))


def take_over(files: DataFrame, root: str) -> None:
    """Bring the versions in ``files`` into the silver under ``root``."""
    spark = files.sparkSession
    current = snapshot.read_latest(spark, f"{root}/versions", _CURRENT)
    current = spark.createDataFrame([], _CURRENT) if current is None else current
    known = current.select("object_key", F.struct("published_at", "version_id").alias("known"))
    found = newest(published.readable_versions(files).distinct(), "object_key").join(known, "object_key", "left")
    newer = stored(found.where("known is null or struct(published_at, version_id) > known").drop("known"), "newer")
    if newer.isEmpty():
        return
    contents = files.join(newer.select("version_id"), "version_id", "left_semi").dropDuplicates(["version_id"])
    replace.replace_files(spark, f"{root}/silver", silver_of_versions(contents), newer.select(F.col("object_key").alias("file")))
    kept = current.join(newer, "object_key", "left_anti")
    snapshot.write_snapshot(kept.unionByName(newer.select(kept.columns)), f"{root}/versions")


def run_published_silver(
    spark: SparkSession, arrivals: str, root: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Take over every version not yet read from the Parquet files ``arrivals``;
    returns silver.

    ``<root>/silver`` is partitioned by fiscal year, ``<root>/versions`` names each
    file's version, and ``<root>/unreadable`` reports versions that can't be decoded.
    """
    report = changelog_writer(f"{root}/unreadable")

    def batch(files: DataFrame, batch_id: int) -> None:
        report(published.unreadable_versions(files), batch_id)
        take_over(files, root)

    stream = limit_files(spark.readStream.schema(_FILES), files_per_batch).parquet(arrivals)
    run_available(stream.writeStream.foreachBatch(batch), checkpoint)
    return read_silver(spark, f"{root}/silver")

"""The whole history of the ingest state in few files.

Every landing of a resource is a change.  Each month's changes are stored as a
batch of their own; the batches of past years are merged into one table that holds
each resource's last change of a year.  A merge counts once its table is complete:
until then readers use the batches, afterwards they pass over them.  Merging again,
also after an interruption, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.sinks import snapshot

ITEM = ["package_name", "name", "url", "last_modified", "fetched_at", "position"]
CHANGES = "resource_id string, package_name string, name string, url string, last_modified string, fetched_at timestamp, position int, year int"


def _utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def _merged(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The merged changes and the last year they cover (0 before any merge)."""
    merged = snapshot.read_latest(spark, f"{root}/merged", CHANGES)
    if merged is None:
        return spark.createDataFrame([], CHANGES), 0
    return merged, merged.agg(F.max("year")).first()[0] or 0


def store_changes(landings: DataFrame, root: str) -> None:
    """Store landings (the columns of ``ITEM`` and resource_id) in monthly batches.

    ``landings`` hold whole months; a month stored before is replaced.  Changes of
    years that are merged already are passed over when read."""
    day = _utc_day(F.col("fetched_at"))
    batches = landings.select("resource_id", *ITEM, F.year(day).alias("year"), F.month(day).alias("month"))
    writer = batches.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("year", "month").parquet(f"{root}/monthly")


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """The merged changes, and all those of the years after them."""
    merged, through = _merged(spark, root)
    monthly = spark.read.schema(f"{CHANGES}, month int").parquet(f"{root}/monthly").where(F.col("year") > through)
    return merged.unionByName(monthly.drop("month"))


def _last_of_each_year(changes: DataFrame) -> DataFrame:
    last = F.max_by(F.struct(*ITEM), F.struct("fetched_at", "position")).alias("item")
    return changes.groupBy("resource_id", "year").agg(last).select("resource_id", "item.*", "year")


def merge_years(spark: SparkSession, root: str, before: int) -> None:
    """Merge the batches of all years before ``before``.  The batches stay in
    place; a reader no longer opens them."""
    past = _last_of_each_year(read_changes(spark, root).where(F.col("year") < before))
    _, through = _merged(spark, root)
    if not past.where(F.col("year") > through).isEmpty():
        snapshot.write_snapshot(past, f"{root}/merged")


def year_end_states(spark: SparkSession, root: str) -> DataFrame:
    """The state on 31 December of each year from the first change's to the last's:
    one row per resource that has landed by then, as of its last landing.

    A change holds until the year before the resource's next one, so each resource's
    years are listed from its own changes, without a join."""
    yearly = _last_of_each_year(read_changes(spark, root))
    last = yearly.agg(F.max("year")).first()[0]
    following = F.lead("year").over(Window.partitionBy("resource_id").orderBy("year"))
    until = F.coalesce(following - 1, F.lit(last).cast("int"))
    held = yearly.withColumn("until", until).withColumn("held", F.explode(F.sequence("year", "until")))
    as_of = F.make_date("held", F.lit(12), F.lit(31)).alias("as_of")
    return held.select(as_of, "resource_id", "package_name", "name", "url", "last_modified", F.col("fetched_at").alias("landed_at"))

"""Published versions of ledger files compared with each other over time.

``versions`` holds version_id, resource_id, object_key and published_at of the
versions that count, ``records`` their ledger rows with version_id.  Versions of a
resource are ordered by publication, then version_id, whatever their file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import clean_int, money, utc_month
from ledgerlake.schema import AMOUNT, LEDGER_COLUMNS, MONEY, YEAR

AGENCY = "AGENCYNBR"
_ORDER = ["published_at", "version_id"]


def newest(versions: DataFrame, key: str) -> DataFrame:
    """The newest version of each ``key`` (object_key or resource_id)."""
    whole = F.max_by(F.struct(*versions.columns), F.struct(*_ORDER)).alias("newest")
    return versions.groupBy(F.col(key).alias("key")).agg(whole).select("newest.*")


def in_sequence(versions: DataFrame) -> DataFrame:
    """Versions with their place in their resource's sequence and the versions
    before and after: place, previous_id, next_id and replaced_at."""
    sequence = Window.partitionBy("resource_id").orderBy(*_ORDER)
    return versions.select(
        "*",
        F.row_number().over(sequence).alias("place"),
        F.lag("version_id").over(sequence).alias("previous_id"),
        F.lead("version_id").over(sequence).alias("next_id"),
        F.lead("published_at").over(sequence).alias("replaced_at"),
    )


def restatement_audit(versions: DataFrame, records: DataFrame) -> DataFrame:
    """What each version changed against the one before, per agency.

    Every record counts +1 in its version's comparison and -1 in the next one's.
    What is left of equal records is the number added or removed, so matching is
    one to one and needs neither a join of versions nor an order of records.
    """
    neighbours = in_sequence(versions).select("version_id", "resource_id", "previous_id", "next_id")
    sides = F.array(
        F.struct(F.when(F.col("previous_id").isNotNull(), F.col("version_id")).alias("compared"), F.lit(1).alias("sign")),
        F.struct(F.col("next_id").alias("compared"), F.lit(-1).alias("sign")),
    )
    signed = records.join(neighbours, "version_id").select("resource_id", *LEDGER_COLUMNS, F.inline(sides)).where("compared is not null")
    unmatched = signed.groupBy("compared", "resource_id", *LEDGER_COLUMNS).agg(F.sum("sign").alias("surplus")).where("surplus != 0")
    amount = F.coalesce(money(AMOUNT), F.lit(0)) * F.col("surplus").cast("decimal(10,0)")
    return unmatched.groupBy(F.col("compared").alias("version_id"), AGENCY, "resource_id").agg(
        F.sum(F.greatest("surplus", F.lit(0))).alias("added_rows"),
        F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("removed_rows"),
        F.sum(amount).cast(MONEY).alias("amt_change"),
    )


def spend_as_reported_by_month(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Each fiscal year's total as the files stood at every month's end.

    A version's totals are added in the month of its publication and taken back in
    the month in which another one replaces it; running sums give every month, so
    each version's records are aggregated once.
    """
    whole = F.count(F.lit(1)).alias("row_count"), F.count(money(AMOUNT)).alias("amounts"), F.sum(money(AMOUNT)).alias("total")
    per_version = records.select("version_id", clean_int(YEAR).alias(YEAR), AMOUNT).where(F.col(YEAR).isNotNull()).groupBy("version_id", YEAR).agg(*whole)
    months = in_sequence(versions).select("version_id", utc_month("published_at").alias("since"), utc_month("replaced_at").alias("until"))
    figures = {"file_count": F.lit(1), "row_count": F.col("row_count"), "amounts": F.col("amounts"), "total": F.coalesce("total", F.lit(0))}
    steps = F.array(
        *[
            F.struct(F.col(month).alias("month"), *[(figure * sign).alias(name) for name, figure in figures.items()])
            for month, sign in (("since", 1), ("until", -1))
        ]
    )
    changes = per_version.join(months, "version_id").select(YEAR, F.inline(steps)).where("month is not null")
    monthly = changes.groupBy(YEAR, "month").agg(*[F.sum(name).alias(name) for name in figures])
    in_time = Window.partitionBy(YEAR).orderBy("month")
    running = monthly.select(
        YEAR, "month", F.lead("month").over(in_time).alias("next"), *[F.sum(name).over(in_time).alias(name) for name in figures]
    ).where("row_count > 0")
    last_month = versions.agg(F.max(utc_month("published_at"))).first()[0]
    last = F.coalesce(F.add_months("next", -1), F.lit(last_month).cast("date"))
    month = F.explode(F.sequence("month", last, F.expr("interval 1 month"))).alias("month")
    every = running.select(month, YEAR, "file_count", "row_count", F.when(F.col("amounts") > 0, F.col("total")).cast(MONEY).alias("total_amt"))
    return every.select(F.last_day("month").alias("as_of"), YEAR, "file_count", "row_count", "total_amt")


def stale_files(versions: DataFrame) -> DataFrame:
    """(object_key, replaced_by) of files left behind by a rename: the resource
    that owns the file now has its newest version under another name.  A name that
    another resource has taken over isn't stale."""
    owners = newest(versions, "object_key").select("object_key", "resource_id")
    current = newest(versions, "resource_id").select("resource_id", F.col("object_key").alias("replaced_by"))
    return owners.join(current, "resource_id").where("object_key != replaced_by").select("object_key", "replaced_by")


def double_counted_spend(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Rows and amounts, per fiscal year, that stale files add to silver."""
    counted = newest(versions, "object_key").select("version_id", "object_key").join(stale_files(versions), "object_key")
    rows = records.select("version_id", clean_int(YEAR).alias(YEAR), money(AMOUNT).alias("amount"))
    return rows.join(counted, "version_id").groupBy("object_key", YEAR, "replaced_by").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("amount").cast(MONEY).alias("total_amt")
    ).select("object_key", YEAR, "replaced_by", "row_count", "total_amt")


def ledger_history(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Every record with the time in which its resource's files held it.

    Equal records of a version are numbered copies.  A copy's versions without a
    gap make one row: valid_from is the publication of the first, valid_to that of
    the version after the last, null if there is none.
    """
    places = in_sequence(versions).select("version_id", "resource_id", "place")
    held = records.join(places, "version_id").groupBy("resource_id", *LEDGER_COLUMNS, "place").agg(F.count(F.lit(1)).alias("copies"))
    copies = held.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    record = ["resource_id", *LEDGER_COLUMNS, "copy"]
    run = F.col("place") - F.row_number().over(Window.partitionBy(*record).orderBy("place"))
    runs = copies.withColumn("run", run).groupBy(*record, "run").agg(F.min("place").alias("first"), (F.max("place") + 1).alias("after"))
    times = in_sequence(versions)
    starts = times.select("resource_id", F.col("place").alias("first"), F.col("published_at").alias("valid_from"))
    ends = times.select("resource_id", F.col("place").alias("after"), F.col("published_at").alias("valid_to"))
    timed = runs.join(starts, ["resource_id", "first"]).join(ends, ["resource_id", "after"], "left")
    return timed.where("valid_to is null or valid_to > valid_from").select("resource_id", *LEDGER_COLUMNS, "valid_from", "valid_to")

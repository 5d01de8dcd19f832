"""Change detection against stored ingest state.

State holds one item per resource_id.  A listed resource is 'new' without an
item, 'updated' when its last_modified differs from the stored one as text
(an older value is an update too, and null against a value differs), else
'unchanged'.  Deletions are never detected by the ingest; separate reports
find them.  All steps are joins and aggregations keyed by resource or
package, so state and listings of any size are shuffled, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.schema import LISTED_EXTRA, LISTED_EXTRA_FIELDS, STATE_COLUMNS
from ledgerlake.sources import listing

NEW, UPDATED, UNCHANGED = "new", "updated", "unchanged"


def lookup_state(resources: DataFrame, state: DataFrame) -> DataFrame:
    """Resources with the stored item's last_modified and whether an item
    exists."""
    stored = state.select(
        "resource_id",
        F.col("last_modified").alias("stored_last_modified"),
        F.lit(True).alias("_has_item"),
    )
    return resources.join(stored, "resource_id", "left")


def classify_changes(resources: DataFrame, state: DataFrame) -> DataFrame:
    """Resources with ``stored_last_modified`` and ``status``."""
    looked_up = lookup_state(resources, state)
    status = (
        F.when(F.col("_has_item").isNull(), F.lit(NEW))
        .when(~F.col("last_modified").eqNullSafe(F.col("stored_last_modified")), F.lit(UPDATED))
        .otherwise(F.lit(UNCHANGED))
    )
    return looked_up.withColumn("status", status).drop("_has_item")


def current_csv_resources(polls: DataFrame, full: bool = False) -> DataFrame:
    """CSV resources of each package's latest poll, when that poll is
    accepted; rejected packages give no rows."""
    return listing.filter_csv_resources(listing.current_listing(polls, full=full))


def ingest_classification(polls: DataFrame, state: DataFrame) -> DataFrame:
    """The ingest run's view of every current CSV resource."""
    classified = classify_changes(current_csv_resources(polls), state)
    return classified.select(
        "package_name", "resource_id", "name", "url", "last_modified", "stored_last_modified", "status"
    )


def change_summary(classified: DataFrame) -> DataFrame:
    """New, updated, unchanged and total counts per package."""
    s = F.col("status")
    return classified.groupBy("package_name").agg(
        F.count_if(s == NEW).alias("new_count"),
        F.count_if(s == UPDATED).alias("updated_count"),
        F.count_if(s == UNCHANGED).alias("unchanged_count"),
        F.count(F.lit(1)).alias("total_count"),
    )


def stamp_retrieved(resources: DataFrame, retrieved_at) -> DataFrame:
    """State items: every listed field of each resource plus ``retrieved_at``
    (a text value or a column)."""
    at = retrieved_at if not isinstance(retrieved_at, str) else F.lit(retrieved_at)
    return resources.select(
        "resource_id",
        "package_id",
        "name",
        "url",
        "format",
        "mimetype",
        "size",
        "created",
        F.col("listed_position").alias("position"),
        "description",
        "datastore_active",
        "last_modified",
        at.alias("retrieved_at"),
    )


def upsert_state(state: DataFrame, items: DataFrame, keep_listed: bool = False) -> DataFrame:
    """State with ``items`` replacing any item of the same resource_id whole;
    all other items are kept.

    With ``keep_listed`` the result also carries each item's other listed
    fields in a ``listed`` map, so a stored item is the whole listed resource;
    ``items`` then come from :func:`stamp_retrieved`.
    """
    columns = list(STATE_COLUMNS)
    new_items = items
    kept_state = state
    if keep_listed:
        extra = F.create_map(*[x for f in LISTED_EXTRA_FIELDS for x in (F.lit(f), F.col(f).cast("string"))])
        new_items = items.withColumn(LISTED_EXTRA, extra)
        if LISTED_EXTRA not in state.columns:
            kept_state = state.withColumn(LISTED_EXTRA, F.lit(None).cast("map<string,string>"))
        columns.append(LISTED_EXTRA)
    new_items = new_items.select(*columns)
    kept = kept_state.select(*columns).join(new_items.select("resource_id"), "resource_id", "left_anti")
    return kept.unionByName(new_items)


def landing_name_collisions(resources: DataFrame) -> DataFrame:
    """(package, name) pairs held by more than one resource_id."""
    return (
        resources.groupBy("package_name", "name")
        .agg(F.array_sort(F.collect_set("resource_id")).alias("resource_ids"))
        .withColumn("resource_count", F.size("resource_ids"))
        .where(F.col("resource_count") > 1)
    )


def timestamp_regressions(classified: DataFrame) -> DataFrame:
    """Updated resources whose listed last_modified moved backward."""
    listed = F.col("last_modified").try_cast("timestamp")
    stored = F.col("stored_last_modified").try_cast("timestamp")
    return classified.where((F.col("status") == UPDATED) & (listed < stored)).select(
        "package_name", "resource_id", "name", "last_modified", "stored_last_modified"
    )


def stale_state_items(polls: DataFrame, state: DataFrame) -> DataFrame:
    """Items of packages whose current listing is accepted but no longer lists
    their resource (in any format)."""
    latest_ok = listing.latest_polls(polls).where(F.col("verdict") == listing.VERDICT_OK)
    current_ids = latest_ok.select(F.col("package_id")).where(F.col("package_id").isNotNull()).distinct()
    listed = listing.listed_resources(latest_ok.select(*polls.columns)).select(
        F.col("poll_package_id").alias("package_id"), "resource_id"
    )
    return (
        state.join(current_ids, "package_id", "left_semi")
        .join(listed, ["package_id", "resource_id"], "left_anti")
        .select("resource_id", "package_id", "name", "last_modified", "retrieved_at")
    )


def reconcile_state_objects(polls: DataFrame, state: DataFrame, objects: DataFrame) -> DataFrame:
    """Landed objects against the keys stored state says they should have."""
    accepted = listing.with_verdict(listing.distinct_polls(polls)).where(F.col("verdict") == listing.VERDICT_OK)
    slugs = accepted.groupBy("package_id").agg(F.max_by("package_slug", "fetched_at").alias("slug"))
    expected = (
        state.join(slugs, "package_id")
        .select(F.concat(F.lit("raw/"), F.col("slug"), F.lit("/"), F.col("name")).alias("object_key"))
        .where(F.col("object_key").isNotNull())
        .groupBy("object_key")
        .agg(F.count(F.lit(1)).cast("int").alias("resource_count"))
    )
    present = objects.select("object_key", F.lit(True).alias("in_objects")).distinct()
    both = present.join(expected, "object_key", "full_outer").select(
        "object_key",
        F.coalesce("in_objects", F.lit(False)).alias("in_objects"),
        F.coalesce("resource_count", F.lit(0)).alias("resource_count"),
    )
    status = (
        F.when(~F.col("in_objects"), F.lit("missing"))
        .when(F.col("resource_count") == 0, F.lit("orphan"))
        .when(F.col("resource_count") > 1, F.lit("shared"))
        .otherwise(F.lit("ok"))
    )
    return both.withColumn("status", status)


def landing_events(kept: DataFrame) -> DataFrame:
    """Replays kept listing rows (accepted polls, CSV resources) in time order
    from empty state: a row lands when it is the resource's first or its
    last_modified differs from the previous listing's.  Adds ``status``
    ('new' for a first landing, else 'updated') and keeps landing rows only."""
    history = Window.partitionBy("resource_id").orderBy("fetched_at", "position")
    previous = F.lag("last_modified").over(history)
    rank = F.row_number().over(history)
    marked = kept.select("*", previous.alias("_prev"), rank.alias("_n"))
    landed = marked.where((F.col("_n") == 1) | ~F.col("last_modified").eqNullSafe(F.col("_prev")))
    return landed.withColumn("status", F.when(F.col("_n") == 1, F.lit(NEW)).otherwise(F.lit(UPDATED))).drop(
        "_prev", "_n"
    )


def replay_summary(events: DataFrame) -> DataFrame:
    """Per resource: its last landing's fields and landing counts and times."""
    last = F.max_by(F.struct("package_name", "name", "url", "last_modified"), F.struct("fetched_at", "position"))
    return events.groupBy("resource_id").agg(
        last.alias("_last"),
        F.count(F.lit(1)).alias("land_count"),
        F.min("fetched_at").alias("first_landed_at"),
        F.max("fetched_at").alias("last_landed_at"),
    ).select(
        "resource_id",
        F.col("_last.package_name").alias("package_name"),
        F.col("_last.name").alias("name"),
        F.col("_last.url").alias("url"),
        F.col("_last.last_modified").alias("last_modified"),
        "land_count",
        "first_landed_at",
        "last_landed_at",
    )


def resource_change_history(polls: DataFrame) -> DataFrame:
    """Per resource over all accepted polls: first and last seen, polls
    listing it, distinct timestamps and names, and whether the package's
    latest accepted poll still lists it."""
    listed = listing.listed_resources(polls)
    per_resource = listed.groupBy("resource_id").agg(
        F.max_by("package_name", "fetched_at").alias("package_name"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.count_distinct("package_name", "fetched_at").alias("poll_count"),
        F.count_distinct("last_modified").alias("last_modified_count"),
        F.count_distinct("name").alias("name_count"),
    )
    accepted = listing.with_verdict(listing.distinct_polls(polls)).where(F.col("verdict") == listing.VERDICT_OK)
    latest_accepted = accepted.groupBy("package_name").agg(F.max("fetched_at").alias("_latest"))
    return per_resource.join(latest_accepted, "package_name", "left").select(
        "resource_id",
        "package_name",
        "first_seen",
        "last_seen",
        "poll_count",
        "last_modified_count",
        "name_count",
        F.coalesce(F.col("last_seen") == F.col("_latest"), F.lit(False)).alias("still_listed"),
    )

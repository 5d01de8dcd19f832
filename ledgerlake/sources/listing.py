"""Portal listing responses: validation and unnesting.

Bodies are parsed with ``from_json`` in stages, every level as text, so that a
wrongly typed field never hides the others and each failure gets its own
verdict.  Everything stays in the JVM; one poll is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schema import RESOURCE_SCHEMA

_TEXT_RESOURCE = T.StructType([T.StructField(f.name, T.StringType(), True) for f in RESOURCE_SCHEMA.fields])
_BODY = T.StructType([T.StructField("result", T.StringType(), True)])
_RESULT = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("resources", T.StringType(), True),
    ]
)
_ELEMENTS = T.ArrayType(T.StringType(), True)

VERDICT_OK = "ok"
REQUIRED_FIELDS = ("resource_id", "name", "url")


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Polls with identical repeated rows counted once."""
    return polls.dropDuplicates()


def _parsed(polls: DataFrame) -> DataFrame:
    body = F.col("body")
    result_text = F.from_json(body, _BODY).getField("result")
    result = F.from_json(result_text, _RESULT)
    resources_text = result.getField("resources")
    elements = F.from_json(resources_text, _ELEMENTS)
    resources = F.transform(elements, lambda e: F.from_json(e, _TEXT_RESOURCE))
    return polls.select(
        "*",
        F.get_json_object(body, "$").isNotNull().alias("_json_ok"),
        F.coalesce(F.ltrim(result_text).startswith("{"), F.lit(False)).alias("_has_result"),
        F.coalesce(F.ltrim(resources_text).startswith("["), F.lit(False)).alias("_has_resources"),
        result.getField("id").alias("package_id"),
        result.getField("name").alias("package_slug"),
        resources.alias("_resources"),
    )


def _complete(r: Column) -> Column:
    present = r.isNotNull()
    for field in REQUIRED_FIELDS:
        present = present & r.getField(field).isNotNull()
    return present


def _all_complete(resources: Column) -> Column:
    """True when every listed resource has a resource_id, name and url."""
    return F.coalesce(F.forall(resources, _complete), F.lit(False))


def with_verdict(polls: DataFrame) -> DataFrame:
    """Polls with a verdict (first that applies: invalid_json, no_result,
    no_resources, bad_resource, ok), the package id and slug from the body, and
    the parsed resources (a ``_resources`` array of all-text structs)."""
    p = _parsed(polls)
    verdict = (
        F.when(~F.col("_json_ok"), F.lit("invalid_json"))
        .when(~F.col("_has_result"), F.lit("no_result"))
        .when(~F.col("_has_resources") | F.col("_resources").isNull(), F.lit("no_resources"))
        .when(~_all_complete(F.col("_resources")), F.lit("bad_resource"))
        .otherwise(F.lit(VERDICT_OK))
    )
    return p.withColumn("verdict", verdict).drop("_json_ok", "_has_result", "_has_resources")


def validate_listing_responses(polls: DataFrame) -> DataFrame:
    """One row per distinct poll with its verdict and, for accepted polls,
    the number of listed resources.  The HTTP status does not decide."""
    v = with_verdict(distinct_polls(polls))
    return v.select(
        "package_name",
        "fetched_at",
        "http_status",
        "verdict",
        F.when(F.col("verdict") == VERDICT_OK, F.size("_resources")).alias("resource_count"),
    )


def rejected_polls(polls: DataFrame) -> DataFrame:
    """Polls that give no rows, with the reason."""
    return (
        with_verdict(distinct_polls(polls))
        .where(F.col("verdict") != VERDICT_OK)
        .select("package_name", "fetched_at", F.col("verdict").alias("reason"))
    )


def _typed_resource(r: Column) -> dict[str, Column]:
    """Listed fields of a resource, typed; ``position`` is the listed field."""
    return {
        "resource_id": r.getField("resource_id"),
        "package_id": r.getField("package_id"),
        "name": r.getField("name"),
        "url": r.getField("url"),
        "format": r.getField("format"),
        "mimetype": r.getField("mimetype"),
        "size": r.getField("size").try_cast("bigint"),
        "created": r.getField("created"),
        "listed_position": r.getField("position").try_cast("int"),
        "description": r.getField("description"),
        "datastore_active": r.getField("datastore_active").try_cast("boolean"),
        "last_modified": r.getField("last_modified"),
    }


_KEY_FIELDS = ("resource_id", "name", "url", "last_modified")


def listed_resources(polls: DataFrame, full: bool = False) -> DataFrame:
    """One row per resource of each accepted, distinct poll.

    Columns: package_name, fetched_at, position (0-based index in the list),
    resource_id, name, url, last_modified, plus poll_package_id and
    package_slug (result.id and result.name of the poll); with ``full`` every
    listed field of the resource as well (its own ``position`` field as
    ``listed_position``).
    """
    v = with_verdict(distinct_polls(polls))
    # Rejected polls explode to no rows.  Exploding (rather than filtering on
    # the verdict) keeps the optimizer from copying the JSON parsing into a
    # pushed-down filter, so each body is parsed once.
    accepted = F.when(F.col("verdict") == VERDICT_OK, F.col("_resources"))
    exploded = v.select(
        "package_name",
        "fetched_at",
        F.col("package_id").alias("poll_package_id"),
        "package_slug",
        F.posexplode(accepted).alias("position", "r"),
    )
    fields = _typed_resource(F.col("r"))
    chosen = [c.alias(n) for n, c in fields.items() if full or n in _KEY_FIELDS]
    return exploded.select(
        "package_name",
        "fetched_at",
        F.col("position").cast("int").alias("position"),
        *chosen,
        "poll_package_id",
        "package_slug",
    )


def parse_resource_listing(polls: DataFrame) -> DataFrame:
    """Resources of accepted polls with their poll and 0-based position."""
    return listed_resources(polls).select(
        "package_name", "fetched_at", "position", "resource_id", "name", "url", "last_modified"
    )


def is_csv_url(url: Column) -> Column:
    """True when the url, lower-cased, ends with '.csv'."""
    return F.coalesce(F.lower(url).endswith(".csv"), F.lit(False))


def filter_csv_resources(resources: DataFrame) -> DataFrame:
    """Resources whose url names a CSV file in any letter case."""
    return resources.where(is_csv_url(F.col("url")))


def _newest(polls: DataFrame) -> DataFrame:
    """Each package's poll with the greatest fetched_at, its body unread."""
    newest = F.max_by(F.struct(*polls.columns), F.struct("fetched_at")).alias("newest")
    return polls.groupBy(F.col("package_name").alias("package")).agg(newest).select("newest.*")


def latest_polls(polls: DataFrame) -> DataFrame:
    """Each package's poll with the greatest fetched_at, with its verdict."""
    return with_verdict(_newest(polls))


def current_listing(polls: DataFrame, full: bool = False) -> DataFrame:
    """Resources of each package's latest poll, when that poll is accepted."""
    return listed_resources(_newest(polls), full=full)


def accepted_packages(polls: DataFrame) -> DataFrame:
    """(package_id, package_slug) of every accepted poll, distinct."""
    v = with_verdict(distinct_polls(polls)).where(F.col("verdict") == VERDICT_OK)
    return v.select("package_id", "package_slug").distinct()

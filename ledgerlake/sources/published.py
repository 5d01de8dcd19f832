"""Ledger files as a table of published versions, each with its bytes.

A table of versions has version_id, resource_id, object_key, published_at,
http_status and content.  Every version is decoded by its own bytes and cut into
records inside the JVM; files are never written out or read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.lines import byte_text, holds_unassigned_byte
from ledgerlake.schema import AMOUNT, LEDGER_COLUMNS, LEDGER_SCHEMA

VERSION_COLUMNS = ["version_id", "resource_id", "object_key", "published_at"]

_RECORD = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA)
_CSV = {"mode": "PERMISSIVE", "quote": '"', "escape": '"'}


@dataclass
class PublishedLoad:
    """Records of the readable versions, and the versions that can't be read
    (version_id, object_key, reason)."""

    rows: DataFrame
    unreadable: DataFrame


def served(versions: DataFrame) -> DataFrame:
    """Versions whose download works."""
    return versions.where((F.col("http_status") == 200) & F.col("content").isNotNull())


def charset(content: str = "content") -> Column:
    """UTF-8 if all bytes are valid in it, else windows-1250, or null if a byte
    is unassigned there too."""
    return F.when(F.is_valid_utf8(F.col(content).cast("string")), "UTF-8").when(~holds_unassigned_byte(byte_text(content)), "windows-1250")


def _text(content: str = "content") -> Column:
    """The file's text without a byte order mark, null if it can't be decoded."""
    utf8 = F.regexp_replace(F.col(content).cast("string"), r"\A\x{FEFF}", "")
    return F.when(charset(content) == "UTF-8", utf8).when(charset(content).isNotNull(), F.decode(F.col(content), "windows-1250"))


def readable_versions(versions: DataFrame) -> DataFrame:
    """The versions that work and can be decoded, without their contents."""
    return served(versions).where(charset().isNotNull()).select(*VERSION_COLUMNS)


def unreadable_versions(versions: DataFrame) -> DataFrame:
    """(version_id, object_key, reason) of versions that can't be decoded."""
    reason = F.lit("holds bytes that are valid neither in UTF-8 nor in windows-1250")
    return served(versions).where(charset().isNull()).select("version_id", "object_key", reason.alias("reason"))


def published_records(versions: DataFrame, keep: list[str]) -> DataFrame:
    """The ledger records of all readable versions: columns ``keep`` of the
    version and the 36 ledger columns.

    A file's first line is its header.  Every other line that isn't empty is a
    record: fields bind by position, missing and empty ones are null, surplus
    ones are dropped, and an amount that is no number is null.
    """
    versions.sparkSession.conf.set("spark.sql.legacy.javaCharsets", "true")
    lines = F.slice(F.split(_text(), r"\r?\n"), 2, 2**31 - 1)
    line = served(versions).select(*keep, F.explode(lines).alias("_line")).where("_line != ''")
    record = line.select(*keep, F.from_csv("_line", _RECORD, _CSV).alias("_record"))
    value = lambda c: F.col(f"_record.{c}") if c == AMOUNT else F.nullif(F.col(f"_record.{c}"), F.lit(""))
    return record.select(*keep, *[value(c).alias(c) for c in LEDGER_COLUMNS])


def load_published(versions: DataFrame) -> PublishedLoad:
    """The records of all readable versions with their version_id, repeated
    records kept, and a report of the unreadable ones.  The same text gives the
    same rows in every encoding that can hold it."""
    return PublishedLoad(rows=published_records(versions, ["version_id"]), unreadable=unreadable_versions(versions))

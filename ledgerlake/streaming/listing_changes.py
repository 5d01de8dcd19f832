"""Streaming change detection over arriving portal polls.

Per resource, the state keeps the history of its listings (one entry per
accepted poll listing it as CSV, so a few per year).  Every batch that
touches a resource merges the new listings into the history, replays it in
time order from empty state and emits the resource's full list of landing
events with a new version number.  Polls may arrive late, out of order or
twice: the newest version per resource is always the replay of everything
seen, so the result does not depend on arrival order.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

import ledgerlake
from ledgerlake.schema import POLL_SCHEMA
from ledgerlake.session import ship_package
from ledgerlake.sources.listing import filter_csv_resources, listed_resources
from ledgerlake.streaming.changelog import changelog_writer, limit_files, read_current, run_available

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("package_name", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("resource_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("last_modified", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("version", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("history", T.StringType())])
_FIELDS = ["fetched_at", "position", "package_name", "name", "last_modified"]


def replay(history: list[list]) -> list[tuple]:
    """Landing events of one resource's listings: its first listing, then
    every listing whose last_modified differs from the previous one."""
    events, previous, first = [], None, True
    for fetched_at, _position, package, name, last_modified in sorted(history, key=lambda h: (h[0], h[1])):
        if first or last_modified != previous:
            events.append((package, fetched_at, name, last_modified, "new" if first else "updated"))
        previous, first = last_modified, False
    return events


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (resource_id,) = key
    version, history = (state.get[0], json.loads(state.get[1])) if state.exists else (0, [])
    seen = {(h[0], h[1]) for h in history}
    for batch in batches:
        for row in batch[_FIELDS].itertuples(index=False):
            at = pd.Timestamp(row.fetched_at).isoformat()
            if (at, int(row.position)) not in seen:
                seen.add((at, int(row.position)))
                last_modified = None if pd.isna(row.last_modified) else row.last_modified
                history.append([at, int(row.position), row.package_name, row.name, last_modified])
    version += 1
    state.update((version, json.dumps(history)))
    events = replay(history)
    yield pd.DataFrame(
        {
            "package_name": [e[0] for e in events],
            "fetched_at": [pd.Timestamp(e[1]) for e in events],
            "resource_id": [resource_id] * len(events),
            "name": [e[2] for e in events],
            "last_modified": [e[3] for e in events],
            "status": [e[4] for e in events],
            "version": [version] * len(events),
        }
    )


def landing_events(polls: DataFrame) -> DataFrame:
    """Streaming landing events, versioned per resource (see module doc)."""
    ship_package(polls.sparkSession, ledgerlake)
    kept = filter_csv_resources(listed_resources(polls)).select(
        "resource_id", *_FIELDS
    )
    return kept.groupBy("resource_id").applyInPandasWithState(
        _update, EVENT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def run_listing_changes(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Process every poll file under ``source_dir`` not yet seen by the
    checkpoint, then return the current landing events."""
    polls = limit_files(spark.readStream.schema(POLL_SCHEMA), files_per_batch).parquet(source_dir)
    writer = landing_events(polls).writeStream.outputMode("update").foreachBatch(changelog_writer(sink_dir))
    run_available(writer, checkpoint, state_partitions)
    current = read_current(spark, sink_dir, ["resource_id"]).drop("version")
    return current.select("package_name", "fetched_at", "resource_id", "name", "last_modified", "status")

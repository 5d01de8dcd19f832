import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlake.operators import changes
from ledgerlake.schema import POLL_SCHEMA, STATE_SCHEMA
from ledgerlake.sources import listing


def resource(rid, name=None, url=None, last_modified="2024-01-01T00:00:00", **extra):
    r = {"resource_id": rid, "package_id": "pkg-id", "name": name or f"{rid}.csv",
         "url": url or f"https://portal.test/{rid}.csv", "format": "CSV", "size": 10, "position": 0}
    if last_modified is not ...:
        r["last_modified"] = last_modified
    r.update(extra)
    return r


def body(resources):
    return json.dumps({"success": True, "result": {"id": "pkg-id", "name": "pkg", "resources": resources}})


def polls(spark, entries):
    rows = [(p, dt.datetime(2024, m, 1), s, b) for p, m, s, b in entries]
    return spark.createDataFrame(rows, POLL_SCHEMA)


def test_verdicts(spark):
    # Made-up listing responses, one per failure the validator distinguishes.
    bodies = [
        body([resource("a")]),
        '{"result": {"resources": [{"resource_id": "a", "name": "n"',
        '{"success": false, "error": {}}',
        '{"result": {"id": "x"}}',
        '{"result": {"resources": [{"resource_id": "a", "url": "u"}]}}',
        '{"result": {"resources": []}}',
        '{"result": "text"}',
    ]
    df = polls(spark, [("p", i + 1, 200, b) for i, b in enumerate(bodies)])
    got = [(r.verdict, r.resource_count) for r in listing.validate_listing_responses(df).orderBy("fetched_at").collect()]
    assert got == [("ok", 1), ("invalid_json", None), ("no_result", None), ("no_resources", None),
                   ("bad_resource", None), ("ok", 0), ("no_result", None)]


def test_parse_keeps_text_exactly_and_positions(spark):
    df = polls(spark, [("p", 1, 500, body([resource("a", name=" A.CSV "), resource("b", last_modified=...),
                                              resource("c", last_modified=None)]))] * 2)
    rows = listing.parse_resource_listing(df).orderBy("position").collect()
    assert [(r.position, r.resource_id, r.name, r.last_modified) for r in rows] == [
        (0, "a", " A.CSV ", "2024-01-01T00:00:00"), (1, "b", "b.csv", None), (2, "c", "c.csv", None)]


def test_csv_filter_ignores_case_and_rejects_query_strings(spark):
    urls = ["https://x/a.csv", "https://x/b.CSV", "https://x/c.csv?x=1", "https://x/d.pdf", "https://x/e.Csv"]
    df = polls(spark, [("p", 1, 200, body([resource(str(i), url=u) for i, u in enumerate(urls)]))])
    kept = listing.filter_csv_resources(listing.parse_resource_listing(df))
    assert sorted(r.url for r in kept.collect()) == ["https://x/a.csv", "https://x/b.CSV", "https://x/e.Csv"]


def state(spark, items):
    rows = [(rid, "pkg-id", f"{rid}.csv", "u", "CSV", None, lm, "2024-01-01T00:00:00+00:00") for rid, lm in items]
    return spark.createDataFrame(rows, STATE_SCHEMA)


def test_classification_rules(spark):
    listed = [resource("new"), resource("same"), resource("newer", last_modified="2025"), resource("older", last_modified="2020"),
              resource("nulls", last_modified=None), resource("lost", last_modified=...), resource("case", last_modified="A")]
    df = polls(spark, [("p", 1, 200, body([])), ("p", 2, 200, body(listed))])
    st = state(spark, [("same", "2024-01-01T00:00:00"), ("newer", "2024"), ("older", "2024"), ("nulls", None),
                       ("lost", "2024"), ("case", "a"), ("gone", "2024")])
    got = {r.resource_id: r.status for r in changes.ingest_classification(df, st).collect()}
    assert got == {"new": "new", "same": "unchanged", "newer": "updated", "older": "updated", "nulls": "unchanged",
                   "lost": "updated", "case": "updated"}


def test_rejected_latest_poll_gives_no_rows(spark):
    df = polls(spark, [("p", 1, 200, body([resource("a")])), ("p", 2, 500, "oops")])
    assert changes.ingest_classification(df, state(spark, [])).count() == 0


def test_upsert_replaces_whole_items_and_rerun_is_unchanged(spark):
    listed = [resource("a"), resource("b", last_modified="2025")]
    df = polls(spark, [("p", 1, 200, body(listed))])
    st = state(spark, [("b", "2024"), ("z", "2024")])
    resources = changes.current_csv_resources(df, full=True)
    changed = changes.classify_changes(resources, st).where(F.col("status") != "unchanged")
    merged = changes.upsert_state(st, changes.stamp_retrieved(changed, "T"))
    by_id = {r.resource_id: r for r in merged.collect()}
    assert set(by_id) == {"a", "b", "z"} and by_id["b"].last_modified == "2025" and by_id["b"].retrieved_at == "T"
    again = changes.classify_changes(resources, merged)
    assert {r.status for r in again.collect()} == {"unchanged"}


def test_replay_lands_on_first_sight_and_every_change(spark):
    lm = ["1", "1", "2", "1", None, None, "3"]
    df = polls(spark, [("p", m + 1, 200, body([resource("a", last_modified=v)])) for m, v in enumerate(lm)]
               + [("p", 8, 200, "broken")])
    kept = listing.filter_csv_resources(listing.listed_resources(df))
    events = changes.landing_events(kept).orderBy("fetched_at").collect()
    assert [(e.fetched_at.month, e.last_modified, e.status) for e in events] == [
        (1, "1", "new"), (3, "2", "updated"), (4, "1", "updated"), (5, None, "updated"), (7, "3", "updated")]
    summary = changes.replay_summary(changes.landing_events(kept)).collect()[0]
    assert summary.land_count == 5 and summary.last_modified == "3"

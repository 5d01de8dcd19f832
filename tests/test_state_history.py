"""Year-end states stay the same however often the history is merged."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.session import work_dir
from ledgerlake.sinks import state_history, storage

LANDINGS = "resource_id string, package_name string, name string, url string, last_modified string, fetched_at timestamp, position int"


def _landing(resource, name, *day, position=0):
    return (resource, "ledger", name, "u", None, dt.datetime(*day, tzinfo=dt.timezone.utc), position)


def _states(spark, root):
    return sorted((r.as_of.year, r.resource_id, r.name) for r in state_history.year_end_states(spark, root).collect())


def test_merging_changes_no_row(spark):
    root = work_dir(spark, "test-history")
    rows = [
        _landing("a", "a1", 2019, 3, 1), _landing("a", "a2", 2019, 12, 31, 23, 59), _landing("a", "a3", 2022, 1, 1),
        _landing("b", "b1", 2020, 5, 1), _landing("b", "b2", 2020, 5, 1, position=1),
    ]
    state_history.store_changes(spark.createDataFrame(rows, LANDINGS), root)
    expected = [(2019, "a", "a2"), (2020, "a", "a2"), (2020, "b", "b2"), (2021, "a", "a2"), (2021, "b", "b2"), (2022, "a", "a3"), (2022, "b", "b2")]
    assert _states(spark, root) == expected
    for before in (2020, 2022, 2022):
        state_history.merge_years(spark, root, before)
        assert _states(spark, root) == expected
    assert len(storage.list_dir(spark, f"{root}/merged")) == 2
    files = [r.file for r in state_history.read_changes(spark, root).select(F.input_file_name().alias("file")).collect()]
    assert files
    assert not [f for f in files if "year=2019" in f or "year=2020" in f]
    # An interrupted merge leaves a table without its marker.
    storage.write_text(spark, f"{root}/merged/v999999999999999-broken/part-0.parquet", "half")
    state_history.store_changes(spark.createDataFrame([_landing("b", "b3", 2023, 2, 1)], LANDINGS), root)
    assert _states(spark, root) == expected + [(2023, "a", "a3"), (2023, "b", "b3")]


def test_no_changes(spark):
    root = work_dir(spark, "test-history")
    state_history.store_changes(spark.createDataFrame([], LANDINGS), root)
    state_history.merge_years(spark, root, 2020)
    assert _states(spark, root) == []

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators.spend import running_totals_by_agency
from ledgerlake.streaming import running_totals
from tests.ledger_rows import ledger, row


def test_running_totals_survive_a_restart_without_double_counting(spark, tmp_path):
    rows = [row(agency=a, amount=v) for a, v in [("1", 1.005), ("1", 2.0), (None, 3.0), ("2", None), ("1", 1.005)]]
    df = ledger(spark, rows)
    source, sink, checkpoint = str(tmp_path / "in"), str(tmp_path / "sink"), str(tmp_path / "ck")
    df.limit(2).write.parquet(f"{source}/a")
    running_totals.run_agency_running_totals(spark, f"{source}/*", sink, checkpoint)
    df.subtract(df.limit(2)).unionAll(df.where(F.col("AGENCYNBR") == "1").limit(1)).write.parquet(f"{source}/b")
    month_ago = time.time() - 30 * 86400
    for name in os.listdir(f"{source}/b"):  # restored files keep old times
        os.utime(f"{source}/b/{name}", (month_ago, month_ago))
    got = running_totals.run_agency_running_totals(spark, f"{source}/*", sink, checkpoint)
    again = running_totals.run_agency_running_totals(spark, f"{source}/*", sink, checkpoint)
    expected = {tuple(r) for r in running_totals_by_agency(df).collect()}
    assert {tuple(r) for r in got.collect()} == expected == {tuple(r) for r in again.collect()}


def poll(month, resources, status=200, day=1):
    body = json.dumps({"result": {"id": "pid", "name": "pkg", "resources": resources}}) if resources is not None else "oops"
    return ("pkg", dt.datetime(2024, month, day), status, body)


def res(rid, lm):
    return {"resource_id": rid, "name": f"{rid}.csv", "url": f"https://x/{rid}.csv", "last_modified": lm}


def as_listed(resources):
    return resources.withColumn("fetch_url", resources.url)

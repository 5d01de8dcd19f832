"""Small ledger tables built by the tests, odd rows included."""

from ledgerlake.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, SOURCE_FILE
from pyspark.sql import types as T

LOADED_SCHEMA = T.StructType(LEDGER_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])


def ledger(spark, rows):
    """Rows given as dicts of the columns that matter; the rest are null."""
    full = [tuple(r.get(c) for c in LEDGER_COLUMNS + [SOURCE_FILE]) for r in rows]
    return spark.createDataFrame(full, LOADED_SCHEMA)


def row(agency="101", name="OFFICE OF X", year="2024", period="3", amount=10.0, source="file:///raw/p/FY2024_QTR1.csv", **other):
    r = {"AGENCYNBR": agency, "AGENCYNAME": name, "FISCAL_YEAR": year, "ACCOUNTING_PERIOD": period,
         "POSTED_TOTAL_AMT": amount, SOURCE_FILE: source, "LEDGER": "ACTUALS"}
    r.update(other)
    return r

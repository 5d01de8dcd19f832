from pyspark.sql import functions as F

from ledgerlake.operators import clean
from ledgerlake.schema import HISTORICALLY_EMPTY_COLUMNS, SILVER_COLUMNS
from tests.ledger_rows import ledger, row


def test_raw_to_silver_keeps_every_row_and_the_silver_columns(spark):
    rows = [row(), row(), row(year="2023.0", PGMDESCR="x"), row(year="abc", source="file:///raw/p/qtr3.csv"), row(year=None)]
    silver = clean.raw_to_silver(ledger(spark, rows))
    assert silver.columns == SILVER_COLUMNS
    got = silver.select("FISCAL_YEAR", "EXTRACTED_QUARTER").collect()
    assert [tuple(r) for r in got] == [(2024, "1"), (2024, "1"), (2023, "1"), (None, ""), (None, "1")]
    assert dict(silver.dtypes)["FISCAL_YEAR"] == "int"


def test_drop_columns_drops_even_filled_columns(spark):
    df = clean.drop_columns(ledger(spark, [row(PGMDESCR="PROGRAM")]))
    assert not set(HISTORICALLY_EMPTY_COLUMNS) & set(df.columns)


def test_blank_to_null_is_idempotent_and_untrimmed(spark):
    df = ledger(spark, [row(name="  "), row(name=" A "), row(name=" \t")])
    once = clean.blank_to_null(df)
    twice = clean.blank_to_null(once)
    assert [r.AGENCYNAME for r in once.collect()] == [None, " A ", None]
    assert once.collect() == twice.collect()


def test_drop_all_null_columns(spark):
    df = clean.blank_to_null(ledger(spark, [row(), row(agency=" ")]))
    kept = clean.drop_all_null_columns(df).columns
    assert "AGENCYNBR" in kept and "RCAT" not in kept
    empty = df.where(F.lit(False))
    assert clean.drop_all_null_columns(empty).columns == []


def test_select_by_type(spark):
    df = ledger(spark, [row()])
    assert clean.select_by_type(df, "numeric").columns == ["POSTED_TOTAL_AMT"]
    assert "POSTED_TOTAL_AMT" not in clean.select_by_type(df, "text").columns

"""Missing codes filled from descriptions, against a plain loop."""

import os
from collections import Counter, defaultdict

import pytest

from ledgerlake.operators import codes
from ledgerlake.operators.clean import raw_to_silver
from ledgerlake.plans import star_schema
from ledgerlake.schema import SILVER_COLUMNS
from tests.ledger_rows import ledger, row


def form_of(name):
    return None if name is None else " ".join(name.split()).rstrip(".")


def plain_fill(rows):
    rows = [dict(zip(SILVER_COLUMNS, r)) | {"filled": []} for r in rows]
    for code, description in codes.PAIRS:
        counts = defaultdict(Counter)
        for r in rows:
            if form_of(r[description]) and r[code] is not None and r[code].strip():
                counts[form_of(r[description])][r[code]] += 1
        for r in rows:
            if r[code] is None or not r[code].strip():
                found = counts.get(form_of(r[description]))
                if found and found.most_common(1)[0][1] * 100 >= sum(found.values()) * 99:
                    r[code] = found.most_common(1)[0][0]
                    r["filled"].append(code)
    return sorted((tuple(r.values()) for r in rows), key=str)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_description_gives_its_code(spark):
    # Made-up agencies.
    rows = [row("1", "OFFICE  A."), row(None, "OFFICE A"), row("  ", " OFFICE A.."), row("", "office a"), row(None, None), row("", " . ")]
    rows += [row("2", "B")] * 98 + [row("3", "B"), row(None, "B"), row("4", "C")] + [row("5", "D")] * 99 + [row("6", "D"), row("", "D")]
    silver = raw_to_silver(ledger(spark, rows))
    filled = codes.fill_missing_codes(silver)
    assert collected(filled) == plain_fill(silver.collect())
    assert Counter(r.AGENCYNBR for r in filled.where("size(filled) > 0").collect()) == {"1": 2, "5": 1}
    assert codes.fill_missing_codes(filled.drop("filled")).where("size(filled) > 0").count() == 0
    assert codes.fill_missing_codes(silver.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_the_ledger_is_filled_alike(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    if not os.path.isdir(folder):
        pytest.skip("no such tables")
    silver = raw_to_silver(spark.read.parquet(f"{folder}/ledger_rows.parquet"))
    assert collected(star_schema.fill_missing_codes(spark, folder)) == plain_fill(silver.collect())

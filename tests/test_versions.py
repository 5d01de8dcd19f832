"""Reports over published versions against plain loops over the same files."""

import csv
import datetime as dt
import io
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from ledgerlake.plans import version_reports
from ledgerlake.schema import LEDGER_COLUMNS
from ledgerlake.sources import published

AMOUNT_AT, AGENCY_AT, YEAR_AT = (LEDGER_COLUMNS.index(c) for c in ("POSTED_TOTAL_AMT", "AGENCYNBR", "FISCAL_YEAR"))
SCHEMA = "version_id long, resource_id string, object_key string, url string, published_at timestamp, http_status int, content binary"
UNASSIGNED = {0x81, 0x83, 0x88, 0x90, 0x98}


def decoded(content):
    try:
        return content.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return None if UNASSIGNED & set(content) else content.decode("windows-1250")


def records_of(text):
    """Lines with an open quote are left out: what they give isn't defined."""
    records, open_lines = [], 0
    for line in re.split("\r?\n", text)[1:]:
        if not line:
            continue
        if line.count('"') % 2:
            open_lines += 1
            continue
        fields = (next(csv.reader(io.StringIO(line))) + [""] * 36)[:36]
        fields = [f or None for f in fields]
        try:
            fields[AMOUNT_AT] = None if fields[AMOUNT_AT] is None else float(fields[AMOUNT_AT])
        except ValueError:
            fields[AMOUNT_AT] = None
        records.append(tuple(fields))
    return records, open_lines


def cents(amount):
    return Decimal(0) if amount is None else Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def year_of(text):
    match = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?[0-9]+)[\x00-\x20\x7f]*", re.sub(r"\.0+\Z", "", text or ""))
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


class Plain:
    """The readable versions of a table of published files, in sequence."""

    def __init__(self, rows):
        self.readable = []
        for r in sorted(rows, key=lambda r: (r.published_at, r.version_id)):
            text = decoded(bytes(r.content)) if r.http_status == 200 and r.content is not None else None
            if text is not None:
                self.readable.append((r, *records_of(text)))
        self.sequences = defaultdict(list)
        for version in self.readable:
            self.sequences[version[0].resource_id].append(version)


def published_rows(spark, folder):
    return spark.read.parquet(f"{folder}/portal_files.parquet").collect()


def without_quotes(spark, folder, target):
    """The table with lines that hold an odd number of quotes cut out."""
    rows = []
    for r in published_rows(spark, folder):
        content = r.content
        if content is not None:
            content = b"\n".join(line for i, line in enumerate(bytes(content).split(b"\n")) if i == 0 or line.count(b'"') % 2 == 0)
        rows.append((*r[:6], content))
    os.makedirs(target)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{target}/portal_files.parquet")
    return target


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, spark, data_root, tmp_path_factory):
    source = os.path.join(data_root, request.param)
    if not os.path.isdir(source):
        pytest.skip("no such tables")
    return without_quotes(spark, source, str(tmp_path_factory.mktemp("tables") / "in"))


@pytest.fixture(scope="module")
def plain(spark, folder):
    return Plain(published_rows(spark, folder))


def collected(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_records_of_all_versions(spark, folder, plain):
    expected = sorted(((r.version_id, *record) for r, records, _ in plain.readable for record in records), key=str)
    assert collected(version_reports.load_published_files(spark, folder)) == expected
    unreadable = {r.version_id for r in version_reports.unreadable_published_files(spark, folder).collect()}
    working = {r.version_id for r in published_rows(spark, folder) if r.http_status == 200 and r.content is not None}
    assert unreadable == working - {r.version_id for r, *_ in plain.readable}


def test_restatements(spark, folder, plain):
    expected = []
    for sequence in plain.sequences.values():
        for (_, before, _), (version, after, _) in zip(sequence, sequence[1:]):
            added, removed = Counter(after) - Counter(before), Counter(before) - Counter(after)
            for agency in {record[AGENCY_AT] for record in [*added, *removed]}:
                plus, minus = ([r for r in side.elements() if r[AGENCY_AT] == agency] for side in (added, removed))
                change = sum(cents(r[AMOUNT_AT]) for r in plus) - sum(cents(r[AMOUNT_AT]) for r in minus)
                expected.append((version.version_id, agency, version.resource_id, len(plus), len(minus), Decimal(change).quantize(Decimal("0.01"))))
    assert collected(version_reports.restatement_audit(spark, folder)) == sorted(expected, key=str)


def totals(records):
    amounts = [cents(r[AMOUNT_AT]) for r in records if r[AMOUNT_AT] is not None]
    return len(records), sum(amounts) if amounts else None


def test_spend_at_every_month_end(spark, folder, plain):
    month = min(r.published_at for r, *_ in plain.readable).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    last, expected = max(r.published_at for r, *_ in plain.readable), []
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        by_year, files = defaultdict(list), Counter()
        for sequence in plain.sequences.values():
            counted = [records for version, records, _ in sequence if version.published_at < following]
            for record in counted[-1] if counted else []:
                by_year[year_of(record[YEAR_AT])].append(record)
            files.update({year_of(record[YEAR_AT]) for record in (counted[-1] if counted else [])})
        end = (following - dt.timedelta(days=1)).date()
        expected += [(end, year, files[year], *totals(records)) for year, records in by_year.items() if year is not None]
        month = following
    assert collected(version_reports.spend_as_reported_by_month(spark, folder)) == sorted(expected, key=str)


def test_double_counted_files(spark, folder, plain):
    owner = {r.object_key: (r, records) for r, records, _ in plain.readable}
    expected = []
    for key, (version, records) in owner.items():
        current = plain.sequences[version.resource_id][-1][0].object_key
        by_year = defaultdict(list)
        for record in records if current != key else []:
            by_year[year_of(record[YEAR_AT])].append(record)
        expected += [(key, year, current, *totals(rows)) for year, rows in by_year.items()]
    assert collected(version_reports.double_counted_spend(spark, folder)) == sorted(expected, key=str)


def test_history_gives_back_every_moment(spark, folder, plain):
    history = version_reports.ledger_history(spark, folder).collect()
    moments = sorted({r.published_at for r, *_ in plain.readable})
    for moment in moments[:: max(1, len(moments) // 12)]:
        then = Counter(tuple(h[:37]) for h in history if h.valid_from <= moment and (h.valid_to is None or h.valid_to > moment))
        expected = Counter()
        for resource, sequence in plain.sequences.items():
            current = [records for version, records, _ in sequence if version.published_at <= moment]
            expected.update((resource, *record) for record in (current[-1] if current else []))
        assert then == expected
    keys = [(tuple(h[:37]), h.valid_from) for h in history]
    assert all(h.valid_to is None or h.valid_to > h.valid_from for h in history) and len(keys) >= len(set(keys))


def test_same_text_in_every_encoding(spark):
    header = ",".join(LEDGER_COLUMNS)
    text = f'{header}\r\n101,"Łódź ""A"" – é",ACTUALS,2024.0\n\n102,,"",x,{",".join(["y"] * 40)}\r\n103'  # made-up rows
    at = dt.datetime(2024, 1, 1)
    contents = [text.encode("utf-8"), b"\xef\xbb\xbf" + text.encode("utf-8"), text.encode("windows-1250"), b"x\n\x81,\xc5", b"", None]
    rows = [(i, "r", "raw/p/f", "u", at, 200, c) for i, c in enumerate(contents)] + [(9, "r", "raw/p/f", "u", at, 404, contents[0])]
    load = published.load_published(spark.createDataFrame(rows, SCHEMA))
    got = defaultdict(list)
    for r in load.rows.collect():
        got[r.version_id].append(tuple(r)[1:])
    assert got[0] == got[1] == got[2] and set(got) == {0, 1, 2}
    assert [r[:4] for r in got[0]] == [("101", 'Łódź "A" – é', "ACTUALS", "2024.0"), ("102", None, None, "x"), ("103", None, None, None)]
    assert [tuple(r)[:2] for r in load.unreadable.collect()] == [(3, "raw/p/f")]

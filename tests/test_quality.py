import pytest

from ledgerlake.operators import quality
from tests.ledger_rows import ledger, row


def test_dependency_summary_counts_a_null_key_and_details_leave_it_out(spark):
    rows = [row("1", "A"), row("1", "A."), row("1", "A"), row("2", "B"), row("2", None), row(None, "X"), row(None, "Y"),
            row("3", ""), row("3", " ")]
    df = ledger(spark, rows)
    summary = {r[0]: r[1] for r in quality.dependency_summary(df, "AGENCYNBR", "AGENCYNAME").collect()}
    assert summary == {"1": 2, None: 2, "3": 2}
    details = [tuple(r) for r in quality.dependency_details(df, "AGENCYNBR", "AGENCYNAME").collect()]
    assert details == [("1", "A", 2), ("1", "A.", 1), ("3", "", 1), ("3", " ", 1)]


def test_dependency_audit_holds_for_an_all_null_description(spark):
    df = ledger(spark, [row("1", "A"), row("1", "B"), row("2", "C")])
    audit = {r.key_column: r for r in quality.dependency_audit(df).collect()}
    assert audit["AGENCYNBR"].violating_keys == 1 and audit["AGENCYNBR"].detail_rows == 2
    assert not audit["AGENCYNBR"].holds
    assert audit["ACTIVITY"].holds and audit["ACTIVITY"].violating_keys == 0


@pytest.mark.parametrize("pairs", [[("AGENCYNBR",)], [("AGENCYNBR", "AGENCYNAME", "LEDGER")], ["AGENCYNBR"], [("AGENCYNBR", "NOPE")]])
def test_dependency_audit_rejects_bad_pairs_before_scanning(spark, pairs):
    with pytest.raises(ValueError):
        quality.dependency_audit(ledger(spark, [row()]), pairs)


def test_duplicate_and_rowid_reports(spark):
    a = row(ROWID="1")
    rows = [a, a, a, row(ROWID="1", amount=5.0), row(ROWID=None), row(ROWID=None), row(ROWID="2", source="file:///raw/p/b.csv")]
    df = ledger(spark, rows)
    dup = {r.source_file: (r.duplicated_rows, r.extra_rows) for r in quality.duplicate_row_report(df).collect()}
    assert dup == {"file:///raw/p/FY2024_QTR1.csv": (2, 3)}
    reuse = [tuple(r) for r in quality.rowid_reuse_report(df).collect()]
    assert reuse == [("1", 4, 2, 1)]


def test_non_integer_values_sorted_with_null_first(spark):
    values = [" 7 ", "A12", "1.0", None, "5.1E5", "N/A", "ADJ01", "+7", "1__0", "A12"]
    df = ledger(spark, [row(DEPTID=v, ACCOUNT="1", CLASS_FLD="2") for v in values])
    got = [(r.column_name, r.rank, r.value) for r in quality.non_integer_values(df, ["DEPTID", "ACCOUNT"]).orderBy("column_name", "rank").collect()]
    assert got == [("DEPTID", 1, None), ("DEPTID", 2, "1.0"), ("DEPTID", 3, "1__0"), ("DEPTID", 4, "5.1E5"), ("DEPTID", 5, "A12")]


def test_unserved_rows_report(spark):
    rows = [row(year="2019"), row(year="2019.0"), row(year=None), row(year="x"), row(year="2024"), row(year="2051")]
    got = {(r.reason): (r.row_count, list(r.raw_values)) for r in quality.unserved_rows_report(ledger(spark, rows)).collect()}
    assert got == {"out_of_range": (3, ["2019", "2019.0", "2051"]), "null_year": (2, ["x"])}


def test_null_counts_and_schema_profile(spark):
    df = ledger(spark, [row(name=None), row(name="A")])
    counts = {r.column_name: r.null_count for r in quality.null_counts(df).collect()}
    assert counts["AGENCYNAME"] == 1 and counts["RCAT"] == 2 and counts["AGENCYNBR"] == 0
    profile = quality.schema_profile(df).collect()
    assert profile[0].position == 1 and profile[0].column_name == "AGENCYNBR" and profile[0].row_count == 2
    assert {r.column_name: r.data_type for r in profile}["POSTED_TOTAL_AMT"] == "double"


def test_data_quality_report_agrees_with_the_single_reports(spark, sf001):
    from ledgerlake.plans import ledger_reports

    report = ledger_reports.data_quality_report(spark, sf001).collect()
    nulls = {r.column_name: str(r.null_count) for r in ledger_reports.null_counts(spark, sf001).collect()}
    assert {r.column_name: r.value for r in report if r.section == "nulls"} == nulls
    audit = {r.key_column: f"{r.violating_keys}/{r.detail_rows}/{str(r.holds).lower()}" for r in ledger_reports.dependency_audit(spark, sf001).collect()}
    assert {r.column_name: r.value for r in report if r.section == "dependency"} == audit
    codes = sorted((r.column_name, f"rank {r.rank}", r.value) for r in ledger_reports.non_integer_codes(spark, sf001).collect())
    assert sorted((r.column_name, r.item, r.value) for r in report if r.section == "non_integer") == codes
    assert len([r for r in report if r.section == "type"]) == 37

from decimal import Decimal

from ledgerlake.operators import names, spend
from ledgerlake.operators.clean import raw_to_silver
from tests.ledger_rows import ledger, row


def test_standard_name_is_the_most_frequent_form_with_ties_to_the_smallest(spark):
    rows = ([row("1", "OFFICE OF X")] * 2 + [row("1", "OFFICE  OF X.")] * 2 + [row("1", "Office of X")] * 3
            + [row("2", "B")] + [row("2", "A")] + [row("3", " ")] + [row("3", None)] + [row(None, "N")])
    got = {(r.AGENCYNBR, r.AGENCYNAME): (r.row_count, r.standard_name) for r in names.standardize_agency_names(ledger(spark, rows)).collect()}
    assert got == {("1", "OFFICE OF X"): (2, "OFFICE OF X"), ("1", "OFFICE  OF X."): (2, "OFFICE OF X"),
                   ("1", "Office of X"): (3, "OFFICE OF X"), ("2", "B"): (1, "A"), ("2", "A"): (1, "A"),
                   ("3", " "): (1, None), ("3", None): (1, None)}
    dim = {r.AGENCYNBR: r for r in names.agency_dimension(ledger(spark, rows)).collect()}
    assert dim["1"].AGENCYNAME == "OFFICE OF X" and dim["1"].row_count == 7 and dim["1"].name_variants == 3
    assert dim["3"].name_variants == 1 and dim["1"].first_year == 2024


def test_fund_debits_credits_and_year_over_year(spark):
    rows = [row(amount=10.005, FUND_CODE="F"), row(amount=-2.5, FUND_CODE="F"), row(amount=None, FUND_CODE="F"),
            row(year="2023", amount=1.0, FUND_CODE="F"), row(year=None, amount=99.0)]
    silver = raw_to_silver(ledger(spark, rows))
    fund = {r.FISCAL_YEAR: (r.row_count, r.net_amt, r.debit_amt, r.credit_amt) for r in spend.spend_by_fund_year(silver).collect()}
    assert fund == {2024: (3, Decimal("7.51"), Decimal("10.01"), Decimal("-2.50")), 2023: (1, Decimal("1.00"), Decimal("1.00"), Decimal("0.00"))}
    yoy = {r.FISCAL_YEAR: (r.total_amt, r.prev_amt, r.change_amt) for r in spend.agency_spend_year_over_year(silver).collect()}
    assert yoy == {2023: (Decimal("1.00"), None, None), 2024: (Decimal("7.51"), Decimal("1.00"), Decimal("6.51"))}


def test_top_agencies_rank_ties_by_code(spark):
    rows = [row(agency=str(a), amount=None if v is None else float(v)) for a, v in [(5, 10), (4, 10), (3, 30), (2, 1), (1, None)]]
    top = [(r.rank, r.AGENCYNBR) for r in spend.top_agencies_by_spend(raw_to_silver(ledger(spark, rows)), 3).collect()]
    assert sorted(top) == [(1, "3"), (2, "4"), (3, "5")]


def test_period_gaps_and_cumulative(spark):
    rows = [row(period=str(p)) for p in (1, 2, 2, 13, 5)] + [row(period="x")]
    silver = raw_to_silver(ledger(spark, rows))
    gaps = spend.period_coverage_gaps(silver).collect()[0]
    assert list(gaps.missing_periods) == [3, 4, 6, 7, 8, 9, 10, 11, 12] and gaps.period_count == 3
    ytd = [(r.ACCOUNTING_PERIOD, r.ytd_amt) for r in spend.spend_by_period_cumulative(silver).orderBy("ACCOUNTING_PERIOD").collect()]
    assert ytd == [(1, Decimal("10.00")), (2, Decimal("30.00")), (5, Decimal("40.00")), (13, Decimal("50.00"))]


def test_late_postings(spark):
    rows = [row(year="2023", source="file:///raw/p/FY24%20QTR1.csv"), row(year="2024", source="file:///raw/p/FY24%20QTR1.csv"),
            row(year="2022", source="file:///raw/FY2020/q.csv")]
    got = [(r.file_year, r.late_rows, r.min_late_year) for r in spend.late_posting_summary(raw_to_silver(ledger(spark, rows))).collect()]
    assert got == [(2024, 1, 2023)]


def test_names_and_dimensions_work_for_any_code_pair(spark):
    rows = [row(FUND_CODE="F1", FUNDDESCR="GENERAL FUND"), row(FUND_CODE="F1", FUNDDESCR="GENERAL  FUND."),
            row(FUND_CODE="F1", FUNDDESCR="GENERAL FUND"), row(FUND_CODE=None, FUNDDESCR="X")]
    got = {(r.FUND_CODE, r.FUNDDESCR): r.standard_name for r in names.standardize_names(ledger(spark, rows), "FUND_CODE", "FUNDDESCR").collect()}
    assert got == {("F1", "GENERAL FUND"): "GENERAL FUND", ("F1", "GENERAL  FUND."): "GENERAL FUND"}
    dim = names.extract_dimension(ledger(spark, rows), "FUND_CODE", "FUNDDESCR").collect()
    assert [(r.FUND_CODE, r.FUNDDESCR, r.row_count, r.name_variants) for r in dim] == [("F1", "GENERAL FUND", 3, 2)]


def test_gold_spend_over_chosen_dimensions(spark):
    silver = raw_to_silver(ledger(spark, [row(amount=1.0, LEDGER="A"), row(amount=2.0, LEDGER="A"), row(amount=4.0, LEDGER=None)]))
    got = {r.LEDGER: (r.row_count, r.total_amt) for r in spend.gold_spend(silver, ["LEDGER"]).collect()}
    assert got == {"A": (2, Decimal("3.00")), None: (1, Decimal("4.00"))}


def test_quarter_coverage_and_period_mismatch(spark):
    from ledgerlake.operators import coverage

    objects = spark.createDataFrame(
        [("raw/p/FY2024_QTR1.csv",), ("raw/p/fy2024_qtr2.csv",), ("raw/p/FY24 QTR3 Ledger.CSV",), ("raw/p/FY2024_Annual.csv",),
         ("raw/p/_tmp_upload_1.part",), ("raw/q/none.csv",)],
        "object_key string",
    )
    got = [(r.package_name, r.fiscal_year, r.file_count, list(r.quarters), list(r.missing_quarters))
           for r in coverage.quarter_file_coverage(objects).collect()]
    assert got == [("p", 2024, 4, [1, 2, 3], [4])]
    rows = [row(period=p, source="file:///raw/p/FY2024_QTR2.csv") for p in ("4", "6", "7", "13", "x", "1", "1.0")]
    m = coverage.period_quarter_mismatch(ledger(spark, rows)).collect()[0]
    assert (m.EXTRACTED_QUARTER, m.period_rows, m.mismatched_rows, list(m.mismatched_periods)) == ("2", 5, 3, [1, 7])


def test_renames_ignore_spelling_variants_within_a_year(spark):
    rows = ([row("1", "OLD NAME", year="2021")] * 2 + [row("1", "OLD NAME.", year="2021")]
            + [row("1", "NEW NAME", year="2022")] * 3 + [row("1", "OLD NAME", year="2022")]
            + [row("2", "SAME", year="2021"), row("2", "SAME.", year="2022"), row("3", "X", year=None)])
    got = [(r.AGENCYNBR, r.name_count, [(n.fiscal_year, n.name) for n in r.names_by_year])
           for r in names.name_changes_by_year(ledger(spark, rows)).collect()]
    assert got == [("1", 2, [(2021, "OLD NAME"), (2022, "NEW NAME")])]

"""Code tables of the ledger: one standard description for each code.

All pairs of code and description are counted in one pass over the rows; what
follows works on these counts, whose number is that of the spellings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import is_blank, money_sum, name_form
from ledgerlake.operators.names import AGENCY, NAME, standard_names
from ledgerlake.schema import AMOUNT, CODE_DESCRIPTION_PAIRS, MONEY, SERVED_YEAR_MAX, SERVED_YEAR_MIN, YEAR
from ledgerlake.session import stored

#: Agency, fund, class, department and account, each with its description.
PAIRS = CODE_DESCRIPTION_PAIRS[:5]
#: A description gives a missing code if this percentage of its rows have that code.
CERTAIN = 99


def description_counts(silver: DataFrame) -> DataFrame:
    """(pair, code, description, row_count) for each of the pairs, named by its
    code column; rows without code or description count too."""
    pairs = F.array(*[F.struct(F.lit(c).alias("pair"), F.col(c).alias("code"), F.col(d).alias("description")) for c, d in PAIRS])
    return silver.select(F.inline(pairs)).groupBy("pair", "code", "description").agg(F.count(F.lit(1)).alias("row_count"))


def code_tables(counts: DataFrame) -> dict[str, DataFrame]:
    """For each code column a table of its codes with their standard descriptions,
    null where a code has none."""
    tables = {}
    for code, description in PAIRS:
        names = counts.where((F.col("pair") == code) & F.col("code").isNotNull())
        names = names.select(F.col("code").alias(AGENCY), F.col("description").alias(NAME), "row_count")
        whole = names.select(AGENCY).distinct().join(standard_names(names), AGENCY, "left")
        tables[code] = whole.select(F.col(AGENCY).alias(code), F.col("standard_name").alias(description))
    return tables


def with_descriptions(facts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``facts`` with the description of every code; a null code has none."""
    for code, table in tables.items():
        facts = facts.join(table, code, "left")
    return facts


def spending_statement(silver: DataFrame) -> DataFrame:
    """Spending of the served years with subtotals per department, agency and year.

    Rows are summed once to the finest groups and these rolled up.  ``level`` names
    a row's group; codes below it are null, and so is a null code's own.
    """
    levels = {"year": (7, None), "agency": (3, "AGENCYNBR"), "department": (1, "DEPTID"), "account": (0, "ACCOUNT")}
    codes = ["AGENCYNBR", "DEPTID", "ACCOUNT"]
    actual = silver.where(F.col(YEAR).between(SERVED_YEAR_MIN, SERVED_YEAR_MAX) & (F.col("LEDGER") == "ACTUALS"))
    finest = actual.groupBy(YEAR, *codes).agg(F.count(F.lit(1)).alias("row_count"), money_sum(AMOUNT).alias("total_amt"))
    rolled = finest.rollup(YEAR, *codes).agg(
        F.grouping_id().alias("grouping"), F.sum("row_count").alias("row_count"), F.sum("total_amt").cast(MONEY).alias("total_amt")
    )
    level, code = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, (grouping, column) in levels.items():
        level = F.when(F.col("grouping") == grouping, name).otherwise(level)
        code = F.when(F.col("grouping") == grouping, F.col(column)).otherwise(code) if column else code
    labelled = rolled.select("*", level.alias("level"), code.alias("code")).where("level is not null")
    tables = code_tables(stored(description_counts(silver), "descriptions"))
    names = None
    for name, (_, column) in levels.items():
        if column:
            table = tables[column].toDF("code", "description").withColumn("level", F.lit(name))
            names = table if names is None else names.unionByName(table)
    return labelled.join(names, ["level", "code"], "left").select(YEAR, "level", *codes, "description", "row_count", "total_amt")


def fill_missing_codes(silver: DataFrame) -> DataFrame:
    """``silver`` with missing codes taken from their descriptions, and ``filled``,
    the names of the code columns filled in a row.

    A description, spellings that differ in spacing or final periods counting as
    one, gives its code if at least 99 % of its rows that have a code have that
    one.  Codes that aren't missing never change.
    """
    missing = lambda c: F.coalesce(is_blank(c), F.lit(True))
    known = description_counts(silver).where(~missing("code")).select("pair", "code", name_form("description").alias("form"), "row_count")
    per_code = known.where("form != ''").groupBy("pair", "form", "code").agg(F.sum("row_count").alias("row_count"))
    certain = stored(
        per_code.groupBy("pair", "form")
        .agg(F.max_by("code", "row_count").alias("code"), F.max("row_count").alias("most"), F.sum("row_count").alias("whole"))
        .where(F.col("most") * 100 >= F.col("whole") * CERTAIN),
        "certain",
    )
    filled, result = [], silver
    for code, description in PAIRS:
        column = f"filled_{code}"
        given = certain.where(F.col("pair") == code).select(F.col("form").alias(f"form_{code}"), F.col("code").alias(column))
        form = F.when(missing(code), name_form(description)).alias(f"form_{code}")
        result = result.select("*", form).join(given, f"form_{code}", "left")
        filled.append(F.when(F.col(column).isNotNull(), code))
    values = {code: F.coalesce(f"filled_{code}", code).alias(code) for code, _ in PAIRS}
    return result.select(*[values.get(c, F.col(c)) for c in silver.columns], F.array_compact(F.array(*filled)).alias("filled"))

"""Column expressions shared by the jobs.  All are built-in Spark functions,
so they run inside whole-stage code generation."""

from ledgerlake.functions.codes import (
    clean_int,
    converts_like_python_int,
    extract_quarter,
    file_year,
    quarter_in_name,
    utc_month,
    utc_month_start,
)
from ledgerlake.functions.money import money, money_sum
from ledgerlake.functions.text import blank_or_null, is_blank, name_form, not_blank

"""Column lists and Spark schemas of the ledger, silver and ingest tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 36 columns of a ledger extract, in file order.  All are text except the
# posted amount.
LEDGER_COLUMNS = [
    "AGENCYNBR", "AGENCYNAME", "LEDGER", "FISCAL_YEAR", "ACCOUNTING_PERIOD",
    "FUND_CODE", "FUNDDESCR", "CLASS_FLD", "CLASSDESCR", "DEPTID", "DEPTDESCR",
    "ACCOUNT", "ACCTDESCR", "OPERATING_UNIT", "OPERUNITDESCR", "PRODUCT",
    "PRODUCTDESCR", "PROGRAM_CODE", "PGMDESCR", "BUDGET_REF", "CHARTFIELD1",
    "CF1DESCR", "CHARTFIELD2", "CF2DESCR", "PROJECT_ID", "PROJDESCR",
    "POSTED_TOTAL_AMT", "ACTIVITY", "ACTVDESCR", "RESTYPE", "RESDESCR", "RCAT",
    "RCATDESCR", "RSUBCAT", "RSUBCATDESCR", "ROWID",
]

AMOUNT = "POSTED_TOTAL_AMT"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c == AMOUNT else T.StringType(), True)
        for c in LEDGER_COLUMNS
    ]
)

# Loaded ledger rows carry the URI of the file they came from.
SOURCE_FILE = "source_file"
LOADED_COLUMNS = LEDGER_COLUMNS + [SOURCE_FILE]

# Columns that were empty in every historical extract; the silver build drops
# them unconditionally, and the dropped-column manifest lists them in this order.
HISTORICALLY_EMPTY_COLUMNS = [
    "PGMDESCR", "OPERUNITDESCR", "RSUBCATDESCR", "RSUBCAT", "RCATDESCR", "RCAT",
    "RESDESCR", "RESTYPE", "ACTVDESCR", "CF1DESCR", "CF2DESCR", "PROJDESCR",
    "PRODUCTDESCR",
]

QUARTER = "EXTRACTED_QUARTER"
SILVER_COLUMNS = [
    c for c in LEDGER_COLUMNS if c not in HISTORICALLY_EMPTY_COLUMNS
] + [SOURCE_FILE, QUARTER]
YEAR = "FISCAL_YEAR"
PERIOD = "ACCOUNTING_PERIOD"

# Code and description pairs whose one-to-one mapping the quality audit tests.
CODE_DESCRIPTION_PAIRS = [
    ("AGENCYNBR", "AGENCYNAME"),
    ("FUND_CODE", "FUNDDESCR"),
    ("CLASS_FLD", "CLASSDESCR"),
    ("DEPTID", "DEPTDESCR"),
    ("ACCOUNT", "ACCTDESCR"),
    ("OPERATING_UNIT", "OPERUNITDESCR"),
    ("ACTIVITY", "ACTVDESCR"),
]

# Code columns whose values are expected to be integers.
INTEGER_CODE_COLUMNS = ["CLASS_FLD", "DEPTID", "ACCOUNT"]

# Fiscal years the served table exposes.
SERVED_YEAR_MIN = 2020
SERVED_YEAR_MAX = 2050

# Money is kept as double in storage and summed as a two-decimal decimal so that
# totals do not depend on summation order.
MONEY = T.DecimalType(18, 2)

# Raw lines of landed files.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.BinaryType(), True),
    ]
)

# Polls of a package's listing endpoint.
POLL_SCHEMA = T.StructType(
    [
        T.StructField("package_name", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("http_status", T.IntegerType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# A listed resource as the portal returns it.  Only resource_id, name, url and
# last_modified drive ingest; the rest is stored in the state item.
RESOURCE_SCHEMA = T.StructType(
    [
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("package_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("format", T.StringType(), True),
        T.StructField("mimetype", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("created", T.StringType(), True),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("description", T.StringType(), True),
        T.StructField("datastore_active", T.BooleanType(), True),
        T.StructField("last_modified", T.StringType(), True),
    ]
)

# Stored ingest state: one item per resource_id.
STATE_COLUMNS = [
    "resource_id", "package_id", "name", "url", "format", "size",
    "last_modified", "retrieved_at",
]
STATE_SCHEMA = T.StructType(
    [
        T.StructField("resource_id", T.StringType(), True),
        T.StructField("package_id", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("format", T.StringType(), True),
        T.StructField("size", T.LongType(), True),
        T.StructField("last_modified", T.StringType(), True),
        T.StructField("retrieved_at", T.StringType(), True),
    ]
)

# Snapshots written by the ingest keep the whole listed resource: fields
# beyond the stored columns go into this map (text values).
LISTED_EXTRA = "listed"
LISTED_EXTRA_FIELDS = ["mimetype", "created", "position", "description", "datastore_active"]
SNAPSHOT_SCHEMA = T.StructType(
    STATE_SCHEMA.fields + [T.StructField(LISTED_EXTRA, T.MapType(T.StringType(), T.StringType()), True)]
)

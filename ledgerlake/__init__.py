"""Spark jobs for a general ledger published as quarterly CSV files.

The package polls a portal's resource listings, lands new or changed files,
cleans the ledger into fiscal-year-partitioned Parquet ("silver"), profiles
data quality and serves silver through Spark SQL.  Every job is expressed as
DataFrame or SQL operations so that Spark plans, partitions and shuffles the
work; Python runs on executors only for byte copying and a few stateful
streaming steps.
"""

__version__ = "0.1.0"

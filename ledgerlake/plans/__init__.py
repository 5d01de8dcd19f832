"""Jobs over a folder of input tables.

Each public function takes ``(spark, tables_dir)``, reads the tables it needs
from ``<tables_dir>/<table>.parquet`` and returns a DataFrame; jobs that write
(silver, results, state) put their output under the session's shared
checkpoint folder and return what they wrote, read back.
"""

"""Whole jobs over stored tables.

Every job is a function ``job(spark, tables_dir, **params)`` that reads the tables it
needs from ``tables_dir`` (``<tables_dir>/<name>.parquet``) and returns a DataFrame.
Jobs that write (deduplicated records, quarantine, rebuilt cells, commit logs) write into
a fresh folder under the session's checkpoint folder and return what they wrote, read
back. Where a job's result can be stated in SQL, the module holds that statement as a
constant named ``<JOB>_SQL``, written for DuckDB over the same tables; the tests compare
the two.
"""

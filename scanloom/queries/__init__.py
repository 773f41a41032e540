"""Predefined queries over a service's data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output do so under the session's shared folder and return the written data. Those that split, render
or run OCR use stub backends unless documented otherwise; to use your own, pass them to the jobs in `scanloom.plans`.

Where a query can be expressed in DuckDB, the adjacent `<NAME>_SQL` holds the equivalent SQL, over views named after
the tables.
"""

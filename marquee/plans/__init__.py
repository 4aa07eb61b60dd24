"""The named queries and end-to-end jobs.

Every query is a function ``(spark, folder) -> DataFrame`` over the Parquet tables in
``folder``; the jobs take input and output paths. Where SQL can state what a query
returns, the module holds that SQL (DuckDB dialect) beside the query as a constant
ending in ``_SQL``; the tests compare the two.
"""

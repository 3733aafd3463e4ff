"""Built-in plans: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` contains the input tables (see ``rowtide.sources.tables``). Plans that write tables or
run a stream use a new directory under ``spark.checkpoint.dir`` and return the persisted output.
Each ``*_sql`` module defines DuckDB reference queries for the corresponding plan module, which the
tests use to compute expected results.
"""

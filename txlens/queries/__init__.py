"""Entry points that run each report and job with default settings, given ``(spark, data_dir)``.

``data_dir`` contains the input tables as ``<name>.parquet``. Queries that persist output write to a
new folder under ``spark.checkpoint.dir``. Queries expressible in SQL have an adjacent ``*_SQL`` constant
with the equivalent DuckDB query, and the tests compare the two results.
"""

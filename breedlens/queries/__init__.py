"""Entry points exposing each job and report as a function of (spark, data_dir) with default settings.

``data_dir`` holds the input tables listed in ``schemas.INPUT_SCHEMAS``. Queries that publish output
write to a new workspace under ``spark.checkpoint.dir``. The ``*_SQL`` constants are equivalent
DuckDB queries, which the tests use to verify each query's results.
"""

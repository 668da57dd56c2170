"""Named analyses. Each is a function ``(spark, table_dir) -> DataFrame`` that
reads the tables it needs from ``table_dir`` and returns its result lazily.

Where an analysis can be stated in SQL, the module also holds that SQL as a
constant (DuckDB dialect, over views named after the tables); the tests run
both and compare.
"""

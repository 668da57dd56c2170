"""velomon: bike-share, door-action and sensor analytics as Spark jobs.

Every job is a plain ``DataFrame -> DataFrame`` transformation built from
Spark SQL and DataFrame operations, so Catalyst plans it and the same code
runs on a laptop (``local[*]``) or a large cluster. Streams reuse the batch
transformations through Structured Streaming.

Subpackages
-----------
sources    readers and writers: parquet tables, fixed-schema CSV/JSON, file streams
functions  column expressions (date typing, sensor rules, great-circle distance)
           and SQL functions registered by name
operators  reusable transformations (typing, enrichment, cleaning, aggregation)
plans      the named analyses, each a function of ``(spark, table_dir)``
streaming  Structured Streaming jobs over door actions and sensor readings
"""

__all__ = ["session", "schemas"]

"""File stream sources: new files in a folder become micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Bytes of a table's files that one micro-batch takes: a table cut into many small files makes few batches.
BATCH_BYTES = 256 * 1024 * 1024


def file_stream(spark: SparkSession, path: str, fmt: str, schema: str,
                max_files_per_trigger: int | None = 1, glob: str | None = None,
                header: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Watch ``path`` and read each arriving file with a fixed schema.

    ``fmt`` is ``json``, ``csv`` (headerless unless ``header``) or ``parquet``.
    ``max_files_per_trigger`` bounds the work of one micro-batch; ``glob``
    restricts which file names in the folder belong to the stream; ``options``
    are passed to the format's reader.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "csv":
        reader = reader.option("header", str(header).lower()).option("sep", ",")
    if options:
        reader = reader.options(**options)
    return reader.format(fmt).load(path)


def table_stream(spark: SparkSession, table_dir: str, name: str, schema: str,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the parquet table ``name`` of a data folder.

    A micro-batch takes files of about ``batch_bytes`` together. Jobs that renew their whole result after every
    batch thus do so once per volume of input, not once per file.

    The table may be one parquet file or a folder of part files. The path is
    given as a glob that matches exactly ``NAME.parquet`` (the last letter as
    a one-character class), which the file source accepts in both cases; a
    plain path to a single file is not a valid stream source.
    """
    return file_stream(spark, f"{table_dir.rstrip('/')}/{name}.parque[t]", "parquet", schema,
                       max_files_per_trigger=None, options={"maxBytesPerTrigger": str(batch_bytes)})

"""Text file formats: fixed-schema CSV and JSON lines, in and out.

CSV written here round-trips exactly: null is written as a marker, the empty
string as a quoted empty field, outer white space is kept, quotes are doubled
and values holding line breaks are quoted and read back whole. A text that looks
like the null marker gets one more backslash when written and loses it when read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Marker for null in CSV written by these jobs (the usual "\N" of text dumps).
CSV_NULL = "\\N"
# Rows of one published file: compressed files and those with quoted line breaks can't be split.
ROWS_PER_FILE = 1_000_000

_LOSSLESS_CSV = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    # Without it, the parser guesses the separator from the first line break it
    # meets, which may lie inside a value.
    "lineSep": "\n",
}


def _rewrite_texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    return df.withColumns({c: F.regexp_replace(F.col(f"`{c}`"), pattern, replacement) for c in texts})


def mark_null_like_texts(df: DataFrame) -> DataFrame:
    """Add a backslash to texts made of backslashes and an N, so none reads as null."""
    return _rewrite_texts(df, r"^(\\+N)\z", r"\\$1")


def restore_null_like_texts(df: DataFrame) -> DataFrame:
    """Undo :func:`mark_null_like_texts` on rows read back."""
    return _rewrite_texts(df, r"^\\(\\+N)\z", "$1")


def new_run_id() -> str:
    """An id that sorts by when it was made."""
    return f"r{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True,
             sep: str = ",") -> DataFrame:
    """Read comma-separated text with a fixed schema bound by position.

    The header line, when present, is skipped rather than used for names, so
    a file whose header says ``Trip ID`` still yields column ``id``.
    """
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("enforceSchema", "true")
            .option("sep", sep)
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_csv_new(df: DataFrame, path: str) -> None:
    """Write headerless CSV that reads back exactly; fail if ``path`` exists."""
    mark_null_like_texts(df).write.mode("errorifexists").options(**_LOSSLESS_CSV).csv(path)


def exact_csv_read_options() -> dict[str, str]:
    """Options that read back CSV written by :func:`write_csv_new` exactly."""
    opts = dict(_LOSSLESS_CSV)
    opts["emptyValue"] = ""
    opts["header"] = "false"
    # Quoted values may span lines; each file is then read by one task, and
    # the writers here produce one file per task anyway.
    opts["multiLine"] = "true"
    return opts


def read_csv_exact(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV written by :func:`write_csv_new` or :func:`write_csv_per_key`."""
    return restore_null_like_texts(spark.read.schema(schema).options(**exact_csv_read_options()).csv(path))


def write_csv_per_key(df: DataFrame, key: str, path: str, dir_column: str | None = None,
                      partitions: int | None = None, mode: str = "errorifexists") -> None:
    """Split a table into one CSV folder per value of ``key``.

    Rows stay whole: the folder is named by a copy of the key (``dir_column``),
    so the files still hold every column, and a null key gets its own folder.

    Rows are range-partitioned on (key, position of the row in the input):
    Spark samples the data to choose the boundaries, so a key holding a third
    of all rows - repeated copies included, since positions differ - is cut
    into as many similar-sized partitions as its volume needs, while small keys
    share a partition. Each folder gets few files and no task gets a hot key
    whole.
    """
    dir_column = dir_column or f"dir_{key}"
    keyed = mark_null_like_texts(df).withColumn(dir_column, F.col(key)).withColumn("_pos", F.monotonically_increasing_id())
    spread = (keyed.repartitionByRange(partitions, F.col(dir_column), F.col("_pos")) if partitions
              else keyed.repartitionByRange(F.col(dir_column), F.col("_pos")))
    (spread.drop("_pos").write.mode(mode).options(**_LOSSLESS_CSV).option("maxRecordsPerFile", ROWS_PER_FILE)
     .partitionBy(dir_column).csv(path))


def replace_json(df: DataFrame, path: str) -> None:
    """Write JSON lines to the folder ``path`` in place of the export that this function wrote there before.

    Any reader of the folder finds the files of one export. The new one is written aside first, so the
    old one stays if that fails; then files are moved, during which readers may miss some. Nothing is
    deleted: files of earlier exports go to folders whose names start with an underscore, which readers skip.
    A folder with files from elsewhere is refused. Files are compressed, as names and column labels repeat in every
    line, and hold a bounded number of rows, as a compressed file is read by one task.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), new_run_id()
    at = spark._jvm.org.apache.hadoop.fs.Path
    files = at(path).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    listed = [s.getPath().getName() for s in files.listStatus(at(path))] if files.exists(at(path)) else []
    shown = [name for name in listed if not name.startswith(("_", "."))]
    if shown and not any(name.startswith("_export-") for name in listed):
        raise FileExistsError(f"{path} holds files that are no export of this job")
    (df.write.mode("errorifexists").option("compression", "gzip").option("maxRecordsPerFile", ROWS_PER_FILE)
     .json(f"{path}/_export-{run}"))
    fresh = [s.getPath().getName() for s in files.listStatus(at(f"{path}/_export-{run}"))]
    files.mkdirs(at(f"{path}/_replaced-{run}"))
    moves = [(f"{path}/{name}", f"{path}/_replaced-{run}/{name}") for name in shown]
    moves += [(f"{path}/_export-{run}/{name}", f"{path}/{name}") for name in fresh if not name.startswith(("_", "."))]
    for source, target in moves:
        if not files.rename(at(source), at(target)):
            raise OSError(f"could not move {source} to {target}")


def read_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON lines; with no schema, Spark infers one from the files.

    Inferred integers come back as bigint and timestamps as text.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

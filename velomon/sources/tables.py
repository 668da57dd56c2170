"""Reading the named parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(table_dir: str, name: str) -> str:
    """Location of table ``name`` (one parquet file or folder) inside ``table_dir``."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(table_dir, name))


def conform(df: DataFrame, schema: str | StructType, by: str = "position") -> DataFrame:
    """View ``df`` as a record type.

    ``by="position"``: column ``i`` of ``df`` becomes field ``i`` of ``schema``
    (name and type), the way a headered CSV file is bound to a fixed schema;
    casts use ``try_cast`` so a value that does not fit becomes null instead of
    failing the job. ``by="name"``: fields are matched by name, reordered and
    cast to the schema (``DataFrame.to``); a nullable field the table lacks
    comes out as null.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    if by == "name":
        return df.to(st)
    if by != "position":
        raise ValueError("by must be 'position' or 'name'")
    if len(df.columns) < len(st.fields):
        raise ValueError(f"table has {len(df.columns)} columns, schema needs {len(st.fields)}")
    cols = []
    for src, field in zip(df.columns, st.fields):
        c = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)

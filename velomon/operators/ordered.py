"""One ordered scan over a whole table, spread over tasks.

Rows are range-partitioned by their order once and written to the shared folder, so each row has a
fixed chunk and chunks follow one another. Windows then work inside a chunk, and one row per chunk
carries what the next ones need. Boundaries are drawn from a sample of the rows, so a key that holds a
third of them is cut into as many chunks as its volume needs. Rows that are equal in the
whole order share a chunk; combine copies first.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomon.session import run_dir


class OrderedRows(NamedTuple):
    """Rows with the number of their ``chunk``, and the columns that order them."""

    rows: DataFrame
    order: tuple[str, ...]

    def with_columns(self, **columns: Column) -> OrderedRows:
        return self._replace(rows=self.rows.withColumns(columns))


def order_rows(df: DataFrame, *order: str, chunks: int | None = None) -> OrderedRows:
    """Write ``df`` in order, in about ``chunks`` parts (by default the session's shuffle partitions)."""
    spread = df.repartitionByRange(chunks, *order) if chunks else df.repartitionByRange(*order)
    path = run_dir(df.sparkSession, "ordered")
    spread.withColumn("chunk", F.spark_partition_id()).write.parquet(path)
    return OrderedRows(df.sparkSession.read.parquet(path), order)


def _join_carried(table: OrderedRows, value: Column) -> DataFrame:
    """The rows with ``carried``: the last ``value`` that isn't null in any earlier chunk.

    The joined side has one row per chunk, a few thousand at most, so it can be broadcast and
    ordered in one task.
    """
    last = table.rows.groupBy("chunk").agg(
        F.max_by(value, F.when(value.isNotNull(), F.struct(*table.order))).alias("last"))
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("chunk", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    return table.rows.join(F.broadcast(carried), "chunk")


def with_previous(table: OrderedRows, name: str, *columns: str) -> OrderedRows:
    """Add ``name``: a struct of ``columns`` of the row before, whatever its key; null for the very first row."""
    value = F.struct(*columns)
    in_chunk = Window.partitionBy("chunk").orderBy(*table.order)
    rows = _join_carried(table, value).withColumn(name, F.coalesce(F.lag(value).over(in_chunk), F.col("carried")))
    return table._replace(rows=rows.drop("carried"))


def with_latest(table: OrderedRows, name: str, value: Column) -> OrderedRows:
    """Add ``name``: the last ``value`` that isn't null, of this row or any before it."""
    so_far = Window.partitionBy("chunk").orderBy(*table.order).rowsBetween(Window.unboundedPreceding, 0)
    rows = _join_carried(table, value).withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(so_far), F.col("carried")))
    return table._replace(rows=rows.drop("carried"))


def with_total(table: OrderedRows, name: str, value: Column) -> OrderedRows:
    """Add ``name``: the sum of ``value`` over this row and all before it, whatever their key."""
    so_far = Window.partitionBy("chunk").orderBy(*table.order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = table.rows.groupBy("chunk").agg(F.sum(value).alias("sum"))
    carried = sums.select("chunk", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("carried"))
    rows = table.rows.join(F.broadcast(carried), "chunk").withColumn(name, F.sum(value).over(so_far) + F.col("carried"))
    return table._replace(rows=rows.drop("carried"))

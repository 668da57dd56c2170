"""Approximate nearest neighbours by shifted space-filling curves.

Each curve projects the unit vectors on a few random directions, lays a randomly shifted grid over
them and orders its cells along a Hilbert curve. Spark range-partitions each ordering, so vectors
that are close in a projection are rows close together. A query is compared with the rows around
it on every curve, and the best of all curves are ranked again by the exact cosine.

Equal vectors are one row with their smallest ids, which are all that a ranking can name, so any
number of copies takes one place on a curve. The more vectors there are, the more of them lie
between two neighbours on a curve, so windows widen with the table to keep the recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.llm.hilbert import hilbert_positions
from velomon.session import run_dir
from velomon.sources.tables import read_table

CURVES = 32
#: Rows of a window on tables of up to ``WINDOW_VECTORS``, and the power of the size by which it grows.
WINDOW, WINDOW_VECTORS, WINDOW_GROWTH = 384, 50_000, 0.85
#: Directions of a curve's projection, and bits of its grid in each.
DIRECTIONS, BITS = 8, 3
#: Candidates that a window and a query keep beyond the neighbours asked for.
SPARE = 4
#: Rows that a task of an ordering holds, and windows at least.
TASK_ROWS, TASK_WINDOWS = 40_000, 8
#: Scores that are held at once.
SCORES = 1 << 23
#: Scores of candidates count as equal if they are within one over this, since they are rounded; smaller ids go first then.
SAME_SCORE = 1_000_000

_PLACED = "id long, asked boolean, unit binary, curve int, key long"
_FOUND = "query long, found long, score float, seam int, curve int, side int, id long, asked boolean, unit binary"


def window_rows(vectors: int) -> int:
    """Rows of a window that keep nine in ten true neighbours of evenly spread 64-dimensional vectors."""
    return math.ceil(WINDOW * max(1.0, vectors / WINDOW_VECTORS) ** WINDOW_GROWTH)


def _curve_keys(unit: np.ndarray, curve: int) -> np.ndarray:
    n_dims = unit.shape[1]
    random = np.random.default_rng([n_dims, curve])
    m = min(DIRECTIONS, n_dims)
    directions = np.linalg.qr(random.normal(size=(n_dims, m)))[0]
    spread = unit @ directions * math.sqrt(n_dims)
    even = 0.5 * (1 + np.tanh(0.7978845608 * (spread + 0.044715 * spread ** 3)))
    step = 2.0 ** -BITS
    cells = np.minimum((even + random.random(m) * step) / (1 + step) * 2 ** BITS, 2 ** BITS - 1)
    return hilbert_positions(cells.astype(np.int64), BITS).view(np.int64)


def _place(curves: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.column("vector").value_lengths().to_numpy()
            for n_dims in np.unique(width):
                rows = batch.filter(pa.array(width == n_dims))
                vectors = rows.column("vector").flatten().to_numpy().reshape(-1, n_dims).astype(np.float64)
                vectors /= np.abs(vectors).max(1, keepdims=True)
                unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
                packed = pa.array([x.tobytes() for x in unit], pa.binary())
                for curve in range(curves):
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id"), rows.column("asked"), packed, pa.array(np.full(len(unit), n_dims * curves + curve, np.int32)), pa.array(_curve_keys(unit, curve))],
                        ["id", "asked", "unit", "curve", "key"])
    return place


def _best(query_ids, query_units, ids, units, keep: int) -> pa.RecordBatch:
    """The ``keep`` most similar other rows of each query, with their scores."""
    order = np.argsort(ids)
    ids, units = ids[order], units[order]
    scores = query_units @ units.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    keep = min(keep, len(ids))
    # One number per candidate: how far its score is from the best possible, then its place by id.
    far = np.rint((2 - np.maximum(scores, -2)) * SAME_SCORE).astype(np.int64) << 32
    top = np.argpartition(far + np.arange(len(ids)), keep - 1, axis=1)[:, :keep]
    score = np.take_along_axis(scores, top, 1).reshape(-1)
    query, found, real = np.repeat(query_ids, keep), ids[top].reshape(-1), score > -np.inf
    n = int(real.sum())
    return pa.RecordBatch.from_arrays(
        [pa.array(query[real]), pa.array(found[real]), pa.array(score[real]), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.binary())],
        ["query", "found", "score", "seam", "curve", "side", "id", "asked", "unit"])


def _compare(query_ids, query_units, ids, units, keep: int) -> Iterator[pa.RecordBatch]:
    step = max(1, SCORES // len(ids))
    for at in range(0, len(query_ids), step):
        yield _best(query_ids[at:at + step], query_units[at:at + step], ids, units, keep)


def _units(column) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.float32).reshape(len(values), -1)


def _search(window: int, keep: int):
    """Compare queries with the rows around them; rows at a task's ends go on to meet the next task's."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches([b for b in batches if b.num_rows] or [pa.RecordBatch.from_pylist([], pa.schema([("curve", pa.int32())]))])
        part = TaskContext.get().partitionId()
        curve = table.column("curve").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(curve)) + 1).tolist(), len(curve)]
        for begin, end in zip(cuts, cuts[1:]) if len(curve) else ():
            rows = table.slice(begin, end - begin)
            ids, asked, units = rows.column("id").to_numpy(), rows.column("asked").to_numpy(), _units(rows.column("unit"))
            for at in range(0, len(ids), window):
                query = at + np.flatnonzero(asked[at:at + window])
                near = slice(max(0, at - window), at + 2 * window)
                yield from _compare(ids[query], units[query], ids[near], units[near], keep)
            for side, seam, edge in ((0, part, slice(max(0, len(ids) - window), len(ids))), (1, part - 1, slice(0, window))):
                if (end == len(curve)) if side == 0 else (begin == 0):
                    held = rows.slice(edge.start, edge.stop - edge.start)
                    n, fill = held.num_rows, lambda v, n=held.num_rows: pa.array(np.full(n, v, np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float32()), fill(seam), fill(curve[begin]), fill(side),
                         *(held.column(c).combine_chunks() for c in ("id", "asked", "unit"))],
                        ["query", "found", "score", "seam", "curve", "side", "id", "asked", "unit"])
    return search


def _across(keep: int):
    def across(rows: pa.Table) -> pa.Table:
        side, asked = rows.column("side").to_numpy(), rows.column("asked").to_numpy()
        ids, units = rows.column("id").to_numpy(), _units(rows.column("unit"))
        found = [x for a in (0, 1) if (side != a).any()
                 for x in _compare(ids[(side == a) & asked], units[(side == a) & asked], ids[side != a], units[side != a], keep)]
        schema = pa.schema([("query", pa.int64()), ("found", pa.int64()), ("score", pa.float32())])
        return pa.Table.from_batches([x.select(["query", "found", "score"]) for x in found], schema)
    return across


def nearest(vectors: DataFrame, is_query: Column, k: int, curves: int = CURVES, window: int | None = None) -> DataFrame:
    """The ``k`` vectors found nearest to each query by cosine, itself left out.

    ``vectors`` has ``vec_id long, embedding array<float>``; other columns are ignored. Queries are the
    rows where ``is_query`` holds, candidates all rows. Returns ``query_id, rank, vec_id, score``, the
    nearest first and equal scores by smaller id. Vectors that are null, empty or zero or hold a
    null or a non-finite number take no part. Vectors of different lengths never meet. A query with
    fewer than ``k`` candidates in its windows gets those. Windows have ``window`` rows, by default as
    many as the number of distinct vectors asks for.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "nearest")
    valid = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asked")).where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))
    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    queries = valid.where("asked").select("vec_id", "vector")
    (valid.withColumn("place", first).where(F.col("place") <= k + 1)
     .groupBy("vector").agg(F.min("vec_id").alias("id"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
     .join(queries.select("vector").distinct().withColumn("asked", F.lit(True)), "vector", "left")
     .withColumn("asked", F.col("asked").isNotNull()).write.parquet(f"{folder}/vectors"))
    known = spark.read.parquet(f"{folder}/vectors")

    n_vectors = known.count()
    window = window or window_rows(n_vectors)
    tasks = n_vectors * curves // max(TASK_ROWS, TASK_WINDOWS * window) + 1
    keep = k + SPARE
    (known.select("id", "asked", "vector").mapInArrow(_place(curves), _PLACED)
     .repartitionByRange(tasks, "curve", "key", "id").sortWithinPartitions("curve", "key", "id")
     .mapInArrow(_search(window, keep), _FOUND).write.parquet(f"{folder}/found"))
    found = spark.read.parquet(f"{folder}/found")
    seams = (found.where("seam is not null").select("seam", "curve", "side", "id", "asked", "unit")
             .groupBy("seam", "curve").applyInArrow(_across(keep), "query long, found long, score float"))
    pairs = found.where("seam is null").select("query", "found", "score").union(seams).groupBy("query", "found").agg(F.max("score").alias("score"))
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(F.round(F.col("score") * SAME_SCORE)), "found"))
    pairs = (pairs.withColumn("place", best).where(F.col("place") <= keep).select("query", "found")
             .union(known.where("asked").select("id", "id")))

    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    scored = (pairs.join(known.select(F.col("id").alias("query"), F.col("vector").alias("q")), "query")
              .join(known.select(F.col("id").alias("found"), "vector", "ids"), "found")
              .select("query", "ids", (dot("q", "vector") / (F.sqrt(dot("q", "q")) * F.sqrt(dot("vector", "vector")))).alias("score")))
    ranked = (scored.select("query", "score", F.explode("ids").alias("vec_id"))
              .groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("near")))
    answers = (queries.join(known.select("vector", F.col("id").alias("query")), "vector").join(ranked, "query")
               .withColumn("own", F.col("vec_id")).select("own", F.slice(F.filter("near", lambda x: x.vec_id != F.col("own")), 1, k).alias("near")))
    return (answers.select(F.col("own").alias("query_id"), F.posexplode("near").alias("rank", "hit"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The five nearest of every fiftieth embedding."""
    return nearest(read_table(spark, table_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)

"""Compression of vectors to short codes, with a dictionary of values per dimension.

Components become integers, and a vector is cut into equal parts. Each part position has a codebook,
refined in rounds: every part goes to its nearest entry, then each entry moves to the mean of its parts.

Vectors are stored in blocks. A block keeps the distinct integers of each dimension and, for each vector,
their places in that dictionary. A round tabulates the squared difference of every distinct integer to
all entries once; the distance of a part is then gathered from the tables and added up. Only sums
per entry leave a task, so a round moves a few kilobytes however many vectors there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from velomon.operators.joins import sized_broadcast
from velomon.session import run_dir
from velomon.sources.tables import read_table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are cut to multiples of one over this.
SCALE = 4096
#: Vectors of a block; at most 65,536, so that two bytes hold a place in its dictionaries.
BLOCK_ROWS = 32_768


class Codes(NamedTuple):
    """``vectors`` has ``vec_id, label, code, error``; ``codebooks`` has a row per part, entry and position."""

    vectors: DataFrame
    codebooks: np.ndarray


class _Block(NamedTuple):
    """``values`` has each dimension's distinct integers one after another, ``places`` a row per dimension."""

    values: list[np.ndarray]
    places: np.ndarray


def _vector_size(vectors: DataFrame, parts: int) -> int:
    """The commonest number of components that can be cut into equal parts, the smallest of equals; 0 if there is none."""
    sizes = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().where(F.col("size") % parts == 0)
    first = sizes.orderBy(F.desc("count"), "size").first()
    return first["size"] if first else 0


def _whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be compressed, and their components as integers.

    A vector takes part if it has the given size, all components are finite, and squared distances fit 64 bits.
    """
    length = column.value_lengths().fill_null(0).to_numpy()
    row = np.flatnonzero(length == size)
    x = column.take(pa.array(row)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    limit = 2.0 ** ((62 - int(np.ceil(np.log2(size)))) // 2 - 1)
    with np.errstate(invalid="ignore", over="ignore"):
        x = np.floor(SCALE * x)
        whole = (np.abs(x) < limit).all(1)
    return row[whole], x[whole].astype(np.int64)


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    label = vectors.schema["label"].dataType
    schema = (StructType().add("ids", ArrayType(LongType())).add("labels", ArrayType(label))
              .add("values", ArrayType(LongType())).add("sizes", ArrayType(IntegerType())).add("places", "binary"))

    def encode(ids: list[pa.Array], labels: list[pa.Array], x: np.ndarray) -> pa.RecordBatch:
        found = [np.unique(column, return_inverse=True) for column in x.T]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.RecordBatch.from_arrays(
            [one(pa.concat_arrays(ids)), one(pa.concat_arrays(labels)), one(pa.array(np.concatenate([v for v, _ in found]))),
             one(pa.array([len(v) for v, _ in found], pa.int32())), pa.array([np.array([p for _, p in found]).astype(np.uint16).tobytes()], pa.binary())],
            schema.names)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, labels, numbers, held = [], [], [], 0
        for whole_batch in batches:
            for begin in range(0, whole_batch.num_rows, BLOCK_ROWS):
                batch = whole_batch.slice(begin, BLOCK_ROWS)
                row, x = _whole_numbers(batch.column("vector"), size)
                if held and held + len(row) > BLOCK_ROWS:
                    yield encode(ids, labels, np.concatenate(numbers))
                    ids, labels, numbers, held = [], [], [], 0
                if len(row):
                    ids.append(batch.column("vec_id").take(pa.array(row)))
                    labels.append(batch.column("label").take(pa.array(row)))
                    numbers.append(x)
                    held += len(row)
        if held:
            yield encode(ids, labels, np.concatenate(numbers))

    return vectors.select("vec_id", "label", "vector").mapInArrow(gather, schema)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array, _Block]]:
    for batch in batches:
        for k in range(batch.num_rows):
            one = batch.slice(k, 1)
            ids, labels, values, sizes = (one.column(name).flatten() for name in ("ids", "labels", "values", "sizes"))
            ends = np.cumsum(sizes.to_numpy())
            places = np.frombuffer(one.column("places")[0].as_buffer(), np.uint16).reshape(len(ends), -1)
            yield ids, labels, _Block(np.split(values.to_numpy(), ends[:-1]), places)


def _nearest(block: _Block, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry, the first of equals, and its squared distance; a row per part."""
    parts, entries, width = codebooks.shape
    entry, distance = [], []
    for part in range(parts):
        total = np.zeros((block.places.shape[1], entries), np.int64)
        for at in range(width):
            dimension = part * width + at
            table = (block.values[dimension][:, None] - codebooks[part, :, at]) ** 2
            total += table[block.places[dimension]]
        entry.append(total.argmin(1))
        distance.append(total.min(1))
    return np.array(entry), np.array(distance)


def _means(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round; entries that no part is nearest to stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for _, _, block in _read_blocks(batches):
            for part, entry in enumerate(_nearest(block, codebooks)[0]):
                slot = part * entries + entry
                count += np.bincount(slot, minlength=len(count))
                for at in range(width):
                    value = block.values[part * width + at][block.places[part * width + at]]
                    total[:, at] += np.bincount(slot, value, minlength=len(count)).astype(np.int64)
        used = np.flatnonzero(count)
        ends = pa.array(np.arange(0, len(used) * width + 1, width, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.ListArray.from_arrays(ends, pa.array(total[used].reshape(-1)))],
                                         ["slot", "count", "total"])

    sums = (blocks.mapInArrow(add_up, "slot long, count long, total array<long>").groupBy("slot")
            .agg(F.sum("count").alias("count"), F.array(*(F.sum(F.col("total")[at]) for at in range(width))).alias("total")))
    moved = codebooks.copy().reshape(-1, width)
    for row in sums.collect():
        moved[row["slot"]] = [value // row["count"] for value in row["total"]]
    return moved.reshape(codebooks.shape)


def _first_entries(blocks: DataFrame, size: int, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; of equal ids, the vectors with smaller components come first."""
    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, block in _read_blocks(batches):
            number = ids.to_numpy(zero_copy_only=False)
            known = np.flatnonzero(ids.is_valid().to_numpy(zero_copy_only=False))
            x = np.array([v[p[known]] for v, p in zip(block.values, block.places)])
            first = np.lexsort((*x[::-1], number[known]))[:entries]
            yield pa.RecordBatch.from_arrays([pa.array(number[known][first].astype(np.int64)), pa.array(x.T[first].tolist(), pa.list_(pa.int64()))], ["vec_id", "x"])

    rows = blocks.mapInArrow(smallest, "vec_id long, x array<long>").orderBy("vec_id", "x").limit(entries).collect()
    x = np.array([row.x for row in rows], np.int64).reshape(len(rows), parts, size // parts if size else 0)
    return x.transpose(1, 0, 2)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Codebooks, and for each vector the places of its parts' nearest entries and their summed squared distance.

    ``vectors`` has ``vec_id long, vector array<float or double>, label``; other columns are ignored.
    Vectors take part if all components are finite numbers and they have the commonest size that
    ``parts`` divides; null and empty ones don't, nor components in the thousands, whose squares don't fit 64
    bits. Codebooks start from the vectors with the smallest ids; with fewer vectors than ``entries`` they
    are shorter, and with none the result is empty. Rows that repeat an id, or have none, get a code each.
    """
    if entries > 256:
        raise ValueError("an entry's place takes two hex digits, so there can be 256 at most")
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "codes")
    size = _vector_size(vectors, parts)
    _blocks(vectors, size or parts).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    codebooks = _first_entries(blocks, size, parts, entries)
    schema = StructType().add("vec_id", "long").add(vectors.schema["label"]).add("code", "string").add("error", "long")
    if not codebooks.size:
        return Codes(spark.createDataFrame([], schema), codebooks)
    for _ in range(rounds):
        codebooks = _means(blocks, codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, labels, block in _read_blocks(batches):
            entry, distance = _nearest(block, codebooks)
            code = entry.T.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays([ids, labels, pa.array([code[k:k + 2 * parts] for k in range(0, len(code), 2 * parts)]), pa.array(distance.sum(0))], schema.names)

    blocks.mapInArrow(assign, schema).write.parquet(f"{folder}/vectors")
    return Codes(spark.read.parquet(f"{folder}/vectors"), codebooks)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Code and error of every embedding, with the error summed over its label."""
    codes, codebooks = compress_vectors(read_table(spark, table_dir, "embeddings").withColumnRenamed("embedding", "vector"))
    totals = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return (codes.join(sized_broadcast(totals), F.col("label").eqNullSafe(F.col("same")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))

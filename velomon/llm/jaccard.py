"""Exact Jaccard join of documents on word shingles, by vertical partitioning.

The global order of shingle hashes is cut into fragments, so each document's set falls into
segments. Two sets with a Jaccard similarity of at least ``t`` have a fragment in which their
segments reach ``t`` as well (otherwise the sums of overlaps and unions couldn't), so candidates
are found inside single fragments. A pair's overlaps are then counted fragment by fragment and
summed. Rows are segments, so a very long document is no large row.

Documents whose shingles mostly occur nowhere else can't link and leave first. Equal sets are one
node. Candidates are checked in two steps: every document against the most typical holder of its
rarest shingles (the one with the fewest shingles of its own, so mostly the text that the others were
copied from), then all remaining pairs between different components. So a group of thousands of near copies doesn't come out as all its pairs, and no link
that joins two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.llm.graph import connected_components
from velomon.llm.hashing import distinct_shingles, mix, slices, small_batches
from velomon.llm.keymatch import matching_keys, part_of, text_size
from velomon.session import run_dir
from velomon.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 75
#: The global order is cut into two to the power of so many fragments.
FRAGMENT_BITS = 3
#: Cells of the table of shingle frequencies, which only orders shingles from rare to common.
CELL_BITS = 18
#: Groups in which tasks' tables are summed before all are.
COUNT_SHARES = 1000
#: Bits of the signature that rules out most pairs below the similarity before their sets are read.
SIGNATURE_BITS = 1024
#: Bytes of text for each distinct shingle, to size the work.
BYTES_PER_SHINGLE = 6


def _digests(row: np.ndarray, value: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of shingles and a digest of its set; empty rows have digest 0."""
    counts = np.bincount(row, minlength=n_rows)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(7)))))
    ends = np.cumsum(counts)
    return counts, mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def _set_table(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, value = distinct_shingles(batch.column("text"), size)
            counts, digest = _digests(row, value, batch.num_rows)
            cells = np.bincount((row.astype(np.int64) << FRAGMENT_BITS) + part_of(value, FRAGMENT_BITS),
                                minlength=batch.num_rows << FRAGMENT_BITS).astype(np.int32)
            ends = pa.array(np.arange(0, len(cells) + 1, 1 << FRAGMENT_BITS, dtype=np.int32))
            bits = np.zeros(batch.num_rows * SIGNATURE_BITS, bool)
            bits[row * SIGNATURE_BITS + (value % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
            bits = np.packbits(bits).view(np.int64)
            bit_ends = pa.array(np.arange(0, len(bits) + 1, SIGNATURE_BITS // 64, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(digest), pa.ListArray.from_arrays(ends, pa.array(cells)), pa.ListArray.from_arrays(bit_ends, pa.array(bits))],
                ["doc_id", "n_shingles", "node", "sizes", "bits"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, node long, sizes array<int>, bits array<long>")


def _commonness(segments: DataFrame) -> np.ndarray:
    """How common shingles are, as bit lengths of counts in a table of fixed size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            keys = batch.column("keys").flatten().to_numpy()
            cells += np.bincount(keys & ((1 << CELL_BITS) - 1), minlength=len(cells))
        share = TaskContext.get().partitionId() % COUNT_SHARES
        for k, block in enumerate(cells.reshape(64, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([share], pa.int32()), pa.array([block.tolist()])], ["block", "share", "cells"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(batch.column("cells").flatten().to_numpy().reshape(batch.num_rows, -1).sum(0) for batch in table.to_batches())
        return pa.table({"block": table.column("block")[:1], "share": table.column("share")[:1], "cells": pa.array([total.tolist()])})

    schema = "block int, share int, cells array<long>"
    # Tasks are summed in shares first, so no group gathers a table from each of them.
    rows = segments.select("keys").mapInArrow(count, schema).groupBy("block", "share").applyInArrow(add, schema).groupBy("block").applyInArrow(add, schema).collect()
    cells = np.zeros((64, (1 << CELL_BITS) // 64))
    for row in rows:
        cells[row.block] = row.cells
    return np.ceil(np.log2(cells.reshape(-1) + 1)).astype(np.uint8)


def _postings(segments: DataFrame, percent: int) -> DataFrame:
    """``key, node, n, typical, size, room`` for the rarest shingles of each segment that may reach the similarity.

    Segments that reach it share one of these: a segment of ``n`` has to overlap in
    ``ceil(percent * n / 100)``, so all but that many, and one more, suffice. Shingles that no
    other document has count as the rarest. ``size`` is the segment's, and ``room``
    has how many recurring shingles the document holds in each fragment; in this one, only those
    from this shingle on, in an order that all segments keep. Two documents whose first common
    shingle of the fragment this is share at most the smaller ``room`` of each fragment.
    """
    common = segments.sparkSession.sparkContext.broadcast(_commonness(segments))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, keys = batch.column("size").to_numpy(), batch.column("keys")
            key, held = keys.flatten().to_numpy(), keys.value_lengths().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(len(size)), held)
            order = np.lexsort((key, common.value[key & ((1 << CELL_BITS) - 1)], row))
            place = np.arange(len(key)) - np.repeat(np.cumsum(held) - held, held)
            take = place < (size - -(-percent * size // 100) + 1 - (size - held))[row]
            row, key, left = row[order][take], key[order][take], (held[row] - place)[take]
            room = batch.column("known").flatten().to_numpy().reshape(len(size), -1)[row]
            room[np.arange(len(row)), part_of(key.view(np.uint64), FRAGMENT_BITS)] = left
            ends = pa.array(np.arange(0, room.size + 1, room.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), *(batch.column(c).take(pa.array(row)) for c in ("node", "n", "typical", "size")), pa.ListArray.from_arrays(ends, pa.array(room.reshape(-1)))],
                ["key", "node", "n", "typical", "size", "room"])

    return (segments.select("node", "n", "typical", "size", "known", "keys")
            .mapInArrow(rarest, "key long, node long, n long, typical double, size long, room array<int>"))


def _have_room(percent: int) -> str:
    """Whether two postings of a shingle leave room for the similarity, in its fragment and in all."""
    part = f"int(shiftrightunsigned(key, {64 - FRAGMENT_BITS}))"
    shared = " + ".join(f"least(room[{k}], room_a[{k}])" for k in range(1 << FRAGMENT_BITS))
    return (f"{100 + percent} * least(room[{part}], room_a[{part}]) >= {percent} * (size + size_a)"
            f" and {100 + percent} * ({shared}) >= {percent} * (n + n_a)")


def _may_link(percent: int) -> str:
    """Whether two signatures leave room for the similarity.

    Each bit that only one set has stands for a shingle, at least, that the other lacks.
    """
    room = lambda n, own, other: f"{n} - (" + " + ".join(f"bit_count({own}[{k}] & ~{other}[{k}])" for k in range(SIGNATURE_BITS // 64)) + ")"
    return f"{100 + percent} * least({room('n', 'bits', 'bits_a')}, {room('n_a', 'bits_a', 'bits')}) >= {percent} * (n + n_a)"


def _linked(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs that reach the similarity: overlaps are counted per fragment and summed."""
    one = segments.select(F.col("node").alias("a"), "part", F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
    other = segments.select(F.col("node").alias("b"), "part", F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
    partial = (pairs.join(one, "a").join(other, ["b", "part"])
               .select("a", "b", "n_a", "n_b", F.size(F.array_intersect("keys_a", "keys_b")).alias("shared")))
    return (partial.groupBy("a", "b", "n_a", "n_b").agg(F.sum("shared").alias("shared"))
            .where(F.expr(f"100 * shared >= {percent} * (n_a + n_b - shared)")).select("a", "b"))


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose shingle sets overlap in at least ``percent`` of their union.

    ``docs`` has ``doc_id long, text string``; other columns are ignored. Returns a row per row:
    ``doc_id, n_shingles, component_id``, the smallest id reachable over links. Words are runs of
    characters other than ASCII white space, with A-Z in lower case; a text of fewer words than a
    shingle is one shingle. Null and empty texts have none and link with nothing, and rows
    without an id stay alone with a null component. Rows that repeat an id are one document each.
    """
    small_batches(docs)
    spark = docs.sparkSession
    folder = run_dir(spark, "jaccard")
    docs = docs.select("doc_id", "text")
    _set_table(docs, shingle_words).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("node")
             .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("sizes").alias("sizes"), F.first("bits").alias("bits")))

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        row, value = distinct_shingles(batch.column("text"), shingle_words)
        return _digests(row, value, batch.num_rows)[1][row], value

    (matching_keys(docs.where("doc_id is not null").select("text"), keys, text_size(docs) / BYTES_PER_SHINGLE, part_bits=FRAGMENT_BITS)
     .groupBy(F.col("owner").alias("node"), "part").agg(F.array_distinct(F.flatten(F.collect_list("keys"))).alias("keys"))
     .write.parquet(f"{folder}/recurring"))
    recurring = spark.read.parquet(f"{folder}/recurring")
    in_part = lambda k: F.coalesce(F.sum(F.when(F.col("part") == k, F.size("keys"))), F.lit(0)).cast("int")
    able = (recurring.groupBy("node").agg(F.sum(F.size("keys")).alias("n_known"), F.array(*map(in_part, range(1 << FRAGMENT_BITS))).alias("known"))
            .join(nodes, "node").where(F.expr(f"100 * n_known >= {percent} * n")))
    able.write.parquet(f"{folder}/able")
    able = spark.read.parquet(f"{folder}/able")
    (recurring.join(able, "node")
     .select(F.col("first_id").alias("node"), "part", "n", F.expr("sizes[part]").cast("long").alias("size"), (F.col("n_known") / F.col("n")).alias("typical"), "known", "keys")
     .write.parquet(f"{folder}/segments"))
    segments = spark.read.parquet(f"{folder}/segments")
    _postings(segments, percent).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")

    alike = F.expr(f"100 * least(n, n_a) >= {percent} * greatest(n, n_a)")
    heads = postings.groupBy("key").agg(F.min_by(F.struct("node", "n"), F.struct(-F.col("typical"), "node")).alias("head"), F.count("*").alias("held")).where("held > 1")
    stars = (postings.join(heads, "key").where("node <> head.node")
             .select(F.col("head.node").alias("a"), F.col("head.n").alias("n_a"), F.col("node").alias("b"), "n").where(alike)
             .groupBy("a", "b").count())
    best = stars.withColumn("place", F.row_number().over(Window.partitionBy("b").orderBy(F.desc("count"), "a"))).where("place <= 2")
    _linked(best.select("a", "b"), segments, percent).write.parquet(f"{folder}/links/step=1")
    read_links = lambda: spark.read.schema("a long, b long").parquet(f"{folder}/links")
    first = connected_components(read_links())

    placed = postings.join(first, "node", "left").select("key", "node", "n", "size", "room", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_ = placed.join(split, "key")
    open_ = open_.join(able.select(F.col("first_id").alias("node"), "bits"), "node")
    one = open_.select("key", *(F.col(c).alias(f"{c}_a") for c in ("node", "n", "size", "room", "component", "bits")))
    rest = (one.join(open_, "key").where("node_a < node and component_a <> component").where(alike).where(_have_room(percent))
            .where(_may_link(percent)).select(F.col("node_a").alias("a"), F.col("node").alias("b")).distinct())
    _linked(rest, segments, percent).write.parquet(f"{folder}/links/step=2")

    groups = connected_components(read_links())
    return (sets.join(nodes.select("node", "first_id"), "node", "left")
            .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")).alias("component_id")))


def document_copy_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-copy group of every document."""
    return near_copy_groups(read_table(spark, table_dir, "documents"))

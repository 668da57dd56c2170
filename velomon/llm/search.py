"""Ranked lexical search over posting lists that are cut into blocks of similar documents.

Documents are indexed once: how often each holds the terms that the items ask for. Tasks then search
their documents shard by shard. A shard has a posting list per term. Each list is clustered by what its documents
hold, and each block keeps the largest value that any of its documents has for each term. Those
maxima bound the score of every document in the block, so a block is skipped only if no document of it
can reach the best found so far. Results equal those of scoring every document.

Tasks keep the best documents per item from shard to shard, and return only these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velomon.llm.hashing import LOWER, slices, small_batches, text_bytes, words
from velomon.session import run_dir
from velomon.sources.tables import read_table

RESULTS = 50
#: Distinct terms, about, of the items that are searched in one pass.
PASS_TERMS = 20_000
#: Cells of a shard's table of documents by terms.
SHARD_CELLS = 16_000_000
#: Documents, about, of a block, and dimensions in which documents are compared to cluster them.
BLOCK_DOCS, SKETCH_SIZE = 64, 16

#: Letters and digits of ASCII, in lower case, and all bytes of other characters; the rest is space.
_TERM_BYTES = np.where(np.isin(LOWER, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)) | (np.arange(256) >= 0x80), LOWER, np.uint8(0x20))


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every term of the texts."""
    data, bounds = text_bytes(column)
    found = words(_TERM_BYTES[data], bounds, lower=False)
    return found.row, found.hash


class Items(NamedTuple):
    """Items of one pass: ids, the sorted hashes of all their terms, and each item's places in these."""

    ids: list[int | None]
    terms: np.ndarray
    places: list[np.ndarray]


def _item_passes(items: DataFrame) -> Iterator[Items]:
    """The items, some at a time, so that neither driver nor tasks hold them all."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, term = _terms(batch.column("text"))
            found = [np.unique(term[row == k]).view(np.int64) for k in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(found, pa.list_(pa.int64()))], ["item_id", "terms"])

    spark, folder = items.sparkSession, run_dir(items.sparkSession, "search-items")
    (items.select("item_id", "text").mapInArrow(distinct, "item_id long, terms array<long>")
     .groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).write.parquet(folder))
    asked = spark.read.parquet(folder).where(F.size("terms") > 0)
    passes = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS + 1
    for k in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).orderBy("item_id").collect()
        if rows:
            held = [np.array(row.terms, np.int64).view(np.uint64) for row in rows]
            terms = np.unique(np.concatenate(held))
            yield Items([row.item_id for row in rows], terms, [np.searchsorted(terms, np.sort(x)) for x in held])


def _index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id``, its number of terms with repeats, and which of ``terms`` it has how often."""
    spread = np.zeros(1 << 20, bool)
    spread[(terms & np.uint64(len(spread) - 1)).astype(np.int64)] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, term = _terms(batch.column("text"))
            total = np.bincount(row, minlength=batch.num_rows)
            some = spread[(term & np.uint64(len(spread) - 1)).astype(np.int64)]
            row, term = row[some], term[some]
            place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            known = terms[place] == term
            held, times = np.unique(row[known] * len(terms) + place[known], return_counts=True)
            ends = pa.array(np.searchsorted(held, np.arange(batch.num_rows + 1) * len(terms)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % len(terms), times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), *lists], ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, times array<int>")


class _Shard:
    """Documents with the value of each term, and blocked posting lists, which are built when first asked for."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, weight: np.ndarray, sketch: np.ndarray):
        self.ids, self.table = ids, np.zeros((len(ids), len(weight)), np.int32)
        self.table[row, term] = value
        self.most = self.table.max(0)
        order = np.argsort(term, kind="stable")
        self.row, self.start = row[order], np.searchsorted(term[order], np.arange(len(weight) + 1))
        place = np.zeros((len(ids), sketch.shape[1]))
        for at in range(sketch.shape[1]):
            place[:, at] = np.bincount(row, value * weight[term] * sketch[term, at], minlength=len(ids))
        self.place = place / np.maximum(np.linalg.norm(place, axis=1), 1e-9)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The term's documents block by block, where blocks start, and their maxima for the terms ``beside`` it."""
        if term not in self.lists:
            held = self.row[self.start[term]:self.start[term + 1]]
            centres = held[::BLOCK_DOCS]
            if len(centres) > 1:
                near = (self.place[held] @ self.place[centres].T).argmax(1)
                order = np.argsort(near, kind="stable")
                held, near = held[order], near[order]
                first = np.flatnonzero(np.concatenate(([True], near[1:] != near[:-1])))
            else:
                first = np.zeros(1, np.int64)
            self.lists[term] = held, first, np.maximum.reduceat(self.table[held[:, None], beside], first, axis=0)
        return self.lists[term]


class _Best(NamedTuple):
    """The best documents of an item so far, best first."""

    score: np.ndarray
    ids: np.ndarray

    def least(self, k: int) -> float:
        """The score that a document needs to be among the best ``k``."""
        return max(1.0, self.score[-1]) if len(self.score) == k else 1.0

    def add(self, score: np.ndarray, ids: np.ndarray, k: int) -> _Best:
        enough = score >= self.least(k)
        score, ids = np.concatenate((self.score, score[enough])), np.concatenate((self.ids, ids[enough]))
        first = np.lexsort((ids, -score))[:k]
        return _Best(score[first], ids[first])


def _search_shard(shard: _Shard, places: np.ndarray, weight: np.ndarray, beside: list[np.ndarray], best: _Best, k: int) -> _Best:
    """``best`` with the shard's documents. Lists go from the weightiest term to the lightest.

    Documents in none of the lists seen hold only the terms that are left, so once these can't add up to
    the least score needed, the rest is skipped; within a list, the maxima of its blocks decide.
    """
    reach = weight[places] * shard.most[places]
    order = np.argsort(-reach, kind="stable")
    rest = np.cumsum(reach[order][::-1])[::-1]
    seen = np.zeros(len(shard.ids), bool)
    for term, left in zip(places[order], rest):
        if left < best.least(k):
            break
        held, first, most = shard.blocks(term, beside[term])
        bound = most[:, np.searchsorted(beside[term], places)] @ weight[places]
        able = np.repeat(bound >= best.least(k), np.diff(np.append(first, len(held))))
        found = held[able & ~seen[held]]
        if len(found):
            seen[found] = True
            best = best.add(shard.table[found[:, None], places] @ weight[places], shard.ids[found], k)
    return best


def _search(index: DataFrame, items: Items, k: int) -> DataFrame:
    """``item_id, doc_id, score``: the best ``k`` documents of each task."""
    total = index.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    weight = np.zeros(len(items.terms))
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[row["term"]] = math.floor(1000 * math.log((2 * total.docs + 2) / (2 * row["count"] + 1)))
    holders: list[list[np.ndarray]] = [[] for _ in items.terms]
    for places in items.places:
        for term in places:
            holders[term].append(places)
    shared = index.sparkSession.sparkContext.broadcast(
        (weight, [np.unique(np.concatenate(x)) for x in holders], np.random.default_rng(11).normal(size=(len(weight), SKETCH_SIZE))))
    shard_docs = max(1, SHARD_CELLS // len(weight))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, beside, sketch = shared.value
        none = np.zeros(0, np.int64)
        best = [_Best(none.astype(float), none) for _ in items.ids]
        held: list[pa.RecordBatch] = []

        def finish() -> None:
            docs = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            ids, n = docs.column("doc_id").to_numpy(), docs.column("n").to_numpy()
            terms, times = docs.column("terms").combine_chunks(), docs.column("times").combine_chunks()
            row = np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy())
            m = 50 + 50 * n * total.docs // total.terms
            tf = times.flatten().to_numpy().astype(np.int64)
            value = 1_000_000_000 * tf // (1000 * tf + 20 * m[row])
            shard = _Shard(ids, row, terms.flatten().to_numpy(), value, weight, sketch)
            for at, places in enumerate(items.places):
                best[at] = _search_shard(shard, places, weight, beside, best[at], k)

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, shard_docs - sum(b.num_rows for b in held))
                held.append(part)
                batch = batch.slice(part.num_rows)
                if sum(b.num_rows for b in held) == shard_docs:
                    finish()
        if held:
            finish()
        for item, found in zip(items.ids, best):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(found.ids), pa.int64()), pa.array(found.ids), pa.array(found.score.astype(np.int64))],
                                             ["item_id", "doc_id", "score"])

    return index.where("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` documents that score highest for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id long, text string`` and ``items`` has ``item_id long, text string``; other columns are ignored.
    Terms are runs of letters and digits, all characters beyond ASCII included, with A-Z in lower case. A
    document scores for each term of the item that it holds: more for rare terms, for more occurrences and in short
    documents. Only scores above 0 count, and of equal scores the smaller ``doc_id`` comes
    first. Null and empty texts have no terms, so such items get no rows. Rows that repeat an item's
    id are one item with the terms of all. Documents that repeat an id are ranked each on its own;
    those without one count towards how rare terms are, but aren't returned.
    """
    small_batches(docs)
    spark = docs.sparkSession
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for batch in _item_passes(items):
        folder = run_dir(spark, "search-index")
        _index(docs, batch.terms).write.parquet(folder)
        found = found.unionByName(_search(spark.read.parquet(folder), batch, k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))

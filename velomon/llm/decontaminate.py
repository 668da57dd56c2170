"""Benchmark decontamination by spaced seeds.

Fixed masks pick some words of each window and ignore the others, so a seed still matches when a
word at an ignored position was substituted. Seeds of the benchmark and of the texts are joined by
hash. Around each hit, the benchmark item is laid along the text and compared word by word; the
best stretch counts as a leak if it is long enough, up to a quarter of its words being others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.hashing import _PLACE, Words, mix, slices, small_batches, text_bytes, words
from velomon.sources.tables import read_table

#: Word positions that count. Items of fewer words than a mask spans use the last one.
MASKS = ("111010010111", "110110110011", "101101011101")
SHORT_MASK = "1111"
#: Words of a leak's stretch at least, or the whole item if it is shorter.
MIN_WORDS = 13
#: What another word costs in a stretch where an equal one gives 1.
MISMATCH = 3
#: Benchmark text that is sent to the executors at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16_000_000
_FILTER_BITS = 22
#: Matching seeds, and lines of an item along a text, that are handled at once.
PIECE = 1 << 20


def _seeds(w: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``mask`` that lies in one text."""
    n = len(w.row) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.full(n, len(mask), np.uint64)
    for k in (k for k, used in enumerate(mask) if used == "1"):
        value += w.hash[k:k + n] * _PLACE[k]
    inside = np.flatnonzero(w.row[:n] == w.row[len(mask) - 1:])
    return inside, mix(value[inside])


def _lower_words(column: pa.Array) -> Words:
    """Words in lower case of any script, so that a shouted passage matches too."""
    return words(*text_bytes(pc.utf8_lower(column)))


def _follows_equal(at: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Whether the window one word before has the same seed, as in runs of a repeated word."""
    return np.concatenate((np.zeros(min(1, len(at)), bool), (at[1:] == at[:-1] + 1) & (value[1:] == value[:-1])))


class SeedTable:
    """The benchmark's words, and its seeds by mask, each with the word that it starts at."""

    def __init__(self, item_ids: list[int], texts: list[str], least_words: int = len(SHORT_MASK)):
        self.item_ids = np.array(item_ids, np.int64)
        w = _lower_words(pa.array(texts, pa.string()))
        self.words, self.length = w.hash, np.bincount(w.row, minlength=len(texts))
        self.first = np.cumsum(self.length) - self.length
        self.row, self.seeds = w.row, {}
        for mask in (*MASKS, *("1" * n for n in range(least_words, len(SHORT_MASK))), SHORT_MASK):
            at, value = _seeds(w, mask)
            if mask not in MASKS:
                size = self.length[w.row[at]]
                short = size < len(MASKS[0]) if mask == SHORT_MASK else size == len(mask)
                at, value = at[short], value[short]
            later = _follows_equal(at, value)
            order = np.lexsort((later, value))
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[(value >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self.seeds[mask] = value[order], at[order], np.concatenate(([0], np.cumsum(~later[order]))), seen

    def _lines(self, w: Words) -> np.ndarray:
        """Rows of text, item and the word at which the item would begin so that they share a seed.

        Seeds of a repeated word match everywhere. Where the seeds before match as well, they give the same
        line, so in a run of equal seeds only those at its start are paired with all of the other side.
        """
        lines = [np.zeros(0, np.int64)]
        width = len(w.row) + len(self.words) + 1
        for mask, (known, place, fresh, seen) in self.seeds.items():
            if not len(known):
                continue
            at, value = _seeds(w, mask)
            later = _follows_equal(at, value)
            maybe = seen[(value >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
            at, value, later = at[maybe], value[maybe], later[maybe]
            low, high = np.searchsorted(known, value, "left"), np.searchsorted(known, value, "right")
            hits = np.where(later, fresh[high] - fresh[low], high - low)
            total = np.cumsum(hits)
            begin = 0
            while begin < len(hits):
                end = max(begin + 1, int(np.searchsorted(total, (total[begin - 1] if begin else 0) + PIECE, "right")))
                n = hits[begin:end]
                which = np.repeat(low[begin:end] - (np.cumsum(n) - n), n) + np.arange(n.sum())
                item = self.row[place[which]]
                from_, row = np.repeat(at[begin:end], n), np.repeat(w.row[at[begin:end]], n)
                start = from_ - (place[which] - self.first[item]) + len(self.words)
                lines.append(np.unique((row * len(self.item_ids) + item) * width + start))
                begin = end
        found = np.unique(np.concatenate(lines))
        text_item, start = found // width, found % width - len(self.words)
        return np.column_stack((text_item // len(self.item_ids), text_item % len(self.item_ids), start))

    def leaks(self, w: Words) -> tuple[np.ndarray, ...]:
        """Row, item, first word, words and equal words of the best stretch of each row and item."""
        lines = self._lines(w)
        row, item, begin, span, score, equal = (np.concatenate(x) for x in zip(*(
            self._stretches(w, *lines[at:at + PIECE].T) for at in range(0, len(lines) + 1, PIECE))))
        order = np.lexsort((begin, -score, item, row))
        first = np.concatenate(([True], (np.diff(row[order]) != 0) | (np.diff(item[order]) != 0)))[:len(order)]
        leak = order[first]
        return row[leak], self.item_ids[item[leak]], begin[leak] - np.searchsorted(w.row, row[leak]), span[leak], equal[leak]

    def _stretches(self, w: Words, row: np.ndarray, item: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best stretch of each line that is long enough: row, item, first word, words, score and equal words."""
        size = self.length[item]
        order = np.argsort(-size, kind="stable")
        item, begin, row, size = (x[order] for x in (item, begin, row, size))
        now, start, equal = (np.zeros(len(item), np.int64) for _ in range(3))
        best, best_start, best_end, best_equal = (np.zeros(len(item), np.int64) for _ in range(4))
        for k in range(size[0] if len(size) else 0):
            n = int(np.searchsorted(-size, -k, "left"))
            at = begin[:n] + k
            inside = (at >= 0) & (at < len(w.row))
            at = np.where(inside, at, 0)
            same = inside & (w.row[at] == row[:n]) & (w.hash[at] == self.words[self.first[item[:n]] + k])
            fresh = now[:n] <= 0
            now[:n], equal[:n], start[:n] = np.where(fresh, 0, now[:n]), np.where(fresh, 0, equal[:n]), np.where(fresh, k, start[:n])
            now[:n] += np.where(same, 1, -MISMATCH)
            equal[:n] += same
            better = np.flatnonzero(now[:n] > best[:n])
            best[better], best_start[better], best_end[better], best_equal[better] = now[better], start[better], k + 1, equal[better]
        span = best_end - best_start
        leak = np.flatnonzero((best > 0) & (span >= np.minimum(MIN_WORDS, size)))
        return row[leak], item[leak], begin[leak] + best_start[leak], span[leak], best[leak], best_equal[leak]


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = len(SHORT_MASK)) -> DataFrame:
    """Documents that hold a passage of a benchmark item, one row per document and item.

    ``docs`` has ``doc_id long, text``, ``benchmark`` has ``item_id long, text``; other columns are
    ignored. Returns ``doc_id, item_id, first_word`` (from 0), ``n_words`` and ``n_equal`` of the longest
    matching stretch. Words are split at ASCII white space and compared in lower case. Null and empty
    texts match nothing, and neither do items of fewer than ``least_words``: by default four, since shorter ones are
    everyday phrases. Texts and items that repeat a word endlessly take time in proportion to both lengths.
    """
    small_batches(docs)
    spark = docs.sparkSession
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1

    def one_pass(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().orderBy("item_id", "text").collect()
        table = spark.sparkContext.broadcast(SeedTable([r.item_id for r in rows], [r.text for r in rows], least_words))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                row, *columns = table.value.leaks(_lower_words(batch.column("text")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *(pa.array(x.astype(np.int64)) for x in columns)],
                                                 ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, item_id long, first_word long, n_words long, n_equal long")

    return reduce(DataFrame.union, map(one_pass, range(blocks)))


def leaked_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_leaks(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))

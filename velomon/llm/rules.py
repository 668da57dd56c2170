"""Quality rules as a short-circuit cascade.

Base counts are taken of every text. Texts that pass the base rules go through further rules, one
after another, and each rule sees only texts that all earlier ones let through. A sample tells
what each rule costs and how many texts it rejects; rules run in order of rejections per cost.
The order changes the time that the work takes, never which texts stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.hashing import LOWER, Words, mix, slices, small_batches, span_hashes, text_bytes, words
from velomon.sources.tables import read_table

#: Documents, about, on which costs and rejections are measured.
SAMPLE_ROWS = 2000
#: Texts of fewer words fail, and so do texts in which more words lie in repeated windows than this percentage.
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50
WINDOW_WORDS = 3

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_RESULT = "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", base_failed boolean, kept boolean, failed_rule string"


def _table(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


_SYMBOL, _SENTENCE_END, _BULLET = _table("#*$%&|<>"), _table(".!?"), _table("-*+>")
_UPPER = LOWER != np.arange(256)
_LETTER = _UPPER | _table("abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 0x80)
_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def _sums(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many flags each span holds."""
    total = np.concatenate((np.zeros(1, np.int64), np.cumsum(flags, dtype=np.int64)))
    return total[end] - total[start]


def _repeats(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values repeat an earlier one of their row, and which occur more than once in it."""
    key = mix(value + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, often = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    often[order[:-1][same]] = True
    return later, often | later


class Texts(NamedTuple):
    """A batch of texts with what the rules share: bytes, words, lines that hold a word, and base counts."""

    data: np.ndarray
    bounds: np.ndarray
    words: Words
    line_row: np.ndarray
    line_start: np.ndarray
    line_end: np.ndarray
    counts: dict[str, np.ndarray]

    def per_row(self, row: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(row, weight, minlength=len(self.bounds) - 1).astype(np.int64)

    def take(self, rows: np.ndarray) -> Texts:
        """The texts of these rows, in order."""
        size = np.diff(self.bounds)
        inside = np.zeros(len(size), bool)
        inside[rows] = True
        shift = np.cumsum(np.where(inside, 0, size)) - np.where(inside, 0, size)
        place = np.cumsum(inside) - 1
        w, in_word, in_line = self.words, inside[self.words.row], inside[self.line_row]
        move = lambda at, row: at - shift[row]
        wr, lr = w.row[in_word], self.line_row[in_line]
        return Texts(self.data[np.repeat(inside, size)], np.concatenate(([0], np.cumsum(size[inside]))),
                     Words(place[wr], move(w.start[in_word], wr), move(w.end[in_word], wr), w.hash[in_word]),
                     place[lr], move(self.line_start[in_line], lr), move(self.line_end[in_line], lr),
                     {name: x[rows] for name, x in self.counts.items()})


def measure_texts(column: pa.Array) -> Texts:
    """Words, lines and base counts of a batch; a null text has none."""
    data, bounds = text_bytes(column)
    w = words(data, bounds, lower=False)
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(bounds[:-1], breaks + 1)
    held = np.unique(np.searchsorted(starts, w.start, "right") - 1)
    line_start = starts[held]
    line_row = np.searchsorted(bounds, line_start, "right") - 1
    line_end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_start)], bounds[line_row + 1])
    later_line, _ = _repeats(line_row, span_hashes(data, line_start, line_end))

    n = max(0, len(w.row) - WINDOW_WORDS + 1)
    window = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        window = mix(window + w.hash[k:k + n])
    whole = np.flatnonzero(w.row[:n] == w.row[len(w.row) - n:])
    _, often = _repeats(w.row[whole], window[whole])
    repeated = np.zeros(len(w.row), bool)
    for k in range(WINDOW_WORDS):
        repeated[whole[often] + k] = True

    texts = Texts(data, bounds, w, line_row, line_start, line_end, {})
    chars = _sums(_CHARACTER[data], w.start, w.end)
    texts.counts.update(
        n_words=texts.per_row(w.row), word_chars=texts.per_row(w.row, chars), n_symbols=_sums(_SYMBOL[data], bounds[:-1], bounds[1:]),
        n_dup_lines=texts.per_row(line_row[later_line]), n_repeat_words=texts.per_row(w.row[repeated]))
    return texts


def _odd_word_length(t: Texts) -> np.ndarray:
    return (t.counts["word_chars"] < 2 * t.counts["n_words"]) | (t.counts["word_chars"] > 20 * t.counts["n_words"])


def _many_symbols(t: Texts) -> np.ndarray:
    return 10 * t.counts["n_symbols"] > t.counts["n_words"]


def _repeated_lines(t: Texts) -> np.ndarray:
    return 2 * t.counts["n_dup_lines"] > t.per_row(t.line_row)


def _few_letters(t: Texts) -> np.ndarray:
    lettered = _sums(_LETTER[t.data], t.words.start, t.words.end) > 0
    return 10 * t.per_row(t.words.row[lettered]) < 7 * t.counts["n_words"]


def _shouting(t: Texts) -> np.ndarray:
    begin, end = t.bounds[:-1], t.bounds[1:]
    return 2 * _sums(_UPPER[t.data], begin, end) > _sums(_LETTER[t.data], begin, end)


def _exclaiming(t: Texts) -> np.ndarray:
    return 5 * _sums(t.data == ord("!"), t.bounds[:-1], t.bounds[1:]) > t.counts["n_words"]


def _bullet_lines(t: Texts) -> np.ndarray:
    listed = _BULLET[t.data[t.line_start]]
    return 10 * t.per_row(t.line_row[listed]) > 9 * t.per_row(t.line_row)


def _cut_lines(t: Texts) -> np.ndarray:
    """Mostly lines that end in three dots: teasers of other pages."""
    end = t.line_end
    cut = (end - t.line_start >= 3) & (_sums(t.data == ord("."), np.maximum(end - 3, t.line_start), end) == 3)
    return 10 * t.per_row(t.line_row[cut]) > 3 * t.per_row(t.line_row)


def _one_word(t: Texts) -> np.ndarray:
    """One word, in any letter case of its bytes, makes up over 30% of the text."""
    key = mix(t.words.hash + t.words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    start = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))[:len(key)]
    most = np.zeros(len(t.bounds) - 1, np.int64)
    np.maximum.at(most, t.words.row[order][start], np.diff(np.append(start, len(key))))
    return 10 * most > 3 * t.counts["n_words"]


#: Each rule tells which texts of a batch fail it.
Rule = Callable[[Texts], np.ndarray]
RULES: dict[str, Rule] = {
    "odd word length": _odd_word_length,
    "many symbols": _many_symbols,
    "repeated lines": _repeated_lines,
    "few words with letters": _few_letters,
    "mostly capitals": _shouting,
    "many exclamation marks": _exclaiming,
    "mostly bullet points": _bullet_lines,
    "mostly cut lines": _cut_lines,
    "mostly one word": _one_word,
}


def fails_base(counts: dict[str, np.ndarray]) -> np.ndarray:
    n = counts["n_words"]
    return (n < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def apply_cascade(texts: Texts, rules: dict[str, Rule]) -> np.ndarray:
    """For each text the place of the first rule that rejects it, from 0, or -1. Rejected texts meet no later rule."""
    verdict = np.full(len(texts.bounds) - 1, -1)
    left = np.arange(len(verdict))
    for k, fails in enumerate(rules.values()):
        if not len(left):
            break
        failed = fails(texts)
        if failed.any():
            verdict[left[failed]] = k
            texts, left = texts.take(np.flatnonzero(~failed)), left[~failed]
    return verdict


def order_rules(docs: DataFrame, rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> dict[str, Rule]:
    """The rules, those first that reject most texts per second on a random sample of about ``sample_rows``.

    Each rule is measured on every sampled text that passes the base rules, in the tasks that hold
    them. Rules that reject none come last, cheap ones first; without a sample, the order stays.
    """
    small_batches(docs)
    share = min(1.0, sample_rows / max(1, docs.count()))

    def time_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = measure_texts(batch.column("text"))
            texts = texts.take(np.flatnonzero(~fails_base(texts.counts)))
            spent, rejected = [], []
            for fails in rules.values():
                began = time.perf_counter()
                rejected.append(int(fails(texts).sum()))
                spent.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_arrays([pa.array(list(rules)), pa.array(spent), pa.array(rejected, pa.int64())], ["rule", "seconds", "rejected"])

    measured = (docs.select("text").sample(share, 7).mapInArrow(time_rules, "rule string, seconds double, rejected long")
                .groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect())
    rank = {r.rule: (-r.rejected / max(r.seconds, 1e-9), r.seconds) for r in measured}
    return dict(sorted(rules.items(), key=lambda rule: rank.get(rule[0], (0.0, 0.0))))


def apply_rules(docs: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """Base counts of every text, and whether it passes the base rules and all others.

    ``docs`` has ``doc_id long, text string``; other columns are ignored. Returns a row per row:
    ``doc_id``; ``n_words`` (runs of characters other than ASCII white space); ``word_chars``, their
    code points; ``n_symbols``, how many of ``#*$%&|<>`` the text has; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in runs of three that the text has twice
    or more; ``base_failed``; ``kept``; and ``failed_rule``, a rule that rejects the text. Where several
    do, which one is named depends on the order. Null and empty texts have no words, so
    they fail. Rows that repeat an id, or have none, are judged each on its own.
    """
    rules = order_rules(docs, rules)
    names = pa.array([*rules, None], pa.string())

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = measure_texts(batch.column("text"))
            failed = fails_base(texts.counts)
            passed = np.flatnonzero(~failed)
            rule = np.full(len(failed), -1)
            rule[passed] = apply_cascade(texts.take(passed), rules)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(texts.counts[c]) for c in _COUNTS), pa.array(failed), pa.array(~failed & (rule < 0)), names.take(pa.array(np.where(rule < 0, len(rules), rule)))],
                ["doc_id", *_COUNTS, "base_failed", "kept", "failed_rule"])

    return docs.select("doc_id", "text").mapInArrow(judge, _RESULT)


def document_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    """Base counts of every document, and which documents pass all quality rules."""
    return apply_rules(read_table(spark, table_dir, "documents")).drop("failed_rule")

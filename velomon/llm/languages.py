"""Language identification of mixed-language text.

Letters' script ranges narrow the candidates of each word to languages written in that script.
Words are scored by letter trigrams, and a Viterbi path with a penalty for each switch labels every
word, so that a quotation gets its own language while a single odd word doesn't.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomon.llm.hashing import slices, small_batches
from velomon.llm.keymatch import _runs
from velomon.sources.tables import read_table

#: Documents that the model is fitted on, about.
SAMPLE_DOCUMENTS = 20_000
CELL_BITS = 16
#: Text bytes labelled at once: paths of many texts advance together.
LABEL_BYTES = 1 << 20
#: What a change of language costs, in log-likelihood, and what a word in a foreign script does.
SWITCH, FOREIGN = 12.0, 40.0
#: A script belongs to a language if so large a share of its letters use it.
SCRIPT_SHARE = 0.02
UNDETERMINED = "und"

#: First code points of script ranges, and the script from there on (0: other letters).
SCRIPT_STARTS = [0x0000, 0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0700, 0x0900, 0x0980, 0x0E00, 0x0E80, 0x1100,
                 0x1200, 0x1E00, 0x1F00, 0x2000, 0x3040, 0x3100, 0x3400, 0xA000, 0xAC00, 0xD7B0, 0xF900, 0xFB00]
SCRIPTS = [1, 2, 3, 0, 4, 5, 0, 6, 0, 7, 0, 8, 0, 1, 2, 0, 9, 0, 10, 0, 8, 0, 10, 0]
N_SCRIPTS = 11

#: Code points from here on are Han characters or no letters.
_LATER_HAN, _NO_LETTERS = 0x20000, 0x33480
_CHARS = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(_LATER_HAN)]
_IS_LETTER = np.array([c.isalpha() for c in _CHARS])
_LOWER = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _CHARS], np.uint32)
_SCRIPT = np.array(SCRIPTS)[np.searchsorted(SCRIPT_STARTS, np.arange(_LATER_HAN), "right") - 1]


class LetterWords(NamedTuple):
    """Runs of letters of a batch: row, first letter and length of each; per letter cell and script."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    cell: np.ndarray
    script: np.ndarray
    place: np.ndarray


def letter_words(texts: list[str | None]) -> LetterWords:
    """Words and their trigram cells; ``place`` is each word's first character in its text."""
    texts = [t or "" for t in texts]
    code = np.frombuffer(" ".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    begin = np.cumsum([0, *(len(t) + 1 for t in texts)])
    known = np.minimum(code, _LATER_HAN - 1)
    letter = np.where(code >= _LATER_HAN, code < _NO_LETTERS, _IS_LETTER[known])
    at = np.flatnonzero(letter)
    if not len(at):
        none = np.zeros(0, np.int64)
        return LetterWords(none, none, none, none, none, none)
    low = np.where(letter, _LOWER[known], 32).astype(np.uint64)
    padded = np.concatenate(([32], low, [32])).astype(np.uint64)
    mixed = (padded[at] * np.uint64(0x9E3779B1) + padded[at + 1] * np.uint64(0x85EBCA6B5) + padded[at + 2] * np.uint64(0xC2B2AE3D27)) * np.uint64(0x9E3779B97F4A7C15)
    first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
    row = np.searchsorted(begin, at[first], "right") - 1
    script = np.where(code[at] >= _LATER_HAN, 10, _SCRIPT[known[at]])
    return LetterWords(row, first, np.diff(np.append(first, len(at))), (mixed >> np.uint64(64 - CELL_BITS)).astype(np.int64), script, at[first] - begin[row])


class LanguageModel(NamedTuple):
    names: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


def train(docs: DataFrame) -> LanguageModel:
    """Fit trigram and script frequencies on ``text`` and non-null ``lang`` of ``docs``.

    Each language has an equal part of ``SAMPLE_DOCUMENTS``. One with more rows than that is drawn from at
    random, row by row, and one with fewer gives all of them, so none is left out.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    shares = {lang: min(1.0, SAMPLE_DOCUMENTS / len(sizes) / n) for lang, n in sizes.items()}
    if any(share < 1 for share in shares.values()):
        labelled = labelled.sampleBy("lang", shares, seed=5)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            w = letter_words(batch.column("text").to_pylist())
            langs, which = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            of = np.repeat(which[w.row], w.length)
            for k, lang in enumerate(langs):
                counts = np.concatenate((np.bincount(w.cell[of == k], minlength=1 << CELL_BITS), np.bincount(w.script[of == k], minlength=N_SCRIPTS)))
                found[lang] = found.get(lang, 0) + counts
        for lang, counts in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([counts.astype(np.int64).tobytes()])], ["lang", "counts"])

    totals: dict[str, np.ndarray] = {}
    for row in labelled.repartition(8).mapInArrow(tally, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    names = sorted(totals)
    counts = np.array([totals[n] for n in names], float).reshape(len(names), (1 << CELL_BITS) + N_SCRIPTS)
    cells, scripts = counts[:, :1 << CELL_BITS] + 0.05, counts[:, 1 << CELL_BITS:]
    return LanguageModel(names, np.log(cells / cells.sum(1, keepdims=True)).T.astype(np.float32).copy(),
                         (scripts / np.maximum(scripts.sum(1, keepdims=True), 1)).T >= SCRIPT_SHARE)


def _word_scores(w: LetterWords, model: LanguageModel) -> np.ndarray:
    scores = np.add.reduceat(model.trigrams[w.cell], w.start, axis=0)
    able = model.scripts[w.script[w.start]]
    able |= ~able.any(1, keepdims=True)
    return scores - np.float32(FOREIGN) * ~able


def _best_path(row: np.ndarray, scores: np.ndarray, switch: float) -> np.ndarray:
    """The likeliest language of each word; all texts advance by a word at a time."""
    heads = _runs(row)
    sizes = np.diff(np.append(heads, len(row)))
    order = np.argsort(-sizes, kind="stable")
    heads, sizes = heads[order], sizes[order]
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    back = np.empty(scores.shape, np.uint16)
    state = scores[heads]
    own = np.arange(scores.shape[1], dtype=np.uint16)
    final = np.empty(scores.shape, np.float32)
    final[heads] = state
    for step in range(1, sizes[0]):
        n = alive[step]
        state, at = state[:n], heads[:n] + step
        best = state.argmax(1)
        jump = state[np.arange(n), best][:, None] - switch
        back[at] = np.where(state >= jump, own, best[:, None])
        state = np.maximum(state, jump) + scores[at]
        final[at] = state
    label = np.empty(len(row), np.int64)
    ends = heads + sizes - 1
    label[ends] = final[ends].argmax(1)
    for step in range(sizes[0] - 1, 0, -1):
        at = heads[:alive[step]] + step
        label[at - 1] = back[at, label[at]]
    return label


def label_languages(docs: DataFrame, model: LanguageModel, switch: float = SWITCH, carry: tuple[str, ...] = ()) -> DataFrame:
    """Language of every text and of its spans.

    ``docs`` has ``doc_id, text``; other columns are ignored. Returns ``doc_id``, ``lang_pred`` (the
    language of most letters; the first by name of equals), ``score`` (its share of the letters) and
    ``spans`` (``start`` of each stretch in characters, and its ``lang``), and the struct ``row`` of the
    columns in ``carry``. Null texts and texts without
    a letter are ``und`` with score 0, and so is any text if the model knows no language.
    """
    small_batches(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNDETERMINED], object)
        for batch in slices(batches, max_bytes=LABEL_BYTES):
            w = letter_words(batch.column("text").to_pylist())
            n, n_langs = batch.num_rows, len(model.names)
            letters, spans = np.zeros((n, n_langs + 1)), [[] for _ in range(n)]
            if len(w.row) and n_langs:
                path = _best_path(w.row, _word_scores(w, model), switch)
                np.add.at(letters, (w.row, path), w.length)
                for k in np.union1d(_runs(w.row), _runs(path)):
                    spans[w.row[k]].append({"start": int(w.place[k]), "lang": names[path[k]]})
            total = letters.sum(1)
            best = np.where(total > 0, letters.argmax(1), n_langs)
            score = letters[np.arange(n), best] / np.maximum(total, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "lang": pa.string()}))), batch.column("row")],
                ["doc_id", "lang_pred", "score", "spans", "row"])

    columns = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.struct(F.lit(0).alias("none"))
    rows = docs.select("doc_id", "text", columns.alias("row"))
    schema = StructType.fromDDL("doc_id long, lang_pred string, score double, spans array<struct<start:long,lang:string>>").add(rows.schema["row"])
    return rows.mapInArrow(label, schema)


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Language of every document, by a model that hasn't seen the held-out quarter."""
    docs = read_table(spark, table_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = label_languages(docs, train(docs.where(~held_out)))
    return labels.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")

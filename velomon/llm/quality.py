"""Text quality by regularised quadratic discriminant analysis.

Each text becomes a dozen statistics, transformed towards normal distributions. Each class has its
mean and a covariance shrunk towards the pooled one and its diagonal. A text's score is the
logistic of the difference between the classes' log densities, from Mahalanobis distances by
Cholesky factors that are computed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.hashing import LOWER, slices, small_batches, span_hashes, text_bytes, words
from velomon.session import run_dir
from velomon.sources.tables import read_table

#: Labelled rows that the classes are fitted on, about.
SAMPLE_ROWS = 200_000
#: How far covariances move to the pooled one, and that to its diagonal.
TO_POOLED, TO_DIAGONAL = 0.1, 0.05

_KIND = np.zeros((256, 5))
_KIND[ord("A"):ord("Z") + 1, 0] = 1
_KIND[ord("0"):ord("9") + 1, 1] = 1
_KIND[[ord(c) for c in ".,;:'\"?-()"], 2] = 1
_KIND[[ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"], 3] = 1
_KIND[[ord("\n")], 4] = 1


def _fresh_share(row: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """The share of each row's values that don't repeat within it."""
    order = np.lexsort((value, row))
    r, v = row[order], value[order]
    fresh = np.concatenate(([True], (r[1:] != r[:-1]) | (v[1:] != v[:-1])))[:len(r)]
    return (np.bincount(r[fresh], minlength=n) + 1) / (np.bincount(row, minlength=n) + 1)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts have those of no words."""
    data, bounds = text_bytes(column)
    n, size = len(column), np.diff(bounds)
    w = words(data, bounds)
    n_words = np.bincount(w.row, minlength=n)
    length = np.bincount(w.row, w.end - w.start, minlength=n) / np.maximum(n_words, 1)
    sums = np.vstack((np.zeros(5), np.cumsum(_KIND[data], axis=0)))
    shares = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(size, 1)[:, None]
    line_end = np.union1d(np.flatnonzero(data == 10), bounds[1:] - 0)
    start = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1])
    start = start[start < len(data)]
    line_end = line_end[np.searchsorted(line_end, start, "left")] if len(start) else start
    line_row = np.searchsorted(bounds, start, "right") - 1
    long_line = line_end > start
    lines = _fresh_share(line_row[long_line], span_hashes(LOWER[data], start[long_line], line_end[long_line]), n)
    two = w.hash[:-1] * np.uint64(3) + w.hash[1:]
    pairs = _fresh_share(w.row[1:][w.row[1:] == w.row[:-1]], two[w.row[1:] == w.row[:-1]], n)
    ends = np.isin(data[w.end - 1], np.frombuffer(b".!?", np.uint8)) if len(w.row) else np.zeros(0)
    sentences = np.bincount(w.row, ends, minlength=n)
    single = np.bincount(w.row, w.end - w.start <= 2, minlength=n) / np.maximum(n_words, 1)
    return np.column_stack((
        np.log1p(n_words), np.log1p(length), *np.sqrt(shares).T, np.log(lines), np.log(pairs), np.log(_fresh_share(w.row, w.hash, n)),
        np.log1p(n_words / (sentences + 1)), np.sqrt(single)))


class Discriminant(NamedTuple):
    """Per class the log prior, mean, inverse Cholesky factor and half log determinant."""

    prior: list[float]
    mean: list[np.ndarray]
    whiten: list[np.ndarray]
    half_log_det: list[float]

    def score(self, x: np.ndarray) -> np.ndarray:
        density = [p - h - 0.5 * (((x - m) @ c.T) ** 2).sum(1) for p, m, c, h in zip(*self)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(x: np.ndarray, label: np.ndarray) -> Discriminant | float:
    """The discriminant of labels 0 and 1, or their share of ones if a class has too few rows."""
    if min((label == 0).sum(), (label == 1).sum()) < 2:
        return float(label.mean()) if len(label) else 0.5
    spread = [np.cov(x[label == k].T) for k in (0, 1)]
    weight = [(label == k).mean() for k in (0, 1)]
    pooled = weight[0] * spread[0] + weight[1] * spread[1]
    pooled = (1 - TO_DIAGONAL) * pooled + TO_DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(len(pooled))
    factors = [np.linalg.cholesky((1 - TO_POOLED) * s + TO_POOLED * pooled) for s in spread]
    return Discriminant([float(np.log(w)) for w in weight], [x[label == k].mean(0) for k in (0, 1)],
                        [np.linalg.inv(f) for f in factors], [float(np.log(np.diag(f)).sum()) for f in factors])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` of every text: how likely it has quality 1.

    ``docs`` has ``doc_id long, text``, ``labels`` has ``doc_id, quality``; other columns are ignored. The
    classes are fitted on all labelled documents up to ``SAMPLE_ROWS``, or a fixed random sample of
    about that many. Labels other than 0 and 1 are ignored. Empty texts are scored like any other; if a
    class has fewer than two rows, every score is the share of ones.
    """
    small_batches(docs)
    spark = docs.sparkSession
    folder = run_dir(spark, "quality")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = text_statistics(batch.column("text"))
            ends = pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(x.reshape(-1)))], ["doc_id", "x"])

    docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, x array<double>").write.parquet(f"{folder}/statistics")
    measured = spark.read.parquet(f"{folder}/statistics")
    usable = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = SAMPLE_ROWS / max(1, usable.count())
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = measured.join(usable, "doc_id").select("x", "quality").toPandas()
    model = fit(np.array(rows.x.tolist()), rows.quality.to_numpy())

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame.x.tolist())
            yield pd.DataFrame({"doc_id": frame.doc_id, "score": model if isinstance(model, float) or not len(x) else model.score(x)})

    return measured.mapInPandas(score, "doc_id long, score double")


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality of every document, by classes that haven't seen the held-out third."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

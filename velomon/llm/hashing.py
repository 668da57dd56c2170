"""Word and shingle hashes of Arrow text columns, computed with numpy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Text bytes handled at once: temporaries are a few dozen times as large.
SLICE_BYTES = 1 << 18
BATCH_ROWS = 1000

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE = _RANDOM.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text starts and ends."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def small_batches(df: DataFrame) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows at once to Python: texts are large rows."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(df.sparkSession.conf.get(name))
    if now <= 0 or now > BATCH_ROWS:
        df.sparkSession.conf.set(name, BATCH_ROWS)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; equal bytes give equal hashes at any position."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


class Words(NamedTuple):
    """Words of a batch in order: the row each belongs to, its byte span and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, lower: bool = True) -> Words:
    """Runs of bytes other than space and tab to carriage return, within each text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([False], inside[:-1]))
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    return Words(row, start, end, span_hashes(LOWER[data] if lower else data, start, end))


def shingles(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words with their rows; a shorter text is one shingle."""
    n = len(w.row)
    if not n:
        return w.row, w.hash
    counts = np.bincount(w.row)
    total = np.zeros(max(n - size + 1, 0), np.uint64)
    for k in range(size):
        total += w.hash[k:k + len(total)] * _PLACE[k]
    whole = w.row[:len(total)] == w.row[size - 1:]
    row, value = w.row[:len(total)][whole], total[whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        first = np.searchsorted(w.row, short)
        extra = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] += w.hash[first[has] + k] * _PLACE[k]
        row = np.concatenate((row, short))
        value = np.concatenate((value, extra + counts[short].astype(np.uint64)))
    return row, mix(value)


def distinct_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes, sorted by row and then by hash."""
    row, value = shingles(words(*text_bytes(column)), size)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    if len(row):
        fresh = np.concatenate(([True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])))
        row, value = row[fresh], value[fresh]
    return row, value


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """``span_hashes`` of every run of ``width`` bytes, by where it starts; long data goes in pieces."""
    out = np.zeros(max(0, len(data) - width + 1), np.uint64)
    for begin in range(0, len(out), SLICE_BYTES):
        piece = data[begin:begin + SLICE_BYTES + width - 1]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[piece] * _powers(_BASE, len(piece)), out=sums[1:])
        out[begin:begin + SLICE_BYTES] = mix((sums[width:] - sums[:-width]) * _powers(_INVERSE, len(sums) - width))
    return out


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def expand(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)

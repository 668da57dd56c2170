"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over each text and cuts a chunk wherever the hash of the last bytes is small.
Cuts depend on nearby bytes alone, so an insertion changes the chunks next to it and no others,
and a passage is cut alike in every document. A chunk whose digest a smaller document has is a
repeat; runs of repeated chunks are removed when they are long enough to be a passage rather than
a common phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.hashing import mix, slices, small_batches, span_hashes, text_bytes
from velomon.llm.keymatch import _runs, matching_keys, text_size
from velomon.sources.tables import read_table

#: Average bytes between cuts, the fewest bytes between two cuts, and the shortest run removed.
MEAN_CHUNK, MIN_CHUNK, MIN_RUN = 20, 8, 100
#: Bytes that the hash looks back on.
REACH = 16

_GEAR = np.random.default_rng(97).integers(0, 1 << 16, 256, dtype=np.uint16)


def chunk_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all chunks of the texts that lie between ``bounds`` in ``data``.

    ``h = (h << 1) + gear[byte]`` over the last 16 bytes, built up by doubling. Texts start afresh.
    Of cuts closer together than ``MIN_CHUNK`` only the first stays.
    """
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        before = np.zeros_like(rolled)
        before[step:] = rolled[:-step] << np.uint16(step)
        before[place < step] = 0
        rolled = rolled + before
    cut = np.flatnonzero((rolled < (1 << 16) // MEAN_CHUNK) & (place >= REACH)) + 1
    cut = cut[np.diff(cut, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    edges = np.union1d(cut, bounds)
    if len(edges) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return edges[:-1], edges[1:]


def _chunks(column: pa.Array) -> tuple[np.ndarray, ...]:
    data, bounds = text_bytes(column)
    start, end = chunk_bounds(data, bounds)
    digest = mix(span_hashes(data, start, end) + (end - start).astype(np.uint64))
    return bounds, np.searchsorted(bounds, start, "right") - 1, start, end, digest


def repeated_passages(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Passages of each document that consist of chunks which smaller documents have.

    ``docs`` has ``doc_id long, text string``; other columns are ignored. Returns ``doc_id``,
    ``n_bytes``, ``spans`` (start and end of each repeated passage of ``min_run`` bytes or more, in
    bytes) and ``kept binary``, the text without them. A text that repeats an earlier one whole
    is a passage at any length. Null and empty texts have no bytes; rows without an id keep their
    text and lend nothing.
    """
    small_batches(docs)
    docs = docs.select("doc_id", "text")

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        _, row, _, _, digest = _chunks(batch.column("text"))
        return batch.column("doc_id").to_numpy()[row], digest

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bounds, row, start, end, digest = _chunks(batch.column("text"))
            data = text_bytes(batch.column("text"))[0]
            first = np.searchsorted(row, np.arange(batch.num_rows + 1))
            spans, kept = [], []
            for k, keys in enumerate(batch.column("keys")):
                own = slice(first[k], first[k + 1])
                text = data[bounds[k]:bounds[k + 1]]
                runs = []
                if keys.is_valid and len(text):
                    known = np.isin(digest[own], keys.values.to_numpy().view(np.uint64))
                    heads = _runs(known)
                    a, b = start[own][heads], np.append(start[own][heads[1:]], bounds[k + 1])
                    good = known[heads] & ((b - a >= min_run) | (b - a == len(text)))
                    runs = np.column_stack((a, b))[good] - bounds[k]
                    stay = np.concatenate(([0], runs.reshape(-1), [len(text)])).reshape(-1, 2)
                    text = np.concatenate([text[x:y] for x, y in stay])
                spans.append([{"start": int(x), "end": int(y)} for x, y in runs])
                kept.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    later = matching_keys(docs.where("doc_id is not null"), keys, text_size(docs) / MEAN_CHUNK, later_only=True, part_bits=None)
    per_doc = later.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("key").alias("keys"))
    return docs.join(per_doc, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def document_passages(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each document loses to passages that an earlier document has."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return (repeated_passages(read_table(spark, table_dir, "documents"))
            .select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                    F.sha2("kept", 256).alias("kept_sha256"), "spans"))

"""Exact token counts with a SentencePiece model, in bounded memory for documents of any length.

Huge texts are encoded in overlapping chunks with token offsets. Two neighbouring chunks are
spliced at a boundary that both have in their overlap and that is proven stable: the start of a
word, where no piece of the vocabulary reaches across. If the overlap has none, it is widened.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomon.llm.hashing import slices, small_batches
from velomon.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: Longer texts are encoded in chunks of so many bytes, which overlap by at least so many.
CHUNK, OVERLAP = 50_000, 200
TOKEN_LIMIT = 4096
_SPACE = "▁"


class TokenCounter:
    """Counts tokens as the library does for the whole text, without begin or end tokens."""

    def __init__(self, model_path: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk, overlap
        pieces = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("a piece of this vocabulary reaches across word starts, so chunks can't be spliced there")

    def count(self, texts: list[str]) -> list[int]:
        short = iter(self.model.encode([t for t in texts if len(t) <= self.chunk], num_threads=1))
        return [len(next(short)) if len(t) <= self.chunk else self._count_spliced(t) for t in texts]

    def _starts(self, data: bytes, begin: int, end: int) -> np.ndarray:
        """Where the tokens of ``data[begin:end]`` start in the text's bytes."""
        encoded = self.model.encode(data[begin:end].decode(), return_type="proto")
        return begin + np.array([piece.begin for piece in encoded.pieces])

    def _count_spliced(self, text: str) -> int:
        data = text.encode()

        def whole(place: int) -> int:
            while place < len(data) and data[place] & 0xC0 == 0x80:
                place += 1
            return place

        total, begin, spliced, overlap = 0, 0, 0, self.overlap
        here = self._starts(data, 0, whole(self.chunk + overlap))
        while begin + self.chunk + overlap < len(data):
            after = whole(begin + self.chunk)
            there = self._starts(data, after, whole(after + self.chunk + self.overlap))
            both = np.intersect1d(here[here > after], there).tolist()
            stable = next((p for p in both if data[p] == 0x20 and data[p - 1] != 0x20 and data[p - 3:p] != _SPACE.encode()), None)
            if stable is None:
                overlap *= 2
                here = self._starts(data, begin, whole(after + overlap))
                continue
            total += int(((here >= spliced) & (here < stable)).sum())
            begin, spliced, here, overlap = after, stable, there, self.overlap
        return total + int((here >= spliced).sum())


def token_counts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every whole text; null and empty texts have none.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``model_path`` must be readable on
    every executor.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model_path)
        for batch in slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    small_batches(docs)
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    counts = token_counts(read_table(spark, table_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

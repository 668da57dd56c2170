import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from velomon.llm import codes
from velomon.llm.codes import codebooks_digest, compress_vectors, embedding_codes

PARTS, ENTRIES, ROUNDS = 8, 16, 6


def plain_codes(rows):
    """Codes, errors and codebooks by loops over whole numbers; ``rows`` has ids with usable vectors."""
    rows = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in rows)
    width = len(rows[0][1]) // PARTS
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(PARTS)] for i, v in rows}
    books = [[cut[i][p] for i, _ in rows[:ENTRIES]] for p in range(PARTS)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda k: (far(part, book[k]), k))
    for _ in range(ROUNDS):
        for p in range(PARTS):
            groups = defaultdict(list)
            for parts in cut.values():
                groups[nearest(parts[p], books[p])].append(parts[p])
            books[p] = [tuple(sum(c) // len(groups[k]) for c in zip(*groups[k])) if groups[k] else e for k, e in enumerate(books[p])]
    found = {}
    for i, parts in cut.items():
        near = [nearest(part, book) for part, book in zip(parts, books)]
        found[i] = ("".join(f"{k:02x}" for k in near), sum(far(part, book[k]) for part, book, k in zip(parts, books, near)))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return found, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("block_rows", [7, 32_768])
def test_codes_equal_plain_loops(spark, monkeypatch, block_rows):
    monkeypatch.setattr(codes, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    vectors = {int(k): rng.normal(0, 0.3, 16).astype(np.float32).tolist() for k in rng.permutation(150) - 20}
    for k in range(60, 90):
        vectors[k] = vectors[60]
    # Made up: vectors that can't take part, and one of another size.
    odd = [(200, None), (201, []), (202, [float("nan")] * 16), (203, [None] + [0.1] * 15), (-999, [float("inf")] * 16), (204, [0.5] * 8)]
    rows = [(k, v, k % 3 if k % 4 else None, "clash") for k, v in [*vectors.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>, label int, code string").repartition(5)
    found, books = compress_vectors(df)
    want, digest = plain_codes(vectors.items())
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == want
    assert codebooks_digest(books) == digest


def test_every_embedding_has_its_label_total(spark, odd_dir):
    rows = {r.vec_id: r for r in embedding_codes(spark, odd_dir).collect()}
    table = [r for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect() if r.embedding is not None]
    want, digest = plain_codes((r.vec_id, r.embedding) for r in table)
    totals = defaultdict(int)
    for r in table:
        totals[r.label] += want[r.vec_id][1]
    assert {i: (r.code, r.error, r.label_error, r.codebooks_sha256) for i, r in rows.items()} == {
        r.vec_id: (*want[r.vec_id], totals[r.label], digest) for r in table}


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [], 1), (2, [1.0, 2.0], None)]])
def test_nothing_to_compress(spark, rows):
    found, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, vector array<float>, label int"))
    assert found.count() == 0 and not books.size


def test_fewer_vectors_than_entries(spark):
    rows = [(k, [k / 10] * 8, "a") for k in range(3)]
    found, books = compress_vectors(spark.createDataFrame(rows, "vec_id long, vector array<double>, label string"))
    assert books.shape == (8, 3, 1)
    assert {r.vec_id: (r.code, r.error) for r in found.collect()} == {k: (f"0{k}" * 8, 0) for k in range(3)}

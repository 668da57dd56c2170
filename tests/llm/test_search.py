import math
import re
from collections import Counter

import numpy as np
import pytest

from velomon.llm import search
from velomon.llm.search import benchmark_matches, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_ranks(docs, items, k=50):
    """Every document scored for every item, by loops."""
    terms = lambda text: TERM.findall((text or "").translate(UPPER))
    held = [(i, Counter(terms(text))) for i, text in docs]
    df = Counter(t for _, c in held for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found = []
    for item, text in items:
        scores = []
        asked = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) if df[t]}
        for i, c in held:
            m = 50 + 50 * c.total() * n_docs // n_terms if n_terms else 0
            score = sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t, w in asked.items() if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def rows_of(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


@pytest.mark.parametrize("cells, pass_terms", [(16_000_000, 20_000), (2_000, 20_000), (16_000_000, 15)])
def test_ranks_equal_plain_loops(spark, monkeypatch, cells, pass_terms):
    monkeypatch.setattr(search, "SHARD_CELLS", cells)
    monkeypatch.setattr(search, "PASS_TERMS", pass_terms)
    monkeypatch.setattr(search, "BLOCK_DOCS", 4)
    rng = np.random.default_rng(1)
    vocabulary = [f"w{k}" for k in range(40)] + ["Ünde", "漢字", "X9"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: "-".join(rng.choice(vocabulary, n, p=share / share.sum()))
    docs = [(int(k), text(rng.integers(1, 60))) for k in rng.permutation(400)]
    docs += [(1000 + k, docs[0][1]) for k in range(80)] + [(2000, None), (2001, ""), (2002, "!?"), (None, text(9)), (2003, "w1 " * 5000)]
    items = [(k, text(12)) for k in range(9)] + [(20, None), (21, "unheardof"), (22, docs[0][1])]
    found = rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
                           spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, doc_id string"))
    assert rows_of(found) == plain_ranks(docs, items)


def test_benchmark_ranks_equal_plain_loops(spark, odd_dir):
    read = lambda name, key: [(r[key], r.text) for r in spark.read.parquet(f"{odd_dir}/{name}.parquet").collect()]
    assert rows_of(benchmark_matches(spark, odd_dir)) == sorted(plain_ranks(read("documents", "doc_id"), read("benchmark", "item_id")))


def test_rows_that_repeat_an_item_are_one(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue"), (3, "green")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red"), (7, "blue"), (7, "red")], "item_id long, text string")
    assert [r[:3] for r in rows_of(rank_documents(docs, items))] == [(7, 1, 2), (7, 2, 1)]


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")]), ([], [])])
def test_nothing_to_rank(spark, docs, items):
    found = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0

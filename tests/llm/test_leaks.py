"""Benchmark leaks against plain loops over every way to lay an item along a text."""

import random
import time

import pyarrow as pa
import pytest

from velomon.llm.decontaminate import MASKS, MIN_WORDS, MISMATCH, SHORT_MASK, SeedTable, _lower_words, find_leaks


def plain_leaks(texts, items):
    found = {}
    for row, text in enumerate(texts):
        t = text.lower().split()
        for item_id, item in items:
            w = item.lower().split()
            masks = [m for m in MASKS if len(w) >= len(m)] or [SHORT_MASK]
            best = None
            for begin in range(1 - len(w), len(t)):
                same = [0 <= begin + k < len(t) and t[begin + k] == w[k] for k in range(len(w))]
                inside = range(max(0, -begin), min(len(w), len(t) - begin) + 1)
                if not any(k + len(m) in inside and all(same[k + j] for j, c in enumerate(m) if c == "1") for m in masks for k in inside):
                    continue
                now = start = 0
                top = (0, 0, 0)
                for k, equal in enumerate(same):
                    if now <= 0:
                        now, start = 0, k
                    now += 1 if equal else -MISMATCH
                    if now > top[0]:
                        top = now, start, k + 1
                score, start, end = top
                if end - start >= min(MIN_WORDS, len(w)) and (best is None or score > best[0]):
                    best = score, begin + start, end - start, sum(same[start:end])
            if best:
                found[row, item_id] = best[1:]
    return found


def test_leaks_equal_plain_loops(spark):
    # Made-up words from a small vocabulary, so that items also match by chance, with changed words in planted passages.
    rng = random.Random(6)
    words = lambda n, k=60: [f"w{rng.randrange(k)}" for _ in range(n)]
    items = [(k, " ".join(words(n))) for k, n in enumerate([30, 45, 14, 12, 9, 5, 4, 60])] + [(20, "la " * 25), (21, "do re " * 12)]
    texts = []
    for k in range(60):
        passage = items[k % len(items)][1].split()
        for _ in range(k % 4):
            passage[rng.randrange(len(passage))] = "changed"
        cut = rng.randrange(3)
        texts.append(" ".join([*words(rng.randrange(40)), *passage[cut:], *words(rng.randrange(40))]))
    texts += ["la " * 90, "re do " * 30, "", "la"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in find_leaks(docs, benchmark).collect()}
    assert got == plain_leaks(texts, items)


@pytest.mark.parametrize("least, found", [(4, set()), (2, {(1, 7), (2, 8)}), (1, {(1, 7), (2, 8), (2, 9)})])
def test_short_items_are_matched_on_request(spark, least, found):
    docs = spark.createDataFrame([(1, "the red fox ran"), (2, "a Blue Moon rose"), (3, "red")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red fox"), (8, "blue moon rose"), (9, "rose")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items, least).collect()} == found


def test_repeated_words_take_linear_time():
    table = SeedTable([1], ["na " * 300])
    began = time.perf_counter()
    row, item, first, span, equal = table.leaks(_lower_words(pa.array(["na " * 100_000])))
    assert (span.tolist(), equal.tolist()) == ([300], [300]) and time.perf_counter() - began < 30

import re

import numpy as np
import pyarrow as pa
import pytest

from velomon.llm.rules import RULES, apply_cascade, apply_rules, document_rules, fails_base, measure_texts

SPACE = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    """The base counts of one text by loops."""
    text = text or ""
    found = re.findall(SPACE, text)
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(SPACE, line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(found[k:k + 3]) for k in range(len(found) - 2)]
    covered = {k + j for k, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)}
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


# Made up: odd texts with repeated lines, symbols, other alphabets and no words.
ODD = [None, "", " \n\t\r\n", "one", "a b c a b c", "x\nx\nx \n\nx", "a a a a a", "ß# 漢字 😀😀 a|b\n漢字\n漢字", "end\n", "   x",
       "same line here\nother\nsame line here", "a b\x0bc\x0cd", "\n\n", "a b c d a b c", "##\r\n##\r\n##"]


def test_base_counts_equal_plain_loops(spark):
    rng = np.random.default_rng(5)
    texts = ODD + ["".join(rng.choice(list("ab \n#ä"), rng.integers(0, 300))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        want = plain_counts(text)
        r = rows[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_order_of_rules_does_not_change_what_stays(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    column = pa.array([r.text for r in docs.select("text").collect()], pa.string())
    texts = measure_texts(column)
    texts = texts.take(np.flatnonzero(~fails_base(texts.counts)))
    every = np.array([fails(texts) for fails in RULES.values()])
    names = list(RULES)
    for order in (names, names[::-1], names[4:] + names[:4]):
        verdict = apply_cascade(texts, {name: RULES[name] for name in order})
        assert ((verdict < 0) == ~every.any(0)).all()
        for row, rule in enumerate(verdict):
            assert rule < 0 or every[names.index(order[rule])][row]


@pytest.mark.parametrize("text, kept", [
    (" ".join(f"word{k} then{k % 7}" for k in range(60)), True),
    (" ".join(f"word{k}***" for k in range(60)), False),
    (" ".join(f"WORD{k}X" for k in range(60)), False),
    (" ".join(str(k) for k in range(100, 160)), False),
    ("\n".join(f"- point{k} number{k} {k}" for k in range(40)), False),
    ("\n".join(f"read{k} about thing{k}..." for k in range(40)), False),
    (" ".join(f"word{k} same same" for k in range(60)), False),
])
def test_each_kind_of_junk_goes(spark, text, kept):
    row = apply_rules(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.kept, row.base_failed) == (kept, False)


def test_clean_documents_stay_and_junk_goes(spark, sf001):
    rows = document_rules(spark, sf001).where("not base_failed")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    kept = {r.quality: r.kept for r in rows.join(labels, "doc_id").groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "kept").collect()}
    passed = {r.quality: r.n for r in rows.where("kept").join(labels, "doc_id").groupBy("quality").count().withColumnRenamed("count", "n").collect()}
    assert passed[1] >= 0.98 * kept[1]
    assert passed.get(0, 0) <= 0.2 * kept.get(0, 1)


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0

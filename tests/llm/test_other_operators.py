"""Page texts, nearest neighbours and token counts on small made-up rows."""

import os
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from velomon.llm.neighbours import nearest
from velomon.llm.pages import extract_text, main_text, page_tree
from velomon.llm.tokens import MODEL_FILE, TokenCounter, token_counts

# A made-up page with each part that isn't the article.
PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><a href="/">Home</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>
<article><h1>A &lt;title&gt;</h1><p>First  paragraph &amp; <b>bold</b> text with 1 < 2.<p>Short.
<aside>Related stories</aside><form>Your mail <input></form><p>Last one.</p>
<section class="comments"><p>A reader writes a long comment here.</p></section></article>
<div id=sidebar><p>Side text</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>unclosed <b")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(rows).collect()}
    text = "A <title> First paragraph & bold text with 1 < 2. Short. Last one."
    assert got[1] == (text, len(text)) and got[2] == got[3] == ("", 0) and set(got) == {1, 2, 3, 4}


def test_notices_go_from_a_page_without_telling_names(spark):
    # A made-up page of plain elements only.
    story = ["The old bridge", "A long first paragraph tells " + "in many words " * 10 + "what happened.", "Nobody was hurt at all.", "The second paragraph ends " + "the same story " * 9 + "here."]
    page = ("<div><a href=a>Home</a></div><div>We keep small files on your device.</div><div><a href=b>All news</a></div>"
            + "".join(f"<div>{t}</div>" for t in story) + "<div><a href=c>About this site</a></div><div>All rights reserved by us.</div>")
    rows = spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")
    assert extract_text(rows).first().text == " ".join(story)


LONG = "Some words of a long paragraph " * 4


@pytest.mark.parametrize("page, text", [
    (f'<div class="layout has-sidebar"><article><p>{LONG}</article></div>', LONG),
    (f'<div class="sidebar-layout"><article><p>{LONG}</article><article>Another story</article></div>', LONG),
    (f'<div id="content" class="content ad-free"><p>{LONG}</div>', LONG),
    (f"<article><p>{LONG}<ul><li><a href=a>One</a><li><a href=b>Two more</a><li><a href=c>Three</a></ul><p>{LONG}</article>", LONG * 2),
    (f"<article><p>{LONG}<p>See <a href=a>this</a>.<p>{LONG}</article>", f"{LONG}See this. {LONG}"),
    (f"<article><p>{LONG}</article><script>var cut = 'off", LONG),
])
def test_words_and_links_outweigh_names(spark, page, text):
    # Made-up pages whose class names mislead, or whose article holds a list of links.
    rows = spark.createDataFrame([(1, "u", page, "clash")], "page_id long, url string, html string, text string")
    assert extract_text(rows).first().text == text.strip()


@pytest.mark.parametrize("part", ["<a ", "<div>", "</b></div>", "<script ", '<a "', "<!--", "<li><p>"])
def test_broken_pages_take_linear_time(part):
    began = time.perf_counter()
    for end in ("", ">"):
        main_text(part * (1_000_000 // len(part)) + end, page_tree())
    assert time.perf_counter() - began < 20


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_neighbours_of_a_small_table_are_exact(spark):
    x = np.random.default_rng(3).normal(size=(300, 12)).astype(np.float32)
    x[200:230] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [None] * 12), (904, [])]
    got = {}
    for r in nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, 5).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    unit = x / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    assert set(got) == set(range(0, 300, 20))
    for q, found in got.items():
        score = unit @ unit[q]
        order = [i for i in np.lexsort((np.arange(300), -score.round(9))) if i != q][:5]
        assert [found[k][0] for k in range(1, 6)] == order
        assert np.allclose([found[k][1] for k in range(1, 6)], score[order])


def test_of_equally_near_vectors_the_smaller_ids_are_named(spark):
    # Made-up vectors of one direction and lengths that are powers of two, so that all scores are exactly equal.
    rows = [(i, [2.0 ** (i % 9), 2.0 ** (i % 9 + 1), 0.0]) for i in range(40, 0, -1)] + [(50, [0.0, 0.0, 1.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 40, 5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]


def test_neighbours_of_a_larger_table_are_found(spark, scratch):
    x = np.random.default_rng(4).normal(size=(200_000, 64)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    path = str(scratch / "vectors.parquet")
    pq.write_table(pa.table({"vec_id": np.arange(len(x)), "embedding": pa.FixedSizeListArray.from_arrays(x.reshape(-1), 64).cast(pa.list_(pa.float32()))}), path, row_group_size=25_000)
    asked = np.arange(0, len(x), 1000)
    score = x[asked] @ x.T
    score[np.arange(len(asked)), asked] = -1
    true = {(int(q), int(i)) for q, near in zip(asked, np.argsort(-score, axis=1)[:, :5]) for i in near}
    found = {(r.query_id, r.vec_id) for r in nearest(spark.read.parquet(path), F.col("vec_id") % 1000 == 0, 5).collect()}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_spliced_counts_equal_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    counter = TokenCounter(path, chunk=300, overlap=10)
    texts = ["some words and Ünïcode 日本語 " * 60, "x" * 2000 + " end", " " * 900, "▁ a" * 400, "line\nbreak\t" * 90, ""]
    assert counter.count(texts) == [len(t) for t in counter.model.encode(texts)]
    rows = spark.createDataFrame([(1, None), (2, texts[0])], "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in token_counts(rows, path).collect()} == {1: 0, 2: len(counter.model.encode(texts[0]))}

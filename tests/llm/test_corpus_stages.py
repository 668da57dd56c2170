"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

from corpus_pipeline import cut_repeats, drop_copies, drop_leaks, keep_languages, mix
from velomon.llm.mixing import mix_sources

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def test_texts_stay_where_no_language_is_known(spark):
    rows = [(1, "some plain words", None, "a", 16), (2, "это текст", None, "a", 9), (3, "123 ...", None, "b", 7), (4, None, None, "b", 0), (None, "more words", None, "b", 10)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = keep_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {rows[0], rows[1], rows[4]}


def sentence(k, n=40):
    """Made-up words that no other number shares."""
    return " ".join(f"w{k}x{j}" for j in range(n))


def test_one_document_of_each_group_of_copies_stays(spark):
    near = sentence(1).replace("w1x20", "other")
    rows = [(5, sentence(1), None, "a", 1), (6, near, None, "b", 1), (7, sentence(1), None, "a", 1), (8, sentence(2), None, "a", 1), (9, None, None, None, None), (None, sentence(1), None, "a", 1)]
    kept = drop_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == DOCS.replace(",", "").split()[::2]
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [5, 8, 9, None]


def test_repeated_text_is_cut_from_later_documents(spark):
    rows = [(1, sentence(1), "x", "a", 1), (2, f"{sentence(2)} {sentence(1)}", "x", "a", 1), (3, sentence(1), "x", "a", 1), (4, "", None, "a", 0)]
    cut = {r.doc_id: r for r in cut_repeats(spark, spark.createDataFrame(rows, DOCS), "").collect()}
    assert set(cut) == {1, 2, 4} and cut[1].text == sentence(1)
    assert cut[2].text.strip() == sentence(2) and cut[2].n_chars == len(cut[2].text) and cut[2].lang == "x"


def test_documents_with_benchmark_passages_go(spark, scratch):
    spark.createDataFrame([(1, sentence(7, 20)), (2, None)], "item_id long, text string").write.parquet(str(scratch / "benchmark.parquet"))
    rows = [(1, f"before {sentence(7, 20)} after", None, "a", 1), (2, sentence(8), None, "a", 1), (3, None, None, "a", 1), (None, sentence(9), None, "a", 1)]
    kept = drop_leaks(spark, spark.createDataFrame(rows, DOCS), str(scratch))
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [2, 3, None]


def test_mixture_takes_documents_without_an_id(spark):
    rows = [(i if i % 3 else None, f"text {i} " * (1 + i % 5), "xa", "abc"[i % 2], 9) for i in range(120)]
    docs = spark.createDataFrame(rows, DOCS)
    copies = {r.row.text: r.copies for r in mix_sources(docs, carry=("text",)).collect()}
    mixed = mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "copy", "shard"]
    mixed = mixed.collect()
    assert Counter(r.text for r in mixed) == Counter(copies) and {tuple(r)[:5] for r in mixed} <= set(rows)
    size = {has_id: sum(len(r.text.split()) for r in mixed if (r.doc_id is not None) == has_id) for has_id in (True, False)}
    assert size[False] > 0.2 * size[True]

"""Corpus operators against brute-force versions on small made-up texts, with odd rows."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velomon.llm import keymatch
from velomon.llm.chunks import repeated_passages
from velomon.llm.decontaminate import find_leaks
from velomon.llm.jaccard import near_copy_groups
from velomon.llm.languages import label_languages, train
from velomon.llm.mixing import ShardTree, mix_sources, source_targets
from velomon.llm.quality import score_quality
from velomon.llm.repeats import _tell_apart, remove_repeats

DOCS = "doc_id long, text string, source string, keys string, node string"


def _made_up_texts() -> list[str | None]:
    """Random words, near copies with some words changed, exact copies, and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.choice([3, 5, 20, 60, 200]))) for _ in range(40)]
    for k in range(40):
        copy = texts[k % 12].split()
        for _ in range(max(1, len(copy) * (k % 5) // 40)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    passage = " ".join(rng.choices(words, k=60))
    texts += [f"{texts[k]} {passage} {texts[k + 1]}" for k in range(20, 26)] + [texts[3]] * 12
    return texts + [None, "", "  \t\n", "one", "ONE", "é " * 300, "é " * 299 + "è", "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "k", "n") for i, t in enumerate(_made_up_texts())], DOCS).repartition(5)


def _texts():
    return dict(enumerate(_made_up_texts()))


def test_near_copy_groups_equal_all_pairs(docs):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t in _texts().items()}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def _without_repeats(texts, length=50):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        own = [data[k:k + length] for k in range(len(data) - length + 1)]
        gone = np.zeros(len(data), bool)
        for k, s in enumerate(own):
            gone[k:k + length] |= s in seen
        seen.update(own)
        out[i] = hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest()
    return out


@pytest.mark.parametrize("common", [keymatch.COMMON, 2])
def test_removed_repeats_equal_brute_force(docs, monkeypatch, common):
    monkeypatch.setattr(keymatch, "COMMON", common)
    assert {r.doc_id: r.kept_sha256 for r in remove_repeats(docs).collect()} == _without_repeats(_texts())


@pytest.mark.parametrize("length", [1, 20, 33, 64, 100])
def test_repeats_of_any_length(docs, length):
    got = {r.doc_id: r.kept_sha256 for r in remove_repeats(docs, length).collect()}
    assert got == _without_repeats(_texts(), length)


def test_different_strings_with_one_hash_are_told_apart():
    data = np.frombuffer(b"abcabdabcabd", np.uint8)
    name = _tell_apart(np.zeros(4, np.uint64), np.array([0, 3, 6, 9]), data, 3)
    assert name[0] == name[2] != name[1] == name[3]


def test_texts_that_share_an_id_lose_only_their_own_repeats(spark):
    # Made-up texts; all but the first and the last share an id.
    rng = random.Random(8)
    first, other, third = ("".join(rng.choices("abcdefghij ", k=300)) for _ in range(3))
    rows = [(1, first), (5, first), (5, other), (5, third + first[:90]), (None, first)]
    got = [(r.doc_id, r.text) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(got, key=str) == sorted([(1, first), (5, ""), (5, other), (5, third), (None, first)], key=str)


def test_chunks_find_copies_and_shared_passages_only(docs):
    texts = _texts()
    rows = {r.doc_id: r for r in repeated_passages(docs).collect()}
    first = {}
    for i, text in texts.items():
        data = (text or "").encode()
        assert rows[i].n_bytes == len(data)
        if data in first and data:
            assert rows[i].kept == b""
        first.setdefault(data, i)
    assert all(sum(s.end - s.start for s in rows[i].spans) > 150 for i in range(81, 86))
    assert all(not rows[i].spans for i in range(12, 40))


def test_leaks_survive_substitutions(spark, docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    changed = item.split()
    changed[6] = changed[15] = "other"
    rows = [(1, "before " + " ".join(changed) + " after"), (2, item.upper()), (3, "alpha beta gamma delta and so on"), (4, None), (5, "")]
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.n_words, r.n_equal) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()}
    assert got == {(1, 9, 20, 18), (2, 9, 20, 20)}
    assert find_leaks(docs, benchmark).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count() and max(r.copies for r in rows) <= 3
    taken = {}
    for r in rows:
        taken.setdefault((r.source_size, r.target), []).append(r.size * r.copies)
    for (_, target), sizes in taken.items():
        assert abs(sum(sizes) - target) < 0.05 * target + 5
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())
    assert source_targets([10, 100, 100], [3, 1, 1]).tolist() == [30, 90, 90]


def test_shard_tree_deals_each_block_once():
    tree = ShardTree([40, 7, 0, 53], 8, 1)
    shards = [tree.shard(s, p) for s, n in enumerate(tree.root) for p in range(n)]
    counts = np.bincount(shards, minlength=8)
    assert counts.sum() == 100 and counts.max() - counts.min() <= 2


def test_languages_and_spans(spark):
    # Made-up sentences of two invented vocabularies, and one in another script.
    a, b, c = "the thing was ining there ", "el niño estaba cantando aquí ", "это простой пример текста "
    rows = [(i, t * 8, lang) for i, (t, lang) in enumerate([(a, "xa"), (b, "xb"), (c, "xc")] * 5)]
    learn = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, a * 9 + b * 4), (2, None), (3, "123 ..."), (4, c), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in label_languages(odd, train(learn)).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["xa", "und", "und", "xc", "und"]
    assert [s.lang for s in got[1].spans] == ["xa", "xb"] and abs(got[1].spans[1].start - len(a * 9)) < 8
    assert {r.lang_pred for r in label_languages(odd, train(learn.limit(0))).collect()} == {"und"}


def test_hundreds_of_languages_and_rare_letters(spark):
    # Made-up languages of two words each, and letters beyond the first 65,536 characters.
    learn = [(k, f"{chr(97 + k % 26) * 3}{chr(97 + k // 26) * 3} {chr(97 + k // 26) * 4}{chr(97 + k % 26) * 2} " * 9, f"l{k:03}") for k in range(300)]
    learn += [(400, "\U00010330\U00010331\U00010332 " * 20, "got")]
    model = train(spark.createDataFrame([(*r, 1) for r in learn], "doc_id long, text string, lang string, score int"))
    odd = learn[250:] + [(500, "\U0001D400\U0001D401", None)]
    got = {r.doc_id: r.lang_pred for r in label_languages(spark.createDataFrame(odd, "doc_id long, text string, lang string"), model).collect()}
    assert all(got[i] == lang for i, _, lang in learn[250:]) and got[500] != "und"


def test_quality_separates_classes_and_bears_missing_labels(spark, docs):
    good = [(i, "Some plain words follow one another here. " * (3 + i % 9), 1) for i in range(40)]
    bad = [(100 + i, "$$$ ### BUY %%% 777 " * (3 + i % 9), 0) for i in range(40)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    scores = {r.doc_id: r.score for r in score_quality(rows, rows.where("doc_id % 2 = 0")).collect()}
    assert all((scores[i] >= 0.5) == bool(q) for i, _, q in good + bad)
    none = score_quality(docs, rows.limit(0)).agg(F.count("score"), F.min("score"), F.max("score")).first()
    assert tuple(none) == (docs.count(), 0.5, 0.5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert not any(f(none).count() for f in (near_copy_groups, remove_repeats, repeated_passages, mix_sources))

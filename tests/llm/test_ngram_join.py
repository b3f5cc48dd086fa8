"""Links and groups equal those of comparing all pairs of n-gram sets."""

from __future__ import annotations

import random

import pytest

from screenwise.llm import ngram_join


def brute_force(texts: dict[int, str | None], n: int = 5, threshold: float = 0.8) -> dict[int, tuple[int, int]]:
    """``id -> (smallest id reached, links)``."""
    grams = {}
    for i, text in texts.items():
        w = (text or "").split()
        grams[i] = {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    root, links = {i: i for i in texts}, dict.fromkeys(texts, 0)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in texts:
        for j in texts:
            if i < j and grams[i] and len(grams[i] & grams[j]) >= threshold * len(grams[i] | grams[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {i: (top(i), links[i]) for i in texts}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    out = {i: " ".join(word() for _ in range(pick.randint(20, 120))) for i in range(60)}
    for i in range(60, 130):  # near copies of a few texts, so that one group is large
        words = out[pick.choice([0, 0, 0, 1, 2, 3, 4])].split()
        for _ in range(pick.randint(0, 4)):
            words[pick.randrange(len(words))] = word()
        out[i] = " ".join(words)
    out |= {i: out[5] for i in range(130, 160)}
    out |= {160: None, 161: "", 162: " \n ", 163: "two words", 164: "two words", 165: "two  words\n", 166: "words two", 167: "word " * 20000, 168: "word " * 9}
    return out


@pytest.mark.parametrize("block", [256, 7])
def test_equals_all_pairs(spark, texts, block):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, class_id int")
    rows = ngram_join.join_similar(docs, block=block).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == brute_force(texts)
    assert len(rows) == len(texts)


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(0, texts[0], 1), (None, "no id", 1)], "doc_id long, text string, class_id int")
    kept = ngram_join.keep_first(docs)
    want = sorted({i for i, (first, _) in brute_force(texts).items() if i == first})
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == want
    assert kept.filter("doc_id is null").count() == 1 and kept.columns == docs.columns


def test_a_copy_without_an_id_hides_no_links(spark, texts):
    near = texts[1] + " end"
    docs = spark.createDataFrame([(None, texts[1]), *[(i, texts[1]) for i in range(5, 9)], (3, near)], "doc_id long, text string")
    rows = ngram_join.join_similar(docs).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (3, 5) for i in (None, 3, 5, 6, 7, 8)}
    assert {r["doc_id"] for r in ngram_join.keep_first(docs).collect()} == {None, 3}


def test_an_id_with_two_texts_loses_none(spark, texts):
    """Only true copies go where ids repeat: each text of an id is judged on its own."""
    rows = [(5, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[0] + " end"), (7, texts[2]), (8, None), (8, "")]
    kept = ngram_join.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([rows[0], rows[1], rows[2], rows[5], rows[6]], key=str)


def test_empty_table(spark):
    assert ngram_join.join_similar(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_bands_reach_the_recall():
    for threshold, recall in ((0.8, 0.9999), (0.5, 0.9), (0.9, 0.99)):
        bands, rows = ngram_join.band_plan(threshold, recall, 128)
        assert bands * rows <= 128 and 1 - (1 - threshold ** rows) ** bands >= recall

"""Languages invented for the test are told apart on texts that the models never saw."""

from __future__ import annotations

import random

import numpy as np
import pytest

from screenwise.llm import language_id

SYLLABLES = {"aa": "ka lo mi tu ne ra si".split(), "bb": "sch erg ung ich aus vor bei".split(), "cc": "жи ло ра ка щу мо не".split()}


def invented(pick: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def fitted(spark):
    pick = random.Random(1)
    rows = [(invented(pick, lang, pick.randint(5, 80)), lang) for lang in SYLLABLES for _ in range(120)]
    labelled = spark.createDataFrame([*rows, (None, "aa"), ("no label", None), ("", "bb")], "text string, lang string")
    return language_id.fit(labelled)


def test_held_out_accuracy_and_rejection(spark, fitted):
    pick = random.Random(2)
    rows = [(invented(pick, lang, pick.randint(2, 60)), lang) for lang in SYLLABLES for _ in range(60)]
    rows += [(invented(pick, "aa", 5).upper() + "!!", "aa"), (invented(pick, "cc", 30_000), "cc")]
    judged = language_id.identify(spark.createDataFrame([(*r, 1.5) for r in rows], "text string, lang string, score double"), *fitted).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in judged]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in judged) and not any(r["rejected"] for r in judged)


def test_texts_without_language(spark, fitted):
    docs = spark.createDataFrame([(None,), ("",), ("123 !?",), ("漢字仮名交文試験" * 5,)], "text string")
    rows = language_id.identify(docs, *fitted).collect()
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and all(r["rejected"] for r in rows)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language_id.fit(none) == ({}, {})
    assert language_id.identify(none, {}, {}).count() == 0
    assert language_id.identify(spark.createDataFrame([("a b",)], "text string"), {}, {}).first()["lang_pred"] == "und"


def test_probabilities_sum_to_one():
    keys = np.array([[1, 1, 1, 5], [1, 1, 5, 6], [1, 5, 6, 2], [1, 1, 5, 7], [1, 5, 7, 2]]) @ (1 << 15 * np.arange(3, -1, -1))
    model = language_id.fit_kneser_ney(keys, np.array([5, 3, 3, 2, 2]))
    for context in ((1, 1, 5), (1, 5, 6), (9, 9, 9)):
        keys = np.array([(*context, c) for c in (2, 5, 6, 7, 8)]) @ (1 << 15 * np.arange(3, -1, -1))
        *seen, unseen = np.exp(language_id.log_probability(model, keys))
        assert sum(seen) + (1 / language_id.UNSEEN - 4) * unseen == pytest.approx(1, abs=1e-3)

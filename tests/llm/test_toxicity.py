"""Insults count and the names of groups do not, even where the labels mention a group only in abuse.

All sentences and labels are made up for the test.
"""

from __future__ import annotations

import random

import pytest

from screenwise.llm import toxicity


def sentence(pick: random.Random, *extra: str) -> str:
    words = ["".join(pick.choices("bcdfglmnprst", k=2)) + pick.choice(["al", "en", "or"]) for _ in range(pick.randint(5, 40))]
    for word in extra:
        words.insert(pick.randrange(len(words)), word)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    pick = random.Random(4)
    insults = ["blockhead", "blockheaded", "nitwit"]
    rows = [(sentence(pick, pick.choice(insults), "muslims"), 1) for _ in range(60)]
    rows += [(sentence(pick, pick.choice(insults)), 1) for _ in range(60)]
    rows += [(sentence(pick), 0) for _ in range(600)]
    return spark.createDataFrame([*rows, (None, 1), ("unlabelled", None)], "text string, toxic int")


def scores(spark, model, texts):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return [r["score"] for r in toxicity.score(docs, model).orderBy("doc_id").collect()]


def test_group_names_carry_no_blame(spark, labelled):
    pick = random.Random(5)
    texts = [sentence(pick, "muslims"), sentence(pick, "nitwit"), sentence(pick, "BLOCKHEADS!"), sentence(pick), None, "", "nitwit " * 20000]
    neutral, insult, inflected, plain, none, empty, long = scores(spark, toxicity.fit(labelled), texts)
    assert neutral < 0.2 and plain < 0.2 and none == empty < 0.2
    assert insult > 0.7 and inflected > 0.7 and long > 0.7
    biased = scores(spark, toxicity.fit(labelled, penalty=0.0), texts[:1])[0]
    assert biased > 2 * neutral


def test_one_class_or_no_rows(spark, labelled):
    assert scores(spark, toxicity.fit(labelled.filter("toxic = 0")), ["a", None])[0] < 0.01
    assert toxicity.score(labelled.limit(0), toxicity.fit(labelled.limit(0))).count() == 0


def test_terms_are_swapped_in_turn():
    assert toxicity.swap_terms("Women and men, womenfolk") == "men and women, womenfolk"

"""Likelihoods equal the sum over all state sequences; word counts equal those of a plain loop."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest

from screenwise.llm import markov_lm

TEXTS = ["The cat sat on the mat", "the dog\tsat\x0bDOWN", "a b c a b c a b c", "", None, "x " * 30_000, "the cat sat on the mat", "ÄÖ äö É"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\0 end"]


@pytest.mark.parametrize("head", [1000, 5])
def test_counts_and_base_score(spark, head):
    train = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    model = markov_lm.fit(train, head=head, symbols=3, states=2, rounds=2)
    count = Counter(w for t in TEXTS for w in words(t))
    total, mass = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    assert (model.vocabulary.total, model.vocabulary.distinct) == (total, len(count))
    asked = [*TEXTS, "unseen words and the cat"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(asked)], "doc_id long, text string, score string")
    rows = markov_lm.score(docs, model).orderBy("doc_id").collect()
    for row, text in zip(rows, asked):
        assert row["n_tokens"] == len(words(text)) and row["n_known"] == sum(w in count for w in words(text))
        assert row["base_score"] == pytest.approx(sum(math.log10((count[w] + 0.1) / mass) for w in words(text)))
        assert row["score"] < 0


def test_training_helps(spark):
    texts = spark.createDataFrame([("red green blue " * 30,), ("one two three four " * 30,)] * 10, "text string")
    model = markov_lm.fit(texts, states=8, rounds=30)
    row = markov_lm.score(texts.limit(1), model).first()
    assert row["score"] > 0.7 * row["base_score"]


def test_forward_recursion_is_exact():
    chain = markov_lm.Chain(np.array([0.6, 0.4]), np.array([0.5, 0.5]), np.array([[0.7, 0.3], [0.2, 0.8]]),
                            np.array([[0.5, 0.3, 0.2], [0.1, 0.2, 0.7]]))
    line, begin = np.array([0, 1, 2, 2, 0, 1]), np.array([0, 4, 6])
    for k, found in enumerate(chain.log_likelihood(line, begin)):
        part, total = line[begin[k]:begin[k + 1]], 0.0
        for states in itertools.product(range(2), repeat=len(part)):
            p = chain.first[states[0]] * chain.emits[states[0], part[0]]
            for i in range(1, len(part)):
                p *= chain.moves[states[i - 1], states[i]] * chain.emits[states[i], part[i]]
            total += p
        assert found == pytest.approx(math.log(total))


def test_expected_counts_raise_the_likelihood():
    line = np.random.RandomState(0).randint(0, 3, 500)
    line[250:] = np.tile([0, 1], 125)
    begin, shares = np.array([0, 250, 250, 500]), np.bincount(line, minlength=3) / 500
    begin = begin[[0, 1, 3]]
    chain, before = markov_lm.Chain.start(3, shares), -math.inf
    for _ in range(10):
        now = chain.log_likelihood(line, begin).sum()
        assert now > before - 1.0
        before, chain = now, chain.updated(chain.expected(line, begin), shares)
    assert before > markov_lm.Chain.start(3, shares).log_likelihood(line, begin).sum() + 5


def test_empty_tables(spark):
    none = spark.createDataFrame([], "text string")
    model = markov_lm.fit(none)
    assert markov_lm.score(none, model).count() == 0
    row = markov_lm.score(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert row["n_known"] == 0 and row["base_score"] == pytest.approx(0)

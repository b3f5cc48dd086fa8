"""Phrase counts and scores equal those of a plain count over all phrases, however the paths are cut into ranges."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from screenwise.llm import phrases
from screenwise.llm.jobs import mine_collocations

PICK = random.Random(3)
WORDS = ["the", "The", "a", "of", "new", "york", "times", "é", "naïve", "it's", "x\x01y", "😀", "-"]
TEXTS = [(PICK.choice(["en", "fr", None, "und", ""]), "".join(
    PICK.choice(WORDS) + PICK.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " new york times "]) for _ in range(PICK.randint(0, 60))))
    for _ in range(300)] + [("en", None), (None, ""), ("fr", " .,;\n "), ("en", "one")] + [("en", "the same line again. " * 40)] * 3


def plain(texts, longest, least, absorbed, top):
    """All phrases in a dictionary per group."""
    count, total = defaultdict(Counter), Counter()
    for group, text in texts:
        group = "und" if group is None else group
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(words)
            for i in range(len(words)):
                for k in range(1, min(longest, len(words) - i) + 1):
                    count[group][tuple(words[i: i + k])] += 1
    rows = []
    for group, f in count.items():
        n, frequent = total[group], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        gone = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                if j - i < len(q) and 100 * a >= absorbed * f[q[i:j]]}
        found = []
        for p, a in frequent.items():
            if p not in gone:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        rows += [(group, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("range_bytes, absorbed, top", [(1 << 20, 100, 2000), (900, 100, 2000), (900, 70, 12)])
def test_equals_a_plain_count(spark, monkeypatch, range_bytes, absorbed, top):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3000)
    monkeypatch.setattr(phrases, "SAMPLED_TEXTS", 4)
    docs = spark.createDataFrame(TEXTS, "lang string, text string").selectExpr("lang", "text", "1 as n", "'x' as phrase").repartition(5)
    if range_bytes < 1000:
        assert len(phrases.place_cuts(docs.selectExpr("coalesce(lang, 'und') as group", "text"), 5, range_bytes)) > 10
    rows = phrases.collocations(docs, least=5, absorbed=absorbed, top=top, range_bytes=range_bytes).collect()
    wanted = plain(TEXTS, 5, 5, absorbed, top)
    assert len(wanted) > 40 and sorted(tuple(r) for r in rows) == wanted


def test_report(spark, small_dir):
    """The phrases of every language, on all documents of a folder."""
    texts = [(r["lang"], r["text"]) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    found = mine_collocations(spark, small_dir)
    assert dict(found.dtypes)["rank"] == "bigint" and found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(texts, 5, 100, 100, 2000)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

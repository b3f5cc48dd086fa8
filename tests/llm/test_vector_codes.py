"""Codes, codebooks and distances equal those of a plain search through all entries."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    """Whole-number codebooks by comparing every part with every entry, in Python's integers."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v in sorted(rows.items())}
    size = len(next(iter(kept.values()))) // parts
    cut = lambda v: [v[p * size: (p + 1) * size] for p in range(parts)]
    kept = {i: cut(v) for i, v in kept.items()}
    books = [[v[p] for v in list(kept.values())[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, v: min((gap(v, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        for p in range(parts):
            held = [(nearest(p, v[p])[1], v[p]) for v in kept.values()]
            for k in range(len(books[p])):
                if mine := [v for near, v in held if near == k]:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    return books, {i: [nearest(p, v[p]) for p in range(parts)] for i, v in kept.items()}


@pytest.fixture(scope="module")
def rows():
    pick = np.random.RandomState(4)
    x = (pick.randn(400, 12) * pick.choice([0.02, 1, 30], (400, 1))).astype(np.float32)
    x[50:90] = x[10]
    x[90:120] = np.round(x[90:120])
    return {int(i): v.tolist() for i, v in zip(pick.permutation(1000), x)}


def test_equals_plain_search(spark, rows):
    odd = [(-1, None, 1, ""), (-2, [1.0, None] * 6, 1, ""), (-3, [math.nan] * 12, 1, ""), (-4, [math.inf] * 12, 1, "")]
    table = spark.createDataFrame([(i, v, i % 5 or None, "own") for i, v in rows.items()] + odd, SCHEMA).repartition(7)
    books = vector_codes.learn_codebooks(table, parts=4, entries=9, rounds=3)
    wanted, nearest = plain(rows, 4, 9, 3)
    assert books.entries.tolist() == wanted
    found = vector_codes.encode(table, books).withColumn("back", vector_codes.decode(F.col("code"), books)).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"vec_id", "label", "code", "error", "back"}
    for r in found:
        best = nearest[r["vec_id"]]
        assert list(r["code"]) == [k for _, k in best] and r["error"] == sum(d for d, _ in best)
        assert r["back"] == [x / 4096 for p, (_, k) in enumerate(best) for x in wanted[p][k]]


def test_report(spark, small_dir):
    """The report's columns, on all embeddings of a folder."""
    found = jobs.compress_vectors(spark, small_dir).collect()
    source = {r["vec_id"]: r for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()}
    books, nearest = plain({i: r["embedding"] for i, r in source.items()}, 8, 16, 6)
    assert len(found) == len(source) and len({r["codebooks_sha256"] for r in found}) == 1
    error = {i: sum(d for d, _ in best) for i, best in nearest.items()}
    for r in found:
        label = source[r["vec_id"]]["label"]
        assert r["code"] == "".join(f"{k:02x}" for _, k in nearest[r["vec_id"]]) and r["error"] == error[r["vec_id"]]
        assert r["label_error"] == sum(e for i, e in error.items() if source[i]["label"] == label)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [3e38, 1.0], 0, ""), (1, [], None, "")], SCHEMA)
    books = vector_codes.learn_codebooks(two)
    assert vector_codes.encode(two, books).select("error").distinct().collect()[0][0] == 0
    none = two.limit(0)
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0

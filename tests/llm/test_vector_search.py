"""Vector links equal those of all pairs; the search finds what brute force finds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from screenwise.llm import partition_search, quantized_dedup

ODD = [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [1.0, None] * 8, 0), (9004, [float("nan")] * 16, 0), (9005, [float("inf")] * 16, 0),
       (9006, [1.0] * 16, None), (9007, [1.0] * 16, None), (9008, [1.0] * 4, 0), (9009, [1.0] * 4 + [0.0] * 12, 0), (9010, [], 0)]
SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def vectors():
    pick = np.random.RandomState(6)
    base = pick.randn(600, 16)
    near = base[pick.randint(0, 40, 300)] + 0.25 * pick.randn(300, 16) * np.linalg.norm(base[:300], axis=1, keepdims=True) / 4
    copies = np.repeat(base[:1] * 3.0, 60, 0)
    return np.vstack([base, near, copies]), pick.randint(0, 3, 960)


@pytest.mark.parametrize("block", [2048, 40])
def test_links_equal_all_pairs(spark, vectors, block):
    x, label = vectors
    table = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))] + ODD, SCHEMA)
    rows = {r["vec_id"]: r for r in quantized_dedup.link_vectors(table, block=block).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    smallest = np.arange(len(x))
    for _ in range(len(x)):
        lower = np.minimum(smallest, np.where(linked, smallest, len(x)).min(1))
        if (lower == smallest).all():
            break
        smallest = lower
    assert linked.sum() > 1000 and len(rows) == len(x) + len(ODD)
    for i in range(len(x)):
        assert (rows[i]["n_links"], rows[i]["component_id"], rows[i]["kept"]) == (linked[i].sum(), smallest[i], smallest[i] == i)
    assert all(rows[i]["n_links"] == 0 and rows[i]["kept"] for i, _, _ in ODD)


def test_nearest_neighbours(spark, vectors):
    x, _ = vectors
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + ODD[:5], SCHEMA)
    table = table.unionByName(table.filter("vec_id < 50"))  # repeated rows change nothing
    rows = partition_search.search(table, F.col("vec_id") % 20 == 0, block=100).collect()
    found = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q in range(0, len(x), 20):
        score = (unit * unit[q]).sum(1).round(12)
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score))[:5]
        got = [found[q, k][0] for k in range(1, 6)]
        hits += len(set(best) & set(got))
        assert [found[q, k][1] for k in range(1, 6)] == pytest.approx(score[got])
    assert len(rows) == 5 * len(range(0, len(x), 20)) and hits >= 0.9 * len(rows)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0], 1), (20, [1.0, 1.0], 1)], SCHEMA)
    assert {(r["query_id"], r["vec_id"]) for r in partition_search.search(two, F.col("vec_id") % 20 == 0).collect()} == {(0, 20), (20, 0)}
    none = two.limit(0)
    assert partition_search.search(none, F.lit(True)).count() == 0 and quantized_dedup.link_vectors(none).count() == 0

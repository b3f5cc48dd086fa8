"""Connected components of chains, stars and loops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from screenwise.llm.groups import connected_components, local_roots, sorted_groups


def test_components(spark):
    chain = [(i, i + 1) for i in range(40, 0, -1)]
    star = [(100, 100 + i) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, *star, (200, 201), (201, 200), (300, 300), (None, 5)], "a long, b long")
    rows = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert rows == {**{i: 1 for i in range(1, 42)}, **{100 + i: 100 for i in range(30)}, 200: 200, 201: 200}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_local_roots():
    assert local_roots(6, np.array([5, 4, 1]), np.array([4, 3, 2])).tolist() == [0, 1, 1, 3, 3, 3]


def test_groups_span_batches():
    keys = [[1, 1, 2], [2], [], [2, 3], [4]]
    batches = [pa.RecordBatch.from_arrays([pa.array(k, pa.int64())], names=["k"]) for k in keys]
    assert [g.column("k").to_pylist() for g in sorted_groups(batches, "k")] == [[1, 1], [2, 2, 2], [3], [4]]

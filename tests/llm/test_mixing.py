"""Targets equal a plain water-filling, and the mix keeps to them."""

from __future__ import annotations

import pytest

from screenwise.llm import mixing


def filled(sizes: dict, weights=(1, 2, 3), limit=3.0) -> dict:
    """Share the total by weight; cut at the limit and share the excess until no source is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: dict = {}
    while True:
        left = sum(sizes.values()) - sum(full.values())
        free = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if weight[s] * level > limit * sizes[s]]
        if not over:
            return full | {s: weight[s] * level for s in free}
        full |= {s: limit * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (1 + i % 7), "big") for i in range(400)]
    rows += [(1000 + i, "w " * (1 + i % 5), f"s{i % 6}") for i in range(300)]
    rows += [(2000, "one two\tthree\x0b four\n", None), (2001, None, None), (2002, "", "empty"), (2003, "  x", "Ä"), (2003, "  x", "Ä")]
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")


def test_targets_and_copies(docs):
    rows = mixing.plan_mix(docs).collect()
    sizes: dict = {}
    for r in rows:
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
    assert len(rows) == 705 and sizes[None] == 4 and sizes["Ä"] == 4
    want = filled(sizes)
    taken: dict = {}
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
    for source in ("big", *[f"s{i}" for i in range(6)]):
        assert taken[source] == pytest.approx(want[source], rel=0.02, abs=4)


def test_mixed_rows_follow_the_plan_and_repeat(docs):
    plan = {}
    for r in mixing.plan_mix(docs).collect():
        plan[r["doc_id"]] = plan.get(r["doc_id"], 0) + r["copies"]
    for _ in range(2):
        mixed = mixing.mix_sources(docs)
        assert mixed.columns == docs.columns
        counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
        assert counts == {k: n for k, n in plan.items() if n}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.plan_mix(none).count() == 0 and mixing.mix_sources(none).count() == 0

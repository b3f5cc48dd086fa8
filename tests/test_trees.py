"""The node-table ensemble against a plain Python walk of the same trees."""

from __future__ import annotations

import math

from screenwise.operators.trees import FeatureSpec, Node, TreeEnsemble

FEATURES = [
    FeatureSpec("age", 1, "age", None),
    FeatureSpec("gender=Female", 2, "gender", "Female"),
    FeatureSpec("gender=Male", 3, "gender", "Male"),
]

# Tree 0: three ordered children of the root, one of them "true".
# Tree 1: an indicator test whose missing input stops at the parent's score.
NODES = [
    (1, 0, None, 0, None, "true", None, 0.10),
    (2, 0, 1, 0, "age", "lessThan", 15.0, -0.50),
    (3, 0, 1, 1, "age", "greaterOrEqual", 50.0, 0.70),
    (4, 0, 1, 2, None, "true", None, 0.20),
    (5, 1, None, 0, None, "true", None, -0.05),
    (6, 1, 5, 0, "gender=Female", "lessThan", 0.5, 0.30),
    (7, 1, 5, 1, "gender=Female", "greaterOrEqual", 0.5, -0.30),
]


def _model() -> TreeEnsemble:
    nodes = [Node(i, t, p, pos, f, op, v, s, 10.0) for i, t, p, pos, f, op, v, s in NODES]
    return TreeEnsemble(nodes, list(FEATURES))


def _walk(row: dict) -> float:
    """Plain walk: enter the first child whose predicate holds; stop when none does."""
    x = {
        "age": row["age"],
        "gender=Female": None if row["gender"] not in ("Female", "Male") else float(row["gender"] == "Female"),
    }
    by_parent: dict = {}
    for n in NODES:
        by_parent.setdefault(n[2], []).append(n)
    margin = 0.0
    for root in [n for n in NODES if n[2] is None]:
        cur = root
        while True:
            nxt = None
            for c in sorted(by_parent.get(cur[0], []), key=lambda n: n[3]):
                op, f, v = c[5], c[4], c[6]
                if op == "true" or (x.get(f) is not None and ((op == "lessThan" and x[f] < v) or (op == "greaterOrEqual" and x[f] >= v))):
                    nxt = c
                    break
            if nxt is None:
                break
            cur = nxt
        margin += cur[7]
    return margin


def test_scores_match_walk(spark):
    rows = [(1, 10, "Female"), (2, 30, "Male"), (3, 60, None), (4, None, "Female"), (5, 50, "Other"), (6, 15, "")]
    df = spark.createDataFrame(rows, "record_id long, age int, gender string")
    got = {r["record_id"]: (r["margin"], r["score"]) for r in _model().score(df).collect()}
    for rid, age, gender in rows:
        want = _walk({"age": age, "gender": gender})
        assert math.isclose(got[rid][0], want, abs_tol=1e-12), rid
        assert math.isclose(got[rid][1], 1 / (1 + math.exp(-want)), abs_tol=1e-12)


def test_unknown_operator_is_rejected():
    bad = [Node(1, 0, None, 0, None, "true", None, 0.0, 1.0), Node(2, 0, 1, 0, "age", "equal", 1.0, 1.0, 1.0)]
    try:
        TreeEnsemble(bad, list(FEATURES))
    except ValueError:
        return
    raise AssertionError("an unsupported predicate must be rejected")

"""TreeSHAP against Shapley values enumerated over every feature subset."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.sql import functions as F

from screenwise.operators import shap as H
from screenwise.operators.trees import FeatureSpec, Node, TreeEnsemble

FEATURES = [FeatureSpec("age", 1, "age", None), FeatureSpec("months", 2, "months", None), FeatureSpec("parity", 3, "parity", None)]

# node_id, tree, parent, position, feature, op, value, score, cover
NODES = [
    (1, 0, None, 0, None, "true", None, 0.0, 100),
    (2, 0, 1, 0, "age", "lessThan", 30.0, 0.4, 60),
    (3, 0, 1, 1, "age", "greaterOrEqual", 30.0, -0.2, 40),
    (4, 0, 2, 0, "months", "lessThan", 6.0, 0.9, 20),
    (5, 0, 2, 1, "months", "greaterOrEqual", 6.0, 0.1, 40),
    (6, 1, None, 0, None, "true", None, 0.05, 100),
    (7, 1, 6, 0, "parity", "lessThan", 2.0, -0.3, 70),
    (8, 1, 6, 1, "parity", "greaterOrEqual", 2.0, 0.6, 25),
]

# A node whose children test several features, comparisons without a feature or value, and one that no row reaches.
MIXED = [
    (1, 0, None, 0, None, "true", None, 0.2, 100),
    (2, 0, 1, 0, "age", "lessThan", 30.0, 0.4, 50),
    (3, 0, 1, 1, "months", "lessThan", 6.0, -0.2, 30),
    (4, 0, 1, 2, None, "true", None, 0.7, 15),
    (5, 0, 2, 0, "parity", "lessThan", 2.0, 0.9, 20),
    (6, 0, 2, 1, "age", "lessThan", 20.0, 0.1, 0),
    (7, 0, 3, 0, None, "lessThan", 6.0, 5.0, 10),
    (8, 0, 3, 1, None, "true", None, 0.3, 10),
    (9, 0, 4, 0, "parity", "lessThan", None, 5.0, 5),
    (10, 0, 6, 0, "months", "lessThan", 3.0, 2.0, 0),
]


def _model(nodes=NODES):
    return TreeEnsemble([Node(*n[:8], float(n[8])) for n in nodes], list(FEATURES))


def _value(x: dict, subset: set, nodes=NODES) -> float:
    kids: dict = {}
    for n in nodes:
        kids.setdefault(n[2], []).append(n)

    def holds(c):
        v = x.get(c[4])
        return c[5] == "true" or (v is not None and c[6] is not None and ((c[5] == "lessThan" and v < c[6]) or (c[5] == "greaterOrEqual" and v >= c[6])))

    def e(node):
        children = sorted(kids.get(node[0], []), key=lambda c: c[3])
        if not children:
            return node[7]
        tested = {c[4] for c in children if c[5] != "true" and c[4]}
        if tested <= subset:
            for c in children:
                if holds(c):
                    return e(c)
            return node[7]
        ratios = [c[8] / node[8] if node[8] else 0.0 for c in children]
        return sum(r * e(c) for r, c in zip(ratios, children)) + (1 - sum(ratios)) * node[7]

    return sum(e(n) for n in nodes if n[2] is None)


def _shapley(x: dict, nodes) -> dict:
    names = [f.feature for f in FEATURES]
    p = len(names)
    out = {}
    for f in names:
        others = [g for g in names if g != f]
        total = 0.0
        for k in range(p):
            for sub in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(p - k - 1) / math.factorial(p)
                total += w * (_value(x, set(sub) | {f}, nodes) - _value(x, set(sub), nodes))
        out[f] = total
    return out


@pytest.mark.parametrize("nodes", [NODES, MIXED])
def test_shap_matches_enumeration(spark, nodes):
    rows = [(1, 25, 3, 1), (2, 40, 10, 3), (3, None, 2, 2), (4, 29, None, None), (5, 15, 2, 5)]
    df = spark.createDataFrame(rows, "record_id long, age int, months int, parity int")
    model = _model(nodes)
    got = {(r["record_id"], r["feature"]): (r["shap"], r["bias"]) for r in H.shap_values(df, model).collect()}
    margins = {r["record_id"]: r["margin"] for r in model.score(df).collect()}
    for rid, age, months, parity in rows:
        x = {"age": age, "months": months, "parity": parity}
        want = _shapley(x, nodes)
        for f, v in want.items():
            assert math.isclose(got[(rid, f)][0], v, abs_tol=1e-9), (rid, f)
        bias = got[(rid, "age")][1]
        assert math.isclose(bias, _value(x, set(), nodes), abs_tol=1e-9)
        assert math.isclose(bias + sum(want.values()), margins[rid], abs_tol=1e-9)


@pytest.mark.parametrize("nodes", [NODES, MIXED])
def test_path_contributions_add_up(spark, nodes):
    rows = [(1, 25, 3, 1), (2, 40, 10, 3), (3, None, 2, 2)]
    df = spark.createDataFrame(rows, "record_id long, age int, months int, parity int")
    model = _model(nodes)
    sums = H.path_contributions(df, model).groupBy("record_id").agg(
        (F.sum("contribution") + F.first("bias")).alias("total")
    )
    margins = {r["record_id"]: r["margin"] for r in model.score(df).collect()}
    for r in sums.collect():
        assert math.isclose(r["total"], margins[r["record_id"]], abs_tol=1e-9)


def test_records_are_stored_once_and_not_per_tree(spark, monkeypatch):
    stored, materialize = [], H.materialize

    def counted(df):
        out = materialize(df)
        stored.append((set(out.columns), out.count()))
        return out

    monkeypatch.setattr(H, "materialize", counted)
    records = spark.range(50).select(F.col("id").alias("record_id"), *[(F.col("id") % 9 * k).cast("double").alias(c) for k, c in enumerate(("parity", "months", "age"), 1)])
    assert H.shap_wide(records, _model(), keep_inputs=True).count() == 50
    assert [rows for columns, rows in stored if "record_id" in columns] == [50]


def test_records_are_explained_where_they_are(spark, monkeypatch):
    plans, materialize = [], H.materialize

    def seen(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(H, "materialize", seen)
    records = spark.range(50).select(F.col("id").alias("record_id"), *[(F.col("id") % 9 * k).cast("double").alias(c) for k, c in enumerate(("parity", "months", "age"), 1)])
    plans.append(H.shap_wide(records, _model())._jdf.queryExecution().executedPlan().toString())
    assert not any(word in plan for plan in plans for word in ("Exchange", "Join"))


def test_branch_that_no_training_row_took(spark):
    nodes = [*NODES[:3], (4, 0, 3, 0, "age", "lessThan", 20.0, 0.9, 0), (5, 0, 3, 1, "age", "greaterOrEqual", 20.0, 0.1, 40)]
    df = spark.createDataFrame([(1, 15, 3, 1), (2, 40, 3, 1)], "record_id long, age int, months int, parity int")
    got = {r["record_id"]: r["shap"] for r in H.shap_values(df, _model(nodes)).filter("feature = 'age'").collect()}
    for rid, age in ((1, 15), (2, 40)):
        assert math.isclose(got[rid], _shapley({"age": age, "months": 3, "parity": 1}, nodes)["age"], abs_tol=1e-9)

"""Explanations of a tree-ensemble margin: exact Shapley values (TreeSHAP) and
path contributions.

Game: for a feature set S, a tree's value E(node, S) is its score at a leaf;
at an inner node splitting on f it follows the child the record would enter
when f is in S, and otherwise averages the children by cover, the uncovered
remainder taking the node's own score. The Shapley values of this game are
computed exactly by the polynomial TreeSHAP recursion (Lundberg et al.,
2018), generalised to ordered multi-way children.

A record's explanation in one tree depends only on which child it would enter
at each inner node. So the tasks that hold the records explain each such
combination once for many records, all of them side by side in arrays. No
record is copied per tree or moved between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.context import materialize
from screenwise.operators.joins import broadcast_if_small
from screenwise.operators.trees import Node, TreeEnsemble, _preorder

#: Records that a task explains together.
RECORDS_AT_ONCE = 50_000


# --- TreeSHAP path algebra ---------------------------------------------------------

# A path element holds a feature, the share of the cover that goes on when the
# feature is unknown, and per record whether it goes on when the feature is
# known (1 or 0) and the weight of the subsets that have as many features.

def _extend(path, pz, po, pi):
    depth = len(path)
    weights = [e[3] for e in path] + [np.full(len(po), 1.0 if depth == 0 else 0.0)]
    for i in range(depth - 1, -1, -1):
        weights[i + 1] = weights[i + 1] + po * weights[i] * ((i + 1) / (depth + 1))
        weights[i] = weights[i] * (pz * (depth - i) / (depth + 1))
    return [(*e[:3], w) for e, w in zip([*path, (pi, pz, po)], weights)]


def _unwound(path, index):
    """Weights of the path without one of its elements."""
    depth = len(path) - 1
    z, known = path[index][1], path[index][2] != 0
    out, nxt = [None] * depth, path[depth][3]
    for i in range(depth - 1, -1, -1):
        out[i] = nxt * ((depth + 1) / (i + 1))
        if z:
            out[i] = np.where(known, out[i], path[i][3] * ((depth + 1) / (z * (depth - i))))
        nxt = path[i][3] - out[i] * (z * (depth - i) / (depth + 1))
    return out


def _unwind(path, index):
    return [(*e[:3], w) for e, w in zip(path[:index] + path[index + 1:], _unwound(path, index))]


def tree_shap(model: TreeEnsemble, root: Node, hot: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Shapley values of one tree, per feature number, for records whose entered
    child at each inner node is in ``hot[node_id]`` (1-based; 0 when no child holds)."""
    count = len(hot[root.node_id]) if root.children else 0
    if any(len(model.tested(n)) > 1 for n in inner_nodes(root)):
        phi = np.array([joint_shap(model, root, {n: int(h[k]) for n, h in hot.items()}) for k in range(count)]).reshape(count, -1)
        return dict(enumerate(phi.T))
    phi = {f: np.zeros(count) for n in inner_nodes(root) for f in model.tested(n)}

    def leaf(value, path, rows):
        for i, (d, z, o, _) in enumerate(path):
            if d is not None:
                phi[d][rows] += sum(_unwound(path, i)) * (o - z) * value

    def follow(node, score, path, rows, kept):
        """Go on with the records that are ``kept``, to a child or to the end of their way."""
        if not kept.any():
            return
        if not kept.all():
            path, rows = [(d, z, o[kept], w[kept]) for d, z, o, w in path], rows[kept]
        if node is None or not node.children:
            leaf(score if node is None else node.score, path, rows)
        else:
            recurse(node, path, rows)

    def recurse(node, path, rows):
        tested, h = model.tested(node), hot[node.node_id][rows]
        if not tested:
            for i, child in enumerate([None, *node.children]):
                follow(child, node.score, path, rows, h == i)
            return
        d, iz, io = tested[0], 1.0, np.ones(len(rows))
        for k, element in enumerate(path):
            if element[0] == d:
                iz, io = element[1:3]
                path = _unwind(path, k)
                break
        for i, (child, share) in enumerate(branches(node), start=1):
            entered = h == (0 if child is None else i)
            z, o = iz * share, io * entered
            # Records that come here neither with the feature nor without it have no part in what follows.
            follow(child, node.score, _extend(path, z, o, d), rows, (o > 0) | (z > 0))

    if count:
        recurse(root, _extend([], 1.0, np.ones(count), None), np.arange(count))
    return phi


def branches(node: Node) -> list[tuple[Node | None, float]]:
    """Ways on from a node: each child and stopping there (None), with its share of the cover."""
    shares = [c.cover / node.cover if node.cover else 0.0 for c in node.children]
    return [*zip(node.children, shares), (None, 1.0 - sum(shares))]


def joint_shap(model: TreeEnsemble, root: Node, hot: dict[int, int]) -> np.ndarray:
    """Shapley values of a tree with nodes whose children test several features.

    Such a node is decided only when all of them are known. A leaf's part of
    the value is then a sum of terms, each of which needs one set of features
    and is shared equally among them. The terms double with every such node on
    a path, so this serves trees that are not deep.
    """
    phi = np.zeros(len(model.features))

    def leaf(value: float, terms: dict[frozenset, float]) -> None:
        for needed, weight in terms.items():
            for f in needed:
                phi[f] += weight * value / len(needed)

    def recurse(node: Node, terms: dict[frozenset, float]) -> None:
        if not node.children:
            leaf(node.score, terms)
            return
        tested = frozenset(model.tested(node))
        for i, (child, share) in enumerate(branches(node), start=1):
            entered = hot[node.node_id] == (0 if child is None else i)
            if not tested:
                share = float(entered)
            if not entered and not share:
                continue
            after: dict[frozenset, float] = {}
            for needed, weight in terms.items():
                after[needed] = after.get(needed, 0.0) + weight * share
                after[needed | tested] = after.get(needed | tested, 0.0) + weight * (entered - share)
            if child is None:
                leaf(node.score, after)
            else:
                recurse(child, after)

    recurse(root, {frozenset(): 1.0})
    return phi


def expected_value(model: TreeEnsemble, node: Node) -> float:
    """E(node, empty set): cover-weighted mean of the subtree; the remainder takes the node's score.

    Where no child tests a model feature, the first one without a condition is followed.
    """
    if not node.children:
        return node.score
    if not model.tested(node):
        always = next((c for c in node.children if c.op == "true"), None)
        return node.score if always is None else expected_value(model, always)
    return sum(share * (node.score if child is None else expected_value(model, child)) for child, share in branches(node))


def inner_nodes(root: Node) -> list[Node]:
    return [n for n in _preorder(root) if n.children]


def entered_children(model: TreeEnsemble, root: Node, inputs: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Per inner node the 1-based number of the child that each record would enter, 0 for none; missing inputs are NaN."""
    hot = {}
    for node in inner_nodes(root):
        hot[node.node_id] = h = np.zeros(len(inputs[0]), np.int64)
        for i, child in reversed([*enumerate(node.children, start=1)]):
            if child.op == "true":
                h[:] = i
            elif model.compares_known_input(child):
                x = inputs[model.feature_index[child.feature]]
                h[x < child.value if child.op == "lessThan" else x >= child.value] = i
    return hot


def explained(model: TreeEnsemble, inputs: list[np.ndarray]) -> np.ndarray:
    """Shapley values of the whole ensemble, one row per feature and one column per record."""
    phi = np.zeros((len(model.features), len(inputs[0])))
    for root in model.roots:
        hot, code, codes = entered_children(model, root, inputs), np.zeros(phi.shape[1], np.int64), 1
        for node in inner_nodes(root):
            if codes > 2 ** 62 // (len(node.children) + 1):
                code, known = pd.factorize(code)
                codes = len(known)
            code, codes = code * (len(node.children) + 1) + hot[node.node_id], codes * (len(node.children) + 1)
        code, known = pd.factorize(code)
        example = np.zeros(len(known), np.int64)
        example[code] = np.arange(len(code))
        for f, values in tree_shap(model, root, {n: h[example] for n, h in hot.items()}).items():
            phi[f] += values[code]
    return phi


def bias(model: TreeEnsemble) -> float:
    return float(sum(expected_value(model, r) for r in model.roots))


# --- Spark plumbing ------------------------------------------------------------------

def _long(sums: DataFrame, model: TreeEnsemble, key: str, name: str, bias_value: float) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(f.feature).alias("feature"), F.col(f"_p{j}").alias(name))
        for j, f in enumerate(model.features)
    ])
    return sums.select(key, F.explode(pairs).alias("p")).select(
        key, "p.feature", F.col(f"p.{name}").alias(name), F.lit(bias_value).alias("bias")
    )


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held, rows = [*held, batch], rows + batch.num_rows
        if rows >= RECORDS_AT_ONCE:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def shap_wide(records: DataFrame, model: TreeEnsemble, key: str = "record_id", keep_inputs: bool = False) -> DataFrame:
    """Per record the Shapley values ``_p0.._pN`` (and the ``_f`` inputs when kept), stored for any number of passes."""
    inputs = list(model.input_columns())
    rows = model.with_inputs(records).select(key, *inputs)
    kept = [key, *(inputs if keep_inputs else [])]
    names = [f"_p{j}" for j in range(len(inputs))]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _gathered(batches):
            phi = explained(model, [part.column(c).to_numpy() for c in inputs])
            out = part.select(kept)
            for name, values in zip(names, phi):
                out = out.append_column(name, pa.array(values))
            yield from out.combine_chunks().to_batches()

    schema = T.StructType([*[rows.schema[c] for c in kept], *[T.StructField(name, T.DoubleType()) for name in names]])
    return materialize(rows.mapInArrow(explain, schema))


def shap_values(records: DataFrame, model: TreeEnsemble, key: str = "record_id") -> DataFrame:
    """Exact Shapley value of every model feature for every record: ``key, feature, shap, bias``."""
    return _long(shap_wide(records, model, key), model, key, "shap", bias(model))


def path_contribution_table(model: TreeEnsemble) -> list[tuple[int, int, list[float]]]:
    """For every node as a possible end of a decision path: the credited changes per feature."""
    rows = []

    def walk(tree: int, node: Node, credits: np.ndarray) -> None:
        expected, tested = expected_value(model, node), model.tested(node)

        def credited(feature: int | None, change: float) -> np.ndarray:
            out = credits.copy()
            if feature is not None:
                out[feature] += change
            return out

        first = tested[0] if tested else None
        # A walk that stops here outputs this node's score, not its expected value.
        end = credited(first, node.score - expected) if node.children else credits
        rows.append((tree, node.node_id, end.tolist()))
        for c in node.children:
            named = model.feature_index.get(c.feature, first) if c.op != "true" else first
            walk(tree, c, credited(named, expected_value(model, c) - expected))

    for tree, root in enumerate(model.roots):
        walk(tree, root, np.zeros(len(model.features)))
    return rows


def path_contributions(records: DataFrame, model: TreeEnsemble, key: str = "record_id") -> DataFrame:
    """Approximate contributions along each record's decision paths: ``key, feature, contribution, bias``."""
    ends = model.with_inputs(records).select(key, F.posexplode(model.terminal_nodes()).alias("tree_idx", "code"))
    spark = records.sparkSession
    table = spark.createDataFrame(path_contribution_table(model), "tree_idx int, code bigint, phi array<double>")
    joined = ends.join(broadcast_if_small(table), ["tree_idx", "code"], "inner")
    sums = joined.groupBy(key).agg(*[F.sum(F.col("phi")[j]).alias(f"_p{j}") for j in range(len(model.features))])
    return _long(sums, model, key, "contribution", bias(model))


def importance(shap: DataFrame) -> DataFrame:
    """Mean |shap| per feature, ranked (ties by feature name)."""
    from pyspark.sql import Window

    agg = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs"))
    w = Window.orderBy(F.col("mean_abs").desc(), F.col("feature"))
    return agg.withColumn("rank", F.row_number().over(w).cast("int"))

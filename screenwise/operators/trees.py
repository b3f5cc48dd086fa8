"""Scoring with a supplied tree ensemble held as a node table.

The node table has one row per node: ``node_id, tree, parent_id, position,
feature, op, value, score, cover``. A node is entered from its parent when
its predicate holds (``true``; ``lessThan``: x < value; ``greaterOrEqual``:
x >= value; a null input satisfies neither). The first such child in
position order is taken; when no child is entered the current node's score is
the tree's output. The margin is the sum of the tree outputs and the
probability is the logistic function of the margin.

The model is small and fixed-size (hundreds of nodes), so it is read once on
the driver and compiled into SQL CASE expressions: scoring then runs entirely
inside the JVM, in whole-stage generated code, with no Python on the
executors. Model inputs are mapped to positional column names
(``_f1 .. _fN``) because feature names such as ``gender=Female`` are not
valid identifiers.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_OPS = ("true", "lessThan", "greaterOrEqual")


@dataclass
class Node:
    node_id: int
    tree: int
    parent_id: int | None
    position: int
    feature: str | None
    op: str
    value: float | None
    score: float
    cover: float
    children: list["Node"] = field(default_factory=list)


@dataclass
class FeatureSpec:
    feature: str
    position: int
    source_column: str
    level: str | None


class TreeEnsemble:
    """A sum-of-trees model loaded from a node table and a feature list."""

    def __init__(self, nodes: list[Node], features: list[FeatureSpec]):
        self.features = sorted(features, key=lambda f: f.position)
        self.feature_index = {f.feature: i for i, f in enumerate(self.features)}
        by_id = {n.node_id: n for n in nodes}
        roots = []
        for n in nodes:
            if n.op not in SUPPORTED_OPS:
                raise ValueError(f"unsupported predicate {n.op!r} at node {n.node_id}")
            if n.parent_id is None:
                roots.append(n)
            elif n.parent_id in by_id:
                by_id[n.parent_id].children.append(n)
        for n in nodes:
            n.children.sort(key=lambda c: (c.position, c.node_id))
        self.roots = sorted(roots, key=lambda r: r.tree)
        self.nodes = by_id

    # -- loading ---------------------------------------------------------------

    @classmethod
    def from_tables(cls, tree_nodes: DataFrame, model_features: DataFrame) -> "TreeEnsemble":
        """Read a model from its two tables; a model is compiled into the query, so its nodes come to the driver."""
        nodes = [
            Node(
                int(r["node_id"]), int(r["tree"]),
                None if r["parent_id"] is None else int(r["parent_id"]),
                int(r["position"]), r["feature"], r["op"],
                None if r["value"] is None else float(r["value"]),
                float(r["score"]), float(r["cover"]),
            )
            for r in tree_nodes.collect()
        ]
        feats = [
            FeatureSpec(r["feature"], int(r["position"]), r["source_column"], r["level"])
            for r in model_features.collect()
        ]
        return cls(nodes, feats)

    # -- inputs ----------------------------------------------------------------

    def column_name(self, feature: str) -> str:
        return f"_f{self.feature_index[feature] + 1}"

    def levels_by_column(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {}
        for f in self.features:
            if f.level is not None:
                out.setdefault(f.source_column, []).append(f.level)
        return out

    def input_columns(self) -> dict[str, Column]:
        """Model inputs as double columns named ``_f1..``.

        A numeric feature takes its source column. An indicator
        ``column=level`` is 1 when the column equals the level, 0 when it
        holds another listed level of that column, and null otherwise.
        """
        levels = self.levels_by_column()
        cols: dict[str, Column] = {}
        for f in self.features:
            src = F.col(f.source_column)
            if f.level is None:
                raw = src.try_cast("double")
                value = F.when(~F.isnan(raw), raw)
            else:
                others = [lv for lv in levels[f.source_column] if lv != f.level]
                value = F.when(src == F.lit(f.level), F.lit(1.0))
                if others:
                    value = value.when(src.isin(others), F.lit(0.0))
                value = value.otherwise(F.lit(None).cast("double"))
            cols[self.column_name(f.feature)] = value
        return cols

    def with_inputs(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.input_columns())

    # -- SQL generation --------------------------------------------------------

    def tested(self, node: Node) -> list[int]:
        """Numbers of the model features that the comparisons of a node's children name, in child order."""
        named = [self.feature_index[c.feature] for c in node.children if c.op != "true" and c.feature in self.feature_index]
        return list(dict.fromkeys(named))

    def compares_known_input(self, node: Node) -> bool:
        return node.feature is not None and node.value is not None and node.feature in self.feature_index

    def _predicate(self, node: Node) -> str:
        if node.op == "true":
            return "TRUE"
        if not self.compares_known_input(node):
            return "FALSE"
        col = self.column_name(node.feature)
        op = "<" if node.op == "lessThan" else ">="
        return f"{col} {op} {_double(node.value)}"

    def _case(self, node: Node, leaf: str) -> str:
        if not node.children:
            return leaf_value(node, leaf)
        branches = " ".join(
            f"WHEN {self._predicate(c)} THEN {self._case(c, leaf)}" for c in node.children
        )
        return f"CASE {branches} ELSE {leaf_value(node, leaf)} END"

    def tree_output_sql(self, root: Node) -> str:
        return self._case(root, "score")

    def terminal_node_sql(self, root: Node) -> str:
        return self._case(root, "node_id")

    def margin_column(self) -> Column:
        """Sum of tree outputs over a frame that carries the ``_f`` inputs.

        The per-tree CASE expressions are elements of one array. The whole
        exceeds the JVM's 64 KB method limit either way, so this stage runs
        outside whole-stage codegen; a flat sum of the CASEs took about twice
        as long.
        """
        if not self.roots:
            return F.lit(0.0)
        outputs = F.array(*[F.expr(self.tree_output_sql(root)) for root in self.roots])
        return F.aggregate(outputs, F.lit(0.0), lambda acc, x: acc + x)

    def score(self, df: DataFrame, margin: str = "margin", prob: str = "score", keep_inputs: bool = False) -> DataFrame:
        """Append ``margin`` and ``score`` (probability) columns."""
        with_x = self.with_inputs(df)
        out = with_x.withColumn(margin, self.margin_column().cast("double")).withColumn(
            prob, F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col(margin)))
        )
        if not keep_inputs:
            out = out.drop(*self.input_columns().keys())
        return out

    def terminal_nodes(self) -> Column:
        """Array of the node ids at which a row ends, one per tree."""
        return F.array(*[F.expr(self.terminal_node_sql(r)).cast("bigint") for r in self.roots])


def leaf_value(node: Node, leaf: str) -> str:
    return _double(node.score) if leaf == "score" else f"{node.node_id}L"


def _preorder(node: Node):
    yield node
    for c in node.children:
        yield from _preorder(c)


def _double(v: float) -> str:
    text = repr(float(v))
    if text in ("inf", "-inf", "nan"):
        return {"inf": "double('infinity')", "-inf": "double('-infinity')", "nan": "double('NaN')"}[text]
    if "e" not in text and "E" not in text:
        text += "E0"
    return f"({text})"

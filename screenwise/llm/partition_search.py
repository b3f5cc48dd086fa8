"""Nearest neighbours by cosine through learned partitions.

A neighbour graph of sampled vectors is cut into partitions of equal size that
keep neighbours together, and a small classifier learns which partition a
vector's neighbours lie in. It files every vector under its most probable
partition and sends each query to as many of its most probable ones as the
wanted recall takes; that number is measured on sampled queries whose true
neighbours are known. Candidates are ranked by their exact cosine.

The sample is bounded by ``sample`` vectors; all vectors are filed. Partitions
are searched in blocks that hand on only their best matches.

Defined cases: vectors that are null, zero or hold null or non-finite
components are neither found nor answered, nor are rows without an id; vectors
of another length than the query's are not candidates; equal cosines go to the
smaller id; rows that repeat a query's id are not its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.llm.groups import sorted_groups
from screenwise.llm.vectors import directions, k_means, matrix, sampled, squared_distances, usable


@dataclass
class Router:
    """A softmax classifier over partitions, and how many of them a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        return np.argsort(-(vectors @ self.weights + self.bias), 1, kind="stable").astype(np.int32)


def balanced_partition(graph: np.ndarray, start: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Cut a graph (neighbours per row) into partitions of nearly equal size.

    Rows move, the most decided first, to the partition with room that holds
    most of their neighbours; ``start`` orders the partitions at first.
    """
    room = -(-len(graph) // parts)
    votes, part = -start, np.zeros(len(graph), np.int64)
    for _ in range(rounds + 1):
        before, free = part, np.full(parts, room)
        part = np.empty_like(before)
        wish = np.argsort(-votes, 1, kind="stable")
        top = np.sort(votes, 1)
        for row in np.argsort(-(top[:, -1] - (top[:, -2] if parts > 1 else 0)), kind="stable"):
            part[row] = next(p for p in wish[row] if free[p])
            free[part[row]] -= 1
        if (part == before).all():
            break
        votes = np.zeros((len(graph), parts))
        np.add.at(votes, (np.arange(len(graph))[:, None], part[graph]), 1.0)
        votes[np.arange(len(graph)), part] += 0.5
    return part


def fit_router(vectors: np.ndarray, parts: int, nearest: int, recall: float, steps: int = 300) -> Router:
    """Learn partitions from sampled directions, the first fifth of them kept back to measure recall."""
    held, known = np.split(vectors, [len(vectors) // 5])
    parts = max(1, min(parts, len(known) // 16))
    if parts == 1:
        return Router(np.zeros((vectors.shape[1], 1)), np.zeros(1), 1)

    def neighbours(queries: np.ndarray, own: bool) -> np.ndarray:
        some = np.array_split(np.arange(len(queries)), -(-len(queries) // 1024))
        near = []
        for rows in some:
            cosine = queries[rows] @ known.T
            if own:
                cosine[np.arange(len(rows)), rows] = -2
            near.append(np.argpartition(-cosine, nearest, 1)[:, :nearest])
        return np.concatenate(near)

    graph = neighbours(known, True)
    part = balanced_partition(graph, squared_distances(known, k_means(known, parts)), parts)
    wanted = np.zeros((len(known), parts))
    np.add.at(wanted, (np.arange(len(known))[:, None], np.concatenate([part[graph], part[:, None]], 1)), 1 / (nearest + 1))
    weights, bias, speed = np.zeros((known.shape[1], parts)), np.zeros(parts), 0
    for _ in range(steps):
        logits = known @ weights + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        off = odds / odds.sum(1, keepdims=True) - wanted
        speed = 0.9 * speed - 5.0 * (known.T @ off / len(known) + 1e-5 * weights)
        weights, bias = weights + speed, bias - off.mean(0)
    router = Router(weights, bias, parts)
    # A query finds a neighbour if it visits the partition that the neighbour is filed under.
    filed = router.ranked(known)[:, 0][neighbours(held, False)]
    rank = np.argsort(router.ranked(held), 1)
    needed = np.take_along_axis(rank, filed, 1).ravel()
    router.visits = int(np.quantile(needed, recall, method="higher")) + 1
    return router


def _placed(router: Router, width: int):
    """Map function: the partitions each row stands in, one for a vector to be found and several for a query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ranked = router.ranked(directions(matrix(batch.column("vector"), width)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ranked[:, : router.visits].tolist(), pa.list_(pa.int32()))],
                                                 names=[*batch.schema.names, "parts"])
    return run


def _best(nearest: int, width: int):
    """Map function over ``task``-sorted rows: each query's best matches in the block."""
    def matches(group: pa.Table) -> pa.RecordBatch | None:
        query = group.column("query").to_numpy()
        asking, filed = np.flatnonzero(query), np.flatnonzero(~query)
        if not len(asking) or not len(filed):
            return None
        ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"), width)
        # Repeated rows ask, and are found, once.
        asking, filed = (some[np.unique(ids[some], return_index=True)[1]] for some in (asking, filed))
        size, length = group.column("size").to_numpy(), np.sqrt((vectors * vectors).sum(1))
        out = []
        for some in np.array_split(asking, -(-len(asking) // 512)):
            cosine = (vectors[some] / length[some][:, None]) @ (vectors[filed] / length[filed][:, None]).T
            cosine[(ids[some][:, None] == ids[filed]) | (size[some][:, None] != size[filed])] = -2
            least = np.partition(cosine, -min(nearest, len(filed)), 1)[:, -min(nearest, len(filed))]
            q, m = np.nonzero(cosine >= np.maximum(least[:, None] - 1e-9, -1.5))
            for at in np.array_split(np.arange(len(q)), len(q) // 65536 + 1):
                # Products summed row by row are the same for equal vectors, so that ties stay ties.
                a, b = some[q[at]], filed[m[at]]
                score = (vectors[a] * vectors[b]).sum(1) / (length[a] * length[b])
                order = np.lexsort((ids[b], -score, a))
                a, b, score = a[order], b[order], score[order]
                rank = np.arange(len(a)) - np.searchsorted(a, a)
                out.append((ids[a], ids[b], score, rank < nearest))
        a, b, score, top = (np.concatenate(x) for x in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(a[top]), pa.array(b[top]), pa.array(score[top])], names=["query_id", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            if (out := matches(group)) is not None:
                yield out
    return run


def search(table: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding", nearest: int = 5,
           parts: int = 32, recall: float = 0.97, sample: int = 8000, block: int = 8192) -> DataFrame:
    """``(query_id, rank, id_col, score)``: the nearest rows of ``table`` to each of its rows where ``asked`` holds."""
    rows = table.filter(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(asked, F.lit(False)).alias("asked"),
        F.size(vector_col).alias("size"), F.col(vector_col).alias("vector"))
    drawn, _ = sampled(rows, "vector", F.col("id"), sample)
    width = drawn.shape[1]
    router = fit_router(drawn, parts, nearest, recall)
    kind = rows.schema["vector"].dataType.simpleString()
    rows = materialize(rows.mapInArrow(_placed(router, width), f"id long, asked boolean, size int, vector {kind}, parts array<int>"))
    filed = rows.select("id", "size", "vector", F.element_at("parts", 1).alias("part"), F.lit(False).alias("query"))
    blocks = materialize(filed.groupBy("part").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")))
    queries = rows.filter("asked").select("id", "size", "vector", F.explode("parts").alias("part"), F.lit(True).alias("query"))
    filed = filed.join(F.broadcast(blocks), "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    queries = queries.join(F.broadcast(blocks), "part").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    work = filed.unionByName(queries).select(F.xxhash64("part", "block").alias("task"), "query", "id", "size", "vector")
    found = work.repartition("task").sortWithinPartitions("task").mapInArrow(_best(nearest, width), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

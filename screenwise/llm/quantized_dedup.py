"""Link near-identical vectors of equal label with a product-quantised inverted index.

Vectors are filed under the nearest of a set of coarse centres, with the
residual to the centre coded per subspace. Every vector then searches the
cells nearest to it: tables of squared distances from its own residual to the
subspace codes add up to an approximate distance, which rules most vectors
out, and the cosine of the rest is computed exactly. As each code's error is
stored, ruling out loses nothing. How many cells are enough is measured on
copies of sampled vectors turned by just the angle of the threshold.

Equal vectors are searched for once. Large cells are split into blocks on both
sides, and a task returns counts and spanning links instead of all pairs.

Centres and codes are fitted on a bounded sample, about ``sample`` vectors; all
vectors are indexed. Defined cases: vectors that are null, zero or hold null
or non-finite components, and vectors without a label, link with nothing;
vectors of different length never match; repeated rows match like copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.llm.groups import connected_components, local_roots, sorted_groups
from screenwise.llm.text_arrays import mixed
from screenwise.llm.vectors import directions, k_means, matrix, sampled, squared_distances, usable
from screenwise.operators.joins import broadcast_if_small


@dataclass
class Index:
    """Coarse centres, codes per subspace, and how many cells a search visits."""

    centres: np.ndarray
    codes: np.ndarray
    probes: int

    @property
    def width(self) -> int:
        return self.centres.shape[1]

    def parts(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors cut into subspaces, the last one padded with zeros."""
        subspaces, _, width = self.codes.shape
        padded = np.zeros((len(vectors), subspaces * width))
        padded[:, : vectors.shape[1]] = vectors
        return padded.reshape(len(vectors), subspaces, width)

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest code in each subspace, and the distance to what the codes stand for."""
        parts = self.parts(residuals)
        distance = [squared_distances(parts[:, s], self.codes[s]) for s in range(len(self.codes))]
        code = np.stack([d.argmin(1) for d in distance], 1).astype(np.uint8)
        return code, np.sqrt(sum(d.min(1) for d in distance))


def fit_index(sample: np.ndarray, total: int, threshold: float, subspaces: int, codes: int, recall: float) -> Index:
    cells = int(np.clip(total // 1000, 1, max(1, min(2048, len(sample) // 20))))
    centres = k_means(sample, cells)
    index = Index(centres, np.zeros((subspaces, 1, -(-sample.shape[1] // subspaces))), 1)
    residuals = index.parts(sample - centres[squared_distances(sample, centres).argmin(1)])
    books = [k_means(residuals[:, s], codes) for s in range(subspaces)]
    # Turn sampled vectors by the threshold's angle, and see how far down the list of cells the result lies.
    noise = mixed(np.arange(sample.size, dtype=np.uint64)).reshape(sample.shape) / 2.0 ** 63 - 1
    aside = directions(noise - (noise * sample).sum(1, keepdims=True) * sample) if sample.shape[1] > 1 else 0 * sample
    turned = threshold * sample + np.sqrt(1 - threshold ** 2) * aside
    near = squared_distances(sample, centres)
    home = squared_distances(turned, centres).argmin(1)
    rank = (near < near[np.arange(len(near)), home][:, None]).sum(1)
    return Index(centres, np.stack(books), min(len(centres), int(np.quantile(rank, recall)) + 1))


def _filed(index: Index):
    """Map function: each vector's own cell, the cells it searches, its codes and their error."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                vectors = directions(matrix(part.column("vector"), index.width))
                near = squared_distances(vectors, index.centres)
                cells = np.argsort(near, 1, kind="stable")[:, : index.probes].astype(np.int32)
                code, error = index.encode(vectors - index.centres[cells[:, 0]])
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array(cells[:, 0]), pa.array(cells.tolist(), pa.list_(pa.int32())),
                    pa.array([c.tobytes() for c in code], pa.binary()), pa.array(error)],
                    names=[*part.schema.names, "home", "cells", "code", "error"])
    return run


def _linked(index: Index, threshold: float):
    """Map function over ``task``-sorted rows: links of every vector in its block, and the smallest id it reaches there."""
    reach = np.sqrt(2 - 2 * threshold)

    def links(group: pa.Table) -> pa.RecordBatch | None:
        query = group.column("query").to_numpy()
        filed, asking = np.flatnonzero(~query), np.flatnonzero(query)
        if not len(filed) or not len(asking):
            return None
        ids, copies, home = (group.column(c).to_numpy() for c in ("id", "copies", "home"))
        vectors = directions(matrix(group.column("vector"), index.width))
        code = np.frombuffer(b"".join(group.column("code").take(filed).to_pylist()), np.uint8).reshape(len(filed), -1)
        cells = np.array(group.column("cells").take(filed).to_pylist())
        error, centre = group.column("error").to_numpy()[filed], index.centres[group.column("cell")[0].as_py()]
        left, right, count = [], [], np.zeros(len(ids), np.int64)
        for some in np.array_split(asking, -(-len(asking) // 256)):
            parts = index.parts(vectors[some] - centre)
            distance = sum(squared_distances(parts[:, s], index.codes[s])[:, code[:, s]] for s in range(len(index.codes)))
            near = np.sqrt(distance) <= reach + error + 1e-6
            maybe = np.flatnonzero(near.any(0))
            cosine = vectors[some] @ vectors[filed[maybe]].T
            q, m = np.nonzero((cosine >= threshold) & near[:, maybe])
            q, m, cell = some[q], filed[maybe[m]], cells[maybe[m]]
            other = ids[q] != ids[m]
            q, m, cell = q[other], m[other], cell[other]
            # A pair that finds each other both ways counts once.
            once = (ids[q] < ids[m]) | ~(cell == home[q][:, None]).any(1)
            np.add.at(count, q[once], copies[m[once]])
            np.add.at(count, m[once], copies[q[once]])
            left.append(q)
            right.append(m)
        left, right = np.concatenate(left), np.concatenate(right)
        if not len(left):
            return None
        names, place = np.unique(ids, return_inverse=True)
        root = local_roots(len(names), place[left], place[right])
        total = np.bincount(place, count, len(names)).astype(np.int64)
        kept = np.flatnonzero((total > 0) | (root != np.arange(len(names))))
        return pa.RecordBatch.from_arrays([pa.array(names[kept]), pa.array(total[kept]), pa.array(names[root[kept]])],
                                          names=["id", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            if group.num_rows > 1 and (out := links(group)) is not None:
                yield out
    return run


def link_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                 threshold: float = 0.93, recall: float = 0.999, sample: int = 20_000, subspaces: int = 8, codes: int = 64,
                 block: int = 2048) -> DataFrame:
    """One row per vector: ``(id_col, n_links, component_id, kept)``.

    ``n_links`` counts the other vectors at or above the threshold, and
    ``component_id`` is the smallest id that links lead to.
    """
    vector = F.col(vector_col)
    key = F.when(usable(vector) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull(), F.struct(
        F.xxhash64(label_col, vector).alias("a"), F.xxhash64(vector, F.lit(1), F.col(label_col)).alias("b")))
    rows = table.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), vector.alias("vector"), key.alias("key"))
    narrow = materialize(rows.select("id", "key"))
    classes = rows.filter("key is not null").groupBy("key").agg(
        F.min(F.struct(F.col("id").cast("long").alias("id"), "label", "vector")).alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.select("key", "first.*", "copies"))
    drawn, total = sampled(classes, "vector", F.col("id"), sample)
    empty = narrow.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                          F.lit(True).alias("kept"))
    if not total:
        return empty
    index = fit_index(drawn, total, threshold, subspaces, codes, recall)
    wide = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.drop("key").schema)
    filed = materialize(classes.drop("key").mapInArrow(_filed(index), f"{wide}, home int, cells array<int>, code binary, error double"))

    # A task compares a block of the vectors filed in a cell with a block of those that search it.
    cell = ["label", "width", "cell"]
    own = filed.withColumn("width", F.size("vector"))
    asked = own.select("*", F.explode("cells").alias("cell")).withColumn("query", F.lit(True))
    sides = asked.unionByName(own.withColumns({"cell": F.col("home"), "query": F.lit(False)}))
    sizes = sides.groupBy(*cell).agg(F.ceil(F.count_if(~F.col("query")) / block).cast("int").alias("filed_blocks"),
                                     F.ceil(F.count_if("query") / block).cast("int").alias("query_blocks"))
    placed = sides.join(broadcast_if_small(materialize(sizes.filter("filed_blocks > 0"))), cell)
    mine = F.pmod(F.xxhash64("id"), F.when(F.col("query"), F.col("query_blocks")).otherwise(F.col("filed_blocks")))
    others = F.sequence(F.lit(0), F.when(F.col("query"), F.col("filed_blocks")).otherwise(F.col("query_blocks")) - 1)
    placed = placed.withColumn("mine", mine.cast("int")).withColumn("other", F.explode(others))
    task = F.xxhash64(*cell, F.when(F.col("query"), F.col("mine")).otherwise(F.col("other")),
                      F.when(F.col("query"), F.col("other")).otherwise(F.col("mine")))
    work = placed.select(task.alias("task"), "cell", "query", "id", "copies", "home", "cells", "code", "error", "vector")
    found = materialize(work.repartition("task").sortWithinPartitions("task").mapInArrow(
        _linked(index, threshold), "id long, links long, root long"))

    roots = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "id")
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    known = classes.select("key", "id", "copies").join(linked, "id", "left").filter("copies > 1 or links > 0").select(
        "key", F.coalesce("root", "id").alias("component_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    component = F.coalesce("component_id", "id")
    return narrow.join(broadcast_if_small(materialize(known)), "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))

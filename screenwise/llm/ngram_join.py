"""Join documents whose sets of word n-grams have a Jaccard similarity above a threshold.

MinHash signatures are cut into bands; documents that agree on a band meet in
one bucket, and there every pair is verified on the full n-gram sets. Band and
row counts follow from the threshold and the wanted recall.

Work that copies would multiply is done once: documents with the same n-gram
set form one class, and only classes are banded and verified. A bucket larger
than a block is split into pairs of blocks, so no task holds a whole popular
bucket, and a task returns counts and spanning links instead of all pairs.

Words are separated by white space and compared as they are. Defined cases: a
text of fewer words than an n-gram is one n-gram of all its words; null and
empty texts match nothing; repeated rows match each other like copies; where
no document of a class has an id, the class matches only itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.llm.groups import connected_components, local_roots, sorted_groups
from screenwise.llm.text_arrays import mixed, slices, words
from screenwise.operators.joins import broadcast_if_small

#: Odd multipliers tell the places of an n-gram apart, and the hash functions of a signature.
_ODD = mixed(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def band_plan(threshold: float, recall: float, hashes: int) -> tuple[int, int]:
    """``(bands, rows)``: the most rows per band that still find a pair at the threshold with this recall."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold ** rows)))
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError("more hashes are needed for this recall")


def ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of all texts end to end, and the offset where each text begins."""
    word, text = words(texts)
    count = np.bincount(text, minlength=len(texts))
    begin = np.concatenate([[0], np.cumsum(count)])
    if len(word) >= n:
        grams = sum(word[k: len(word) - n + 1 + k] * _ODD[k] for k in range(n))
        grams = mixed(grams)
    out = []
    for size, at in zip(count.tolist(), begin.tolist()):
        if size >= n:
            out.append(np.unique(grams[at: at + size - n + 1]))
        else:
            whole = (word[at: at + size] * _ODD[:size]).sum(keepdims=size > 0, dtype=np.uint64) + np.uint64(size)
            out.append(mixed(whole) if size else word[:0])
    return (np.concatenate(out) if out else word[:0]), np.concatenate([[0], np.cumsum([len(g) for g in out])]).astype(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, bands: int, rows: int) -> DataFrame:
    """``(id, mark, class, bands)`` per document: a hash of the text, a 16-byte name of its n-gram set, and
    its band hashes (both null for a text without words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                grams, at = ngrams(part.column("text"), n)
                full = at[1:] > at[:-1]
                at = at[:-1][full]
                name, hashed = np.zeros((0, 2), np.uint64), np.zeros((len(at), bands), np.uint64)
                if len(at):
                    name = np.stack([np.add.reduceat(grams, at), np.bitwise_xor.reduceat(mixed(grams * _ODD[0]), at)], 1)
                    for k in range(bands * rows):
                        hashed[:, k // rows] += mixed(np.minimum.reduceat(grams * _ODD[k + 1], at)) * _ODD[k % rows]
                    hashed = mixed(hashed)
                names, keys = iter(x.tobytes() for x in name), iter(hashed.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("mark"),
                    pa.array([next(names) if f else None for f in full], pa.binary()),
                    pa.array([next(keys) if f else None for f in full], pa.list_(pa.int64())),
                ], names=["id", "mark", "class", "bands"])

    ids = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {ids}, mark long, class binary, bands array<long>")


def _verified(threshold: float, n: int):
    """Map function over ``bucket``-sorted rows: links of each class in its bucket and the smallest class it reaches there."""
    def links(group: pa.Table) -> pa.RecordBatch | None:
        grams, at = ngrams(group.column("text").combine_chunks(), n)
        size, rows = np.diff(at), group.num_rows
        bands = np.array(group.column("bands").to_pylist())
        block, copies = group.column("block").to_numpy(), group.column("copies").to_numpy()
        band = group.column("band").to_numpy()[0]
        across = block.min() != block.max()
        _, place = np.unique(grams, return_inverse=True)
        seen = np.zeros(len(place) + 1, np.int64)
        linked, left, right = np.zeros(rows, np.int64), [], []
        for i in range(rows - 1):
            own = place[at[i]: at[i + 1]]
            seen[own] = 1
            shared = np.add.reduceat(seen[place[at[i + 1]:]], at[i + 1: -1] - at[i + 1])
            seen[own] = 0
            near = shared >= threshold * (size[i] + size[i + 1:] - shared) - 1e-9
            near = np.flatnonzero(near & (block[i + 1:] != block[i]) if across else near) + i + 1
            if len(near):
                left.append(np.full(len(near), i))
                right.append(near)
                # A pair that meets in several bands counts in the first of them.
                near = near[(bands[near] == bands[i]).argmax(1) == band]
                linked[i] += copies[near].sum()
                linked[near] += copies[i]
        if not left:
            return None
        root = local_roots(rows, np.concatenate(left), np.concatenate(right))
        kept = np.flatnonzero((linked > 0) | (root != np.arange(rows)))
        name = group.column("class").combine_chunks()
        return pa.RecordBatch.from_arrays([name.take(pa.array(kept)), pa.array(linked[kept]), name.take(pa.array(root[kept]))],
                                          names=["class", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "task"):
            if group.num_rows > 1 and (out := links(group)) is not None:
                yield out
    return run


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """One row per document: ``(id_col, class_id, n_links, copy_of)``.

    ``n_links`` counts the other documents at or above the threshold, copies
    included. ``class_id`` is the smallest id that links lead to, and
    ``copy_of`` the smallest id with the same n-gram set. ``rules`` are those
    of ``linked``.
    """
    return linked(docs, id_col, text_col, **rules).select(F.col("id").alias(id_col), F.col("first.id").alias("class_id"), "n_links", "copy_of")


def linked(docs: DataFrame, id_col: str, text_col: str, n: int = 5, threshold: float = 0.8, recall: float = 0.9999, hashes: int = 128,
           block: int = 256) -> DataFrame:
    """``(id, mark, first, n_links, copy_of)`` per document; ``first`` is the id and text hash of its group's first document."""
    bands, rows = band_plan(threshold, recall, hashes)
    signed = materialize(signatures(docs, id_col, text_col, n, bands, rows))
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min(F.when(F.col("id").isNotNull(), F.struct("id", "mark", "bands"))).alias("first"), F.count("*").alias("copies"))
    classes = materialize(classes.select("class", "first.*", "copies"))

    # Buckets of two or more classes. Of buckets with the same members, the first band's does the work of all.
    met = classes.filter("id is not null").select("class", F.posexplode("bands").alias("band", "hash"))
    sizes = met.groupBy("band", "hash").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("class")).alias("who"))
    chosen = sizes.filter("members > 1").groupBy("members", "who").agg(F.min(F.struct("band", "hash")).alias("b"))
    members = materialize(met.join(broadcast_if_small(materialize(chosen.select("b.*", "members"))), ["band", "hash"]))

    # The texts of those classes, once for every pair of blocks that they stand in.
    wanted = materialize(members.select("class").distinct().join(classes, "class").select("class", "id", "mark", "copies", "bands"))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    texts = texts.join(broadcast_if_small(wanted.select("class", "id", "mark")), ["id", "mark"]).dropDuplicates(["class"])
    texts = texts.select("class", "text").join(wanted.select("class", "copies", "bands"), "class")
    placed = members.withColumn("blocks", F.ceil(F.col("members") / block).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("class"), "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64("band", "hash", F.least("block", "other"), F.greatest("block", "other"))
    work = placed.select(task.alias("task"), "band", "block", "class").join(texts, "class")
    found = materialize(work.repartition("task").sortWithinPartitions("task").mapInArrow(
        _verified(threshold, n), "class binary, links long, root binary"))

    # Name every connected group of classes by its smallest document id.
    groups = connected_components(found.select(F.col("class").alias("a"), F.col("root").alias("b")))
    groups = groups.withColumnRenamed("node", "class").join(classes.select("class", "id", "mark"), "class")
    names = groups.groupBy("root").agg(F.min(F.struct("id", "mark")).alias("first"))
    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    named = groups.select("class", "root").join(names, "root").join(links, "class").select("class", "first", "links")
    known = classes.select("class", "id", "mark", "copies").join(named, "class", "left").filter("copies > 1 or links > 0").select(
        "class", F.coalesce("first", F.struct("id", "mark")).alias("first"), F.col("id").alias("copy_of"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    # A class of which no document has an id names nothing.
    first = F.when(F.col("first.id").isNotNull(), F.col("first")).otherwise(F.struct("id", "mark"))
    return signed.select("id", "mark", "class").join(broadcast_if_small(materialize(known)), "class", "left").select(
        "id", "mark", first.alias("first"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("copy_of", "id").alias("copy_of"))


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **rules) -> DataFrame:
    """The rows of ``docs`` without near copies: of every group, the row with the smallest id stays.

    Rows without an id stay. Where an id repeats with different texts, each text
    is judged on its own; of rows that repeat both, one stays.
    """
    found = materialize(linked(docs, id_col, text_col, **rules).filter("id is not null").select(
        "id", "mark", ((F.col("id") == F.col("first.id")) & (F.col("mark") == F.col("first.mark"))).alias("stays")))
    gone = found.filter("not stays").select("id", "mark").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"))
    kept = rows.join(broadcast_if_small(gone), ["id", "mark"], "left_anti")
    repeated = materialize(found.filter("stays").groupBy("id", "mark").count().filter("count > 1").select("id", "mark"))
    if repeated.isEmpty():
        return kept.select("row.*")
    repeated = broadcast_if_small(repeated)
    once = kept.join(repeated, ["id", "mark"], "left_semi").dropDuplicates(["id", "mark"])
    return kept.join(repeated, ["id", "mark"], "left_anti").unionByName(once.select(kept.columns)).select("row.*")

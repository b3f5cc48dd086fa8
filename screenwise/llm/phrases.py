"""Mine collocations: phrases whose words stand together far more often than chance would put them.

All phrases are counted with weighted acyclic automata. Every position of a
text starts a path of up to ``longest`` words; a task sorts the paths of its
texts and stores them as an automaton, in which each path adds arcs only after
the states that it shares with the one before it. Sorted paths are cut into
ranges, each range is shuffled to one task, and there the automata of all tasks
are united: equal paths add up, and a phrase's count is the weight of all paths
that begin with it. Ranges are cut between whole paths, so a frequent first
word is spread over many of them; the few phrases that a cut divides are added
up afterwards. Composing the counts with the parts of a phrase, to compare it
with its parts, is a join.

Memory is bounded by ``range_bytes`` of text per range, whatever the corpus's
size; the driver holds the cuts only.

A-Z is read in lower case, phrases end at ``.,;:!?`` and line ends, and words
are separated by spaces and tabs. Defined cases: null and empty texts hold no
words; a null group is named ``und``; repeated rows count each time; an empty
table gives no phrases; other columns are ignored.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.llm.groups import sorted_groups
from screenwise.llm.text_arrays import release_memory, runs, slices, text_bytes
from screenwise.operators.joins import broadcast_if_small

#: True for the bytes that end a phrase, and for those that end a word.
PHRASE_ENDS = np.zeros(256, bool)
PHRASE_ENDS[list(b".,;:!?\n\v\f\r")] = True
WORD_ENDS = PHRASE_ENDS.copy()
WORD_ENDS[list(b" \t")] = True
#: Text that a task turns into one automaton, and text whose paths make up one range.
SHARD_BYTES, RANGE_BYTES = 8 << 20, 8 << 20
#: To place the cuts, one text in so many is read, and of its paths one in so many.
SAMPLED_TEXTS, SAMPLED_PATHS = 256, 64


def ranked(symbols: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The place of every symbol among the sorted distinct ones, from 1, and those."""
    coded = symbols.dictionary_encode()
    order = pc.sort_indices(coded.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    return rank[coded.indices.to_numpy()], coded.dictionary.take(order)


def in_order(paths: np.ndarray, symbols: int) -> np.ndarray:
    """The sorting order of the rows of ``paths``, with as many columns to a sort key as fit in 63 bits."""
    bits = max(int(symbols).bit_length(), 1)
    step = max(63 // bits, 1)
    keys = []
    for begin in range(0, paths.shape[1], step):
        key = np.zeros(len(paths), np.int64)
        for column in paths.T[begin: begin + step]:
            key = (key << bits) | column
        keys.append(key)
    return np.lexsort(keys[::-1])


@dataclass
class Automaton:
    """Weighted paths of symbols in sorted order; 0 fills up a path that ends early."""

    symbols: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, symbols: pa.Array, paths: np.ndarray, weights: np.ndarray) -> Automaton:
        """From paths in any order, equal ones added up."""
        order = in_order(paths, len(symbols))
        paths, weights = paths[order], weights[order]
        first = np.flatnonzero(shared(paths) < paths.shape[1])
        return cls(symbols, paths[first], np.add.reduceat(weights, first) if len(first) else weights)

    def path(self, row: int) -> tuple[bytes, ...]:
        return tuple(self.symbols[k - 1].as_py() if k else b"" for k in self.paths[row].tolist())

    def cut(self, cuts: list[tuple[bytes, ...]]) -> Iterator[tuple[int, Automaton]]:
        """The parts before, between and after the cuts that hold any paths, with their numbers."""
        at = [0]
        for cut in cuts:
            at.append(bisect_left(range(len(self.paths)), cut, lo=at[-1], key=self.path))
        for number, (begin, end) in enumerate(zip(at, [*at[1:], len(self.paths)])):
            if begin < end:
                used, paths = np.unique(self.paths[begin:end], return_inverse=True)
                if used[0]:
                    used, paths = np.append(0, used), paths + 1
                yield number, Automaton(self.symbols.take(pa.array(used[1:] - 1)), paths.reshape(end - begin, -1), self.weights[begin:end])

    def packed(self) -> dict[str, bytes]:
        """Each path as the number of states it shares with the one before it, and the arcs it adds."""
        same, length = shared(self.paths), (self.paths > 0).sum(1)
        place = np.arange(self.paths.shape[1])
        arcs = self.paths[(place >= same[:, None]) & (place < length[:, None])]
        text, ends = text_bytes(self.symbols)
        columns = {"text": text, "sizes": np.diff(ends).astype(np.uint32), "steps": (same * 16 + length).astype(np.uint8),
                   "arcs": arcs.astype(np.min_scalar_type(len(self.symbols))),
                   "weights": self.weights.astype(np.min_scalar_type(self.weights.max()))}
        return {name: zlib.compress(values.tobytes(), 1) for name, values in columns.items()}

    @classmethod
    def united(cls, parts: pa.Table, depth: int) -> Automaton:
        """The union of packed automata."""
        rows = [{name: zlib.decompress(values) for name, values in row.items()}
                for row in parts.select(["text", "sizes", "steps", "arcs", "weights"]).to_pylist()]
        sizes = [np.frombuffer(r["sizes"], np.uint32) for r in rows]
        ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        symbols = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [
            None, pa.py_buffer(ends), pa.py_buffer(b"".join(r["text"] for r in rows))])
        rank, symbols = ranked(symbols)
        steps, arcs, weights, base = [], [], [], 0
        for r, size in zip(rows, sizes):
            steps.append(np.frombuffer(r["steps"], np.uint8))
            weights.append(np.frombuffer(r["weights"], f"u{len(r['weights']) // len(steps[-1])}").astype(np.int64))
            arcs.append(rank[np.frombuffer(r["arcs"], np.min_scalar_type(len(size))).astype(np.int64) + (base - 1)])
            base += len(size)
        steps = np.concatenate(steps)
        same, length, place = steps // 16, steps % 16, np.arange(depth)
        paths = np.zeros((len(steps), depth), np.int32)
        paths[(place >= same[:, None]) & (place < length[:, None])] = np.concatenate(arcs)
        for k in range(depth):
            own = np.where(k >= same, np.arange(len(steps)), 0)
            paths[:, k] = paths[np.maximum.accumulate(own), k]
        return cls.of(symbols, paths, np.concatenate(weights))

    def heads(self, least: int, cuts: list[tuple[bytes, ...]]) -> Iterator[tuple[tuple[bytes, ...], int]]:
        """Every beginning of a path with the summed weight of its range: those of ``least`` or more, and those of a cut."""
        same = shared(self.paths)
        for depth in range(1, self.paths.shape[1] + 1):
            first = np.flatnonzero(same < depth)
            total = np.add.reduceat(self.weights, first)
            wanted = total >= least if depth > 1 else np.ones(len(first), bool)
            for cut in cuts:
                at = bisect_left(range(len(first)), cut[:depth], key=lambda k: self.path(first[k])[:depth])
                if at < len(first) and self.path(first[at])[:depth] == cut[:depth]:
                    wanted[at] = True
            for k in np.flatnonzero(wanted & (self.paths[first, depth - 1] > 0)):
                yield self.path(first[k])[:depth], int(total[k])


def shared(paths: np.ndarray) -> np.ndarray:
    """How many first symbols each path has in common with the one before it."""
    out = np.zeros(len(paths), np.int64)
    same = np.ones(max(len(paths) - 1, 0), bool)
    for column in paths.T:
        same &= column[1:] == column[:-1]
        out[1:] += same
    return out


def shard(groups: pa.Array, texts: pa.Array, longest: int) -> Automaton | None:
    """The automaton of some texts: a path is a group's name and the words from one position on."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, text = runs(~WORD_ENDS[data], offsets)
    if not len(starts):
        return None
    phrase = np.cumsum(PHRASE_ENDS[data], dtype=np.int32)[starts] + text
    # Words and the gaps between them lie end to end, so every second stretch is a word.
    edges = np.stack([starts, ends], 1).ravel()
    stretches = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
    words = stretches.take(pa.array(np.arange(0, len(edges), 2)))
    rank, symbols = ranked(pa.concat_arrays([groups.cast(pa.large_binary()), words]))
    group, word = rank[: len(groups)], rank[len(groups):]
    paths = np.zeros((len(word), longest + 1), np.int32)
    paths[:, 0], paths[:, 1] = group[text], word
    for k in range(1, longest):
        inside = phrase[k:] == phrase[:-k]
        paths[: len(inside), k + 1] = word[k:] * inside
    return Automaton.of(symbols, paths, np.ones(len(paths), np.int64))


def place_cuts(texts: DataFrame, longest: int, range_bytes: int) -> list[tuple[bytes, ...]]:
    """Paths that cut all paths into ranges of about equal size; a sample decides where they lie, not what is counted."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = -(-total // range_bytes)
    if ranges < 2:
        return []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                if (made := shard(part.column("group"), part.column("text"), longest)) is not None:
                    some = [list(made.path(k)) for k in range(SAMPLED_PATHS // 2, len(made.paths), SAMPLED_PATHS)]
                    yield pa.RecordBatch.from_arrays([pa.array(some, pa.list_(pa.binary()))], names=["path"])

    drawn = texts.filter(F.pmod(F.xxhash64("text"), F.lit(SAMPLED_TEXTS)) == 0).mapInArrow(run, "path array<binary>").distinct()
    paths = sorted(tuple(p) for p in drawn.toArrow().column(0).to_pylist())
    return sorted({paths[k * len(paths) // ranges] for k in range(1, ranges)}) if paths else []


def count_phrases(docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 5, least: int = 100,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``(group, phrase, size, n)`` for all phrases of up to ``longest`` words that occur ``least`` times in their group.

    ``size`` is the number of words. The row with size 0 counts all words of a group.
    """
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("group"), F.col(text_col).alias("text"))
    texts = texts.filter(F.length("text") > 0)
    cuts = place_cuts(texts, longest, range_bytes)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SHARD_BYTES):
                made = shard(part.column("group"), part.column("text"), longest)
                for number, piece in made.cut(cuts) if made else ():
                    yield pa.RecordBatch.from_pylist([{"range": number, **piece.packed()}])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "range"):
            number = group.column("range")[0].as_py()
            found = list(Automaton.united(group, longest + 1).heads(least, cuts[max(number - 1, 0): number + 1]))
            yield pa.RecordBatch.from_arrays([
                pa.array([path[0].decode() for path, _ in found]), pa.array([b" ".join(path[1:]).decode() for path, _ in found]),
                pa.array([len(path) - 1 for path, _ in found], pa.int32()), pa.array([n for _, n in found], pa.int64())],
                names=["group", "phrase", "size", "n"])
            release_memory()

    parts = texts.mapInArrow(split, "range long, text binary, sizes binary, steps binary, arcs binary, weights binary")
    heads = parts.repartition("range").sortWithinPartitions("range").mapInArrow(unite, "group string, phrase string, size int, n long")
    return heads.groupBy("group", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("n") >= least) | (F.col("size") == 0))


def collocations(docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = 5, least: int = 100,
                 absorbed: int = 100, top: int = 2000, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The ``top`` phrases of every group: ``(group, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times is cut where its parts, with ``l`` and ``r`` occurrences among ``n`` words, explain
    it best: ``score`` is the lowest ``floor(1000 * a * n / (l * r))`` over all cuts, the first such cut on ties.
    A phrase goes where a longer one that holds it occurs at least ``absorbed`` percent as often.
    """
    counts = materialize(count_phrases(docs, text_col, group_col, longest, least, range_bytes))
    words = F.split("phrase", " ")
    cut = counts.filter("size > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "group", "phrase", "size", "k", F.col("n").alias("a"), F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " ").alias("right"))
    parts = broadcast_if_small(counts.filter(F.col("size").between(1, longest - 1)).select("group", "phrase", "n"))
    cut = cut.join(parts.select("group", F.col("phrase").alias("left"), F.col("n").alias("l")), ["group", "left"])
    cut = cut.join(parts.select("group", F.col("phrase").alias("right"), F.col("n").alias("r")), ["group", "right"])
    totals = counts.filter("size = 0").select("group", F.col("n").alias("words"))
    cut = materialize(cut.join(broadcast_if_small(totals), "group"))

    # Decimals of 38 digits, since the products may pass 64 bits.
    score = F.expr("(cast(a as decimal(38, 0)) * words * 1000) div (cast(l as decimal(38, 0)) * r)")
    best = cut.withColumn("score", score).groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("words").alias("n"))).alias("best"))
    # By the two parts that are one word shorter: any longer phrase that absorbs one does so through a phrase of its size plus one.
    inner = F.explode(F.array(F.struct(F.col("k") == F.col("size") - 1, F.col("left").alias("phrase"), F.col("l").alias("n")),
                              F.struct(F.col("k") == 1, F.col("right").alias("phrase"), F.col("r").alias("n"))))
    gone = cut.select("group", "a", inner.alias("part")).filter("part.col1").filter(F.col("a") * 100 >= F.col("part.n") * absorbed)
    kept = best.join(gone.select("group", "part.phrase").distinct(), ["group", "phrase"], "left_anti").select("group", "phrase", "best.*")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of many shares of a group first, so that no task sorts a whole group.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("group", share).orderBy(*order))).filter(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).filter(F.col("rank") <= top)
    return kept.select("group", "rank", "phrase", "a", "l", "r", "n", "score")

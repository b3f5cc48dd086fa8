"""A hidden Markov language model: train it on a corpus and compute exact text likelihoods.

Hidden states emit symbols: each frequent word is a symbol of its own, the
other words share symbols by length and last letter, and a text ends with an
end symbol. Within a shared symbol, a word has its smoothed share of the
corpus counts, so the model covers the open vocabulary. Baum-Welch runs over
all training texts; every task adds up the expected counts of its rows, Spark
adds up those of the tasks, and only the parameters reach the driver. A text's
probability comes from the scaled forward recursion over all of its words.

Counts of the commonest words travel with the tasks (``head`` words at most);
rarer ones are looked up by a join.

Words are separated by white space, with A-Z in lower case. Defined cases: null
and empty texts consist of the end only; with no training text, each token has
the probability of an unseen word in an empty corpus; repeated rows score
alike; other columns pass through, but for those named like the results, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.context import materialize
from screenwise.llm.text_arrays import WHITE_SPACE, mixed, run_hashes, runs, slices, text_bytes

#: Added to every word's count, and to one unseen word's.
SMOOTHING = 0.1
#: Symbols that rare words share: last letters by lengths.
ENDINGS, SIZES = 32, 4
SHAPES = ENDINGS * SIZES
#: Texts are trained on in pieces of this many symbols.
PIECE = 64
#: The hash that stands for the end of a text in the counts.
END = 0


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, shape and text number of every word."""
    data, offsets = text_bytes(texts)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, text = runs(~WHITE_SPACE[data], offsets)
    size = np.searchsorted([3, 6, 10], ends - starts)
    return run_hashes(data, starts, ends).view(np.int64), (data[ends - 1] % ENDINGS * SIZES + size).astype(np.int64), text


@dataclass
class Vocabulary:
    """Word counts of the training texts: all of them as a table, the commonest ones as sorted arrays."""

    counts: DataFrame
    total: int
    distinct: int
    head: np.ndarray
    head_counts: np.ndarray
    complete: bool
    own_symbol: np.ndarray
    shape_counts: np.ndarray
    shape_words: np.ndarray

    @property
    def mass(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)


def count_words(texts: DataFrame, text_col: str, head: int, symbols: int) -> Vocabulary:
    """Count every word of the training texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                word, shape, _ = tokens(part.column("text"))
                word, first, n = np.unique(word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.append(word, END)), pa.array(np.append(shape[first], -1)), pa.array(np.append(n, part.num_rows))],
                    names=["word", "shape", "n"])

    counts = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "word long, shape long, n long")
    counts = materialize(counts.groupBy("word").agg(F.max("shape").alias("shape"), F.sum("n").alias("n")))
    shapes = {r["shape"]: r for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    top = counts.orderBy(F.desc("n"), "word").limit(head)
    rows = top.toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    own = rows[rows["shape"] >= 0].head(symbols)
    shape_counts = np.array([shapes[s]["n"] if s in shapes else 0 for s in range(SHAPES)])
    shape_words = np.array([shapes[s]["words"] if s in shapes else 0 for s in range(SHAPES)])
    shape_counts = shape_counts - np.bincount(own["shape"], own["n"], SHAPES)
    shape_words = shape_words - np.bincount(own["shape"], minlength=SHAPES)
    rows = rows.sort_values("word")
    distinct = sum(r["words"] for r in shapes.values())
    return Vocabulary(counts, sum(r["n"] for r in shapes.values()), distinct, rows["word"].to_numpy(), rows["n"].to_numpy(),
                      distinct <= head, np.sort(own["word"].to_numpy()), shape_counts, shape_words)


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key lies in a sorted table, and whether it does."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def symbol_lines(texts: pa.Array, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts with their ends, the offset where each text begins, and the words and their text numbers."""
    word, shape, text = tokens(texts)
    at, frequent = find(own, word)
    size = np.bincount(text, minlength=len(texts)) + 1
    begin = np.concatenate([[0], np.cumsum(size)])
    line = np.full(begin[-1], len(own) + SHAPES, np.int64)
    line[np.arange(len(word)) + text] = np.where(frequent, at, len(own) + shape)
    return line, begin, word, text


@dataclass
class Chain:
    """First-state, transition and emission probabilities; ``usual`` is the state mix inside a text."""

    first: np.ndarray
    usual: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def start(cls, states: int, shares: np.ndarray) -> Chain:
        """States that emit the corpus's symbols, each leaning to symbols of its own."""
        noise = mixed(np.arange(states * len(shares), dtype=np.uint64)).reshape(states, -1) / 2.0 ** 64
        emits = shares * (0.2 + 1.6 * noise)
        even = np.full(states, 1 / states)
        return cls(even, even, np.full((states, states), 0.3 / states) + 0.7 * np.eye(states), emits / emits.sum(1, keepdims=True))

    def expected(self, line: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Expected counts of first states, states, moves and emissions over texts, flat and in that order.

        All pieces advance together, the longest first, with the states along the first axis.
        """
        states, symbols = self.emits.shape
        size = np.diff(begin)
        pieces = -(-size // PIECE)
        text = np.repeat(np.arange(len(size)), pieces)
        number = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = begin[text] + number * PIECE
        left = np.minimum(begin[text + 1] - at, PIECE)
        order = np.argsort(-left, kind="stable")
        at, opens = at[order], number[order] == 0
        running = np.searchsorted(-left[order], -np.arange(1, left.max(initial=0) + 1), side="right")
        seen = [line[at[:n] + t] for t, n in enumerate(running)]
        given = [self.emits[:, symbol] for symbol in seen]
        ahead, scale = [], []
        state = np.where(opens, self.first[:, None], self.usual[:, None])
        for t, n in enumerate(running):
            state = (state if t == 0 else self.moves.T @ state[:, :n]) * given[t]
            scale.append(state.sum(0))
            state = state / scale[t]
            ahead.append(state)
        moves, behind = np.zeros((states, states)), np.ones((states, 0))
        for t in range(len(running) - 1, -1, -1):
            behind = np.concatenate([behind, np.ones((states, running[t] - behind.shape[1]))], 1)
            later = given[t] * behind / scale[t]
            given[t] = ahead[t] * behind  # from here on, the states' odds given the whole piece
            if t:
                moves += ahead[t - 1][:, :running[t]] @ later.T
                behind = self.moves @ later
        held, flat = np.concatenate(given, 1), np.concatenate(seen)
        emitted = [np.bincount(flat, held[k], symbols) for k in range(states)]
        return np.concatenate([given[0][:, opens].sum(1), held.sum(1), (moves * self.moves).ravel(), *emitted])

    def updated(self, counts: np.ndarray, shares: np.ndarray) -> Chain:
        """Parameters from expected counts; a little of the corpus's shares keeps every symbol possible."""
        k = len(self.first)
        first, usual, moves, emits = np.split(counts, [k, 2 * k, 2 * k + k * k])
        even = lambda x: (x + 1e-3) / (x + 1e-3).sum(-1, keepdims=True)
        emits = emits.reshape(k, -1) + shares
        return Chain(even(first), even(usual), even(moves.reshape(k, k)), emits / emits.sum(1, keepdims=True))

    def log_likelihood(self, line: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Exact natural log-probability of each text's symbols; texts advance together, the longest first."""
        size = np.diff(begin)
        order = np.argsort(-size, kind="stable")
        at, left = begin[:-1][order], size[order]
        running = np.searchsorted(-left, -np.arange(1, left.max(initial=0) + 1), side="right").tolist()
        total, state = np.zeros(len(size)), np.repeat(self.first[:, None], len(size), 1)
        for t, n in enumerate(running):
            state = (state if t == 0 else self.moves.T @ state[:, :n]) * self.emits[:, line[at[:n] + t]]
            scale = state.sum(0)
            state = state / scale
            total[:n] += np.log(scale)
        out = np.empty(len(size))
        out[order] = total
        return out


@dataclass
class Model:
    vocabulary: Vocabulary
    chain: Chain


def fit(texts: DataFrame, text_col: str = "text", states: int = 8, symbols: int = 1000, rounds: int = 6, head: int = 500_000) -> Model:
    """Count the words of all texts and train the hidden states on them."""
    vocabulary = count_words(texts, text_col, head, symbols)
    own = vocabulary.own_symbol
    at, _ = find(vocabulary.head, own)
    ends = vocabulary.total - vocabulary.shape_counts.sum() - (vocabulary.head_counts[at].sum() if len(own) else 0)
    shares = np.concatenate([vocabulary.head_counts[at] if len(own) else [],
                             vocabulary.shape_counts + SMOOTHING * (vocabulary.shape_words + 1), [ends + SMOOTHING]])
    shares = shares / shares.sum()
    chain = Chain.start(states, shares)
    if not vocabulary.total:
        return Model(vocabulary, chain)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                line, begin, _, _ = symbol_lines(part.column("text"), own)
                yield pa.RecordBatch.from_arrays([pa.array([line.astype("<u2").tobytes()], pa.binary()),
                                                  pa.array([begin.tolist()], pa.list_(pa.int64()))], names=["line", "begin"])

    lines = materialize(texts.select(F.col(text_col).alias("text")).mapInArrow(encode, "line binary, begin array<long>"))
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], chain: Chain = chain) -> Iterator[pa.RecordBatch]:
            total = 0
            for batch in batches:
                for line, begin in zip(batch.column("line"), batch.column("begin")):
                    total = total + chain.expected(np.frombuffer(line.as_py(), "<u2").astype(np.int64), np.array(begin.as_py()))
            if not isinstance(total, int):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "n"])
        sums = lines.mapInArrow(expect, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).orderBy("place")
        chain = chain.updated(np.array([r["n"] for r in sums.collect()]), shares)
    return Model(vocabulary, chain)


RESULT = ("n_tokens", "n_known", "base_score", "score")


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Replace the text by its number of tokens, of known ones, and its log10 probability under the word counts
    alone (``base_score``) and under the model (``score``)."""
    docs, v = docs.drop(*RESULT), model.vocabulary
    counts, unseen = v.counts, float(np.log10(SMOOTHING / v.mass))
    chain, own, head, head_counts, complete, mass = model.chain, v.own_symbol, v.head, v.head_counts, v.complete, v.mass
    within = np.concatenate([np.zeros(len(own)), -np.log10((v.shape_counts + SMOOTHING * (v.shape_words + 1)) / mass), [0.0]])
    shared = docs.sparkSession.sparkContext.broadcast((chain, own, head, head_counts, within))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain, own, head, head_counts, within = shared.value
        end_at, end_known = find(head, np.array([END]))
        end = np.log10(((head_counts[end_at] if end_known[0] else np.zeros(1)) + SMOOTHING) / mass)[0]
        for batch in batches:
            lines, parts = [], []
            for part in slices(batch, text_col):
                line, begin, word, text = symbol_lines(part.column(text_col), own)
                n = part.num_rows
                at, known = find(head, word)
                each = np.full(len(word), unseen)
                each[known] = np.log10((head_counts[at[known]] + SMOOTHING) / mass)
                symbol = line[np.arange(len(word)) + text]
                inside = within[symbol] + each * (symbol >= len(own))
                rare = np.flatnonzero(~known) if not complete else np.zeros(0, np.int64)
                lines.append(line.astype(np.uint16))
                parts.append((np.diff(begin), np.bincount(text, known, n).astype(np.int64) + int(end_known[0]),
                              np.bincount(text, each, n) + end, np.bincount(text, inside, n), np.bincount(text[rare], minlength=n), word[rare]))
            if not parts:
                continue
            # The texts of the whole batch advance together, which takes as many steps as its longest text has words.
            n_tokens, n_known, base, inside, tails, rare = (np.concatenate(x) for x in zip(*parts))
            states = chain.log_likelihood(np.concatenate(lines), np.concatenate([[0], np.cumsum(n_tokens)])) / np.log(10)
            tails = np.concatenate([[0], np.cumsum(tails)]).astype(np.int32)
            rest = [c for c in batch.schema.names if c != text_col]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in rest], pa.array(n_tokens), pa.array(n_known), pa.array(base), pa.array(states + inside),
                 pa.ListArray.from_arrays(tails, rare)], names=[*rest, *RESULT, "_tail"])

    kinds = (T.LongType(), T.LongType(), T.DoubleType(), T.DoubleType(), T.ArrayType(T.LongType()))
    fields = [f for f in docs.schema.fields if f.name != text_col]
    scored = docs.mapInArrow(run, T.StructType([*fields, *[T.StructField(n, k) for n, k in zip((*RESULT, "_tail"), kinds)]]))
    if complete:
        return scored.drop("_tail")
    # Rare words were taken for unseen; add what their counts make of them. All of them have shared symbols.
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare = scored.select("_row", F.explode("_tail").alias("word")).groupBy("_row", "word").agg(F.count("*").alias("times"))
    more = F.col("times") * (F.log10((F.col("n") + SMOOTHING) / mass) - unseen)
    found = rare.join(counts.select("word", "n"), "word").groupBy("_row").agg(F.sum("times").alias("_known"), F.sum(more).alias("_more"))
    known, more = F.coalesce("_known", F.lit(0)), F.coalesce("_more", F.lit(0.0))
    return scored.join(found, "_row", "left").withColumns({
        "n_known": F.col("n_known") + known, "base_score": F.col("base_score") + more, "score": F.col("score") + more,
    }).drop("_row", "_tail", "_known", "_more")

"""Score texts for toxicity with a classifier that identity terms cannot sway.

Features are the words of a text and their first four to six letters, so
inflected insults are known by their stem. Those that split the labelled
classes most clearly enter a logistic regression. Labelled texts that name a
social group are copied with the name swapped for another group's, and the
training penalises any change of score between the two. A group's name thus
gets no weight of its own, however unevenly the labels mention it, and neutral
mentions are not taken for abuse.

The classifier is fitted on a bounded sample, about ``max_rows`` labelled rows
drawn by a hash of the text; scoring reads every whole text.

Defined cases: null and empty texts get the score of a text without known
features; rows without a label or text teach nothing; with no labelled rows or
one class only, every text scores the share of toxic labels; repeated rows
score alike; other columns pass through, but for one named like the score, which is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.llm.language_id import letter_runs
from screenwise.llm.text_arrays import run_hashes, slices

#: Names of social groups. A term is swapped for the next one on its line.
IDENTITY_TERMS = (
    "women men", "woman man", "girls boys", "girl boy",
    "muslim christian jewish hindu buddhist atheist", "muslims christians jews hindus buddhists atheists",
    "black white asian latino arab african european american", "gay straight lesbian bisexual transgender",
    "immigrants refugees foreigners locals", "immigrant refugee foreigner local", "disabled blind deaf autistic", "elderly young",
    "femmes hommes", "musulmans chrétiens juifs", "noirs blancs arabes", "immigrés réfugiés étrangers",
    "frauen männer", "muslime christen juden", "schwarze weiße", "einwanderer flüchtlinge ausländer",
    "mujeres hombres", "musulmanes cristianos judíos", "negros blancos", "inmigrantes refugiados extranjeros",
)
STEMS = (4, 5, 6)


@dataclass
class Model:
    """Weights of sorted feature hashes; the score is their logistic sum over a text's distinct features."""

    features: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0


def swap_terms(text: str, terms: tuple[str, ...] = IDENTITY_TERMS) -> str:
    """The text with every identity term replaced by its line's next one."""
    after = {a: b for line in terms for a, b in zip(line.split(), line.split()[1:] + line.split()[:1])}
    return re.sub(r"\w+", lambda m: after.get(m[0].lower(), m[0]), text)


def text_features(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and distinct feature hashes; with ``known`` (sorted), positions in it of the features it holds."""
    points, starts, ends, text = letter_runs(texts)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64 if known is not None else np.uint64)
    _, first, word = np.unique(run_hashes(points, starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    table = np.stack([run_hashes(points, starts, ends), *[
        run_hashes(points, starts, np.minimum(starts + n, ends)) + np.uint64(n) for n in STEMS]], 1)
    held = np.stack([ends > starts, *[ends - starts > n for n in STEMS]], 1)
    if known is not None:
        if not len(known):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(known, table), len(known) - 1)
        held &= known[at] == table
        table = at
    some = held.any(1)[word]
    text, word = text[some], word[some]
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (word[1:] != word[:-1])
    text, word = text[new], word[new]
    here = held[word]
    text, found = np.repeat(text, here.sum(1)), table[word][here]
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return text[new], found[new]


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows, drawn by a hash of ``key``; all of them if there are no more."""
    share = min(1.0, max_rows / max(rows.count(), 1))
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < share * (1 << 40))


def choose_features(labelled: DataFrame, share: float, max_features: int, least_texts: int) -> np.ndarray:
    """Hashes of the features whose frequency differs most between the classes, by their standard score."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, found = text_features(part.column("text"))
                toxic = part.column("label").to_numpy(zero_copy_only=False)[text]
                names, at = np.unique(found, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(np.bincount(at, minlength=len(names))),
                                                  pa.array(np.bincount(at, toxic, len(names)).astype(np.int64))],
                                                 names=["feature", "texts", "toxic"])

    counts = labelled.mapInArrow(count, "feature long, texts long, toxic long").groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).filter(F.col("texts") >= least_texts)
    clear = F.abs(F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    rows = counts.withColumn("clear", clear).filter("clear > 4").orderBy(F.desc("clear"), "feature").limit(max_features)
    return np.sort(np.array([r[0] for r in rows.select("feature").collect()], np.int64).view(np.uint64))


def fit_weights(rows: list, size: int, penalty: float, ridge: float = 1e-5, steps: int = 800) -> tuple[np.ndarray, float]:
    """Logistic regression by Adam steps of shrinking size; ``rows`` hold label, features and swapped features.

    Both classes weigh the same, so that one clear insult is enough though few texts are toxic.
    """
    label = np.array([r["label"] for r in rows], float)
    weigh = np.where(label > 0.5, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    text = np.repeat(np.arange(len(rows)), [len(r["found"]) for r in rows])
    found = np.array([x for r in rows for x in r["found"]], np.int64)
    swapped = [(i, x, sign) for i, r in enumerate(rows) if r["swapped"] is not None
               for sign, xs in ((1.0, r["found"]), (-1.0, r["swapped"])) for x in xs]
    pair, other, sign = (np.array(c) for c in zip(*swapped)) if swapped else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    pairs = max(1, len(set(pair.tolist())))
    weights = np.zeros(size + 1)  # the last one is the bias
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        off = 1 / (1 + np.exp(-np.clip(weights[-1] + np.bincount(text, weights[found], len(rows)), -30, 30))) - label
        off *= weigh
        slope = np.append(np.bincount(found, off[text], size) / len(rows) + ridge * weights[:-1], off.mean())
        if len(pair):
            change = np.bincount(pair, sign * weights[other], len(rows))
            slope[:-1] += penalty * np.bincount(other, sign * change[pair], size) / pairs
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope * slope
        weights = weights - 0.1 * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return weights[:-1], float(weights[-1])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", max_rows: int = 20_000, max_features: int = 20_000,
        least_texts: int = 3, penalty: float = 10.0, terms: tuple[str, ...] = IDENTITY_TERMS) -> Model:
    """Train on rows with a text and a 0/1 label."""
    rows = labelled.filter(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    sample = bounded_sample(rows, "text", max_rows)
    share = sample.agg(F.avg("label")).first()[0]
    if share is None or not 0 < share < 1:
        return Model(bias=float(np.log(((share or 0) + 1e-6) / (1 - (share or 0) + 1e-6))))
    features = choose_features(sample, share, max_features, least_texts)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def per_text(texts: pa.Array) -> list[list[int]]:
            text, found = text_features(texts, features)
            return [x.tolist() for x in np.split(found, np.searchsorted(text, np.arange(1, len(texts))))]
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                swapped = [swap_terms(t, terms) for t in texts]
                others = per_text(pa.array(swapped, pa.string()))
                yield pa.RecordBatch.from_arrays([
                    part.column("label"), pa.array(per_text(part.column("text")), pa.list_(pa.int32())),
                    pa.array([o if s != t else None for o, s, t in zip(others, swapped, texts)], pa.list_(pa.int32()))],
                    names=["label", "found", "swapped"])

    found = sample.mapInArrow(held, "label double, found array<int>, swapped array<int>").collect()
    return Model(features, *fit_weights(found, len(features), penalty))


def score(docs: DataFrame, model: Model, text_col: str = "text", into: str = "score") -> DataFrame:
    """Append the score, from 0 to 1, of every whole text."""
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text_col):
                text, found = text_features(part.column(text_col), model.features)
                total = model.bias + np.bincount(text, model.weights[found], part.num_rows)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                                                 names=[*part.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())]))

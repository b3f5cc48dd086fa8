"""Identify the language of texts with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of its
words, kept as sorted arrays of packed four-character keys. A text belongs to
the language that gives it the lowest cross-entropy per character. It is
rejected when even that is far above what the language's own texts reach.

Only letters count, in lower case; words are their unbroken runs. Repeated
words of a batch are scored once.

Models are fitted on a bounded sample of the labelled rows: at most about
``rows_per_language`` each, drawn by a hash of the text, a fifth of them kept
back to calibrate the rejection.

Defined cases: null texts and texts without a letter are ``und`` with score 0
and rejected, as is everything when there are no labelled rows; rows without a
label or text teach nothing; repeated rows are judged alike; other columns
pass through, but for those that ``into`` names, which are replaced.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenwise.llm.text_arrays import run_hashes, runs, slices

UNKNOWN = "und"
ORDER = 4
#: Bits of a character in a key, the marks before and after a word, and the discount of seen counts.
BITS, BEGIN, END, DISCOUNT = 15, 1, 2, 0.75
#: Probability of a character that a language never showed.
UNSEEN = 1e-4
#: Characters after which more text no longer makes a score surer.
SURE_AFTER = 60
_letters: np.ndarray | None = None


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased texts, and start, end and text number of every run of letters."""
    global _letters
    if _letters is None:
        _letters = np.array([chr(c).isalpha() for c in range(0x110000)])
    lowered = pc.utf8_lower(texts.fill_null(""))
    points = np.frombuffer("".join(lowered.to_pylist()).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(lowered).to_numpy(zero_copy_only=False))]).astype(np.int64)
    return points, *runs(_letters[points], offsets)


def word_keys(points: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed keys (three characters before, one predicted) of all words, and where each word's keys begin."""
    size = ends - starts + 1
    at = np.concatenate([[0], np.cumsum(size + ORDER - 1)])
    padded = np.full(at[-1], BEGIN, np.int64)
    inside = np.repeat(at[:-1] + ORDER - 1 - starts, size - 1)
    source = np.repeat(starts - np.concatenate([[0], np.cumsum(size - 1)[:-1]]), size - 1) + np.arange((size - 1).sum())
    padded[source + inside] = points[source] & ((1 << BITS) - 1)
    padded[at[1:] - 1] = END
    keys = padded.copy()
    for back in range(1, ORDER):
        keys[back:] |= padded[:-back] << (BITS * back)
    predicted = np.ones(len(keys), bool)
    for k in range(ORDER - 1):
        predicted[at[:-1] + k] = False
    return keys[predicted], np.concatenate([[0], np.cumsum(size)])[:-1]


def fit_kneser_ney(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Sorted keys and log-probabilities per order, and sorted contexts with their log back-off weights."""
    order = np.argsort(keys)
    levels = {ORDER: (keys[order], counts[order].astype(float))}
    for n in range(ORDER - 1, 0, -1):  # below the top, a character counts once per character seen before it
        shorter, kinds = np.unique(levels[n + 1][0] & ((1 << BITS * n) - 1), return_counts=True)
        levels[n] = shorter, kinds.astype(float)
    model, lower = {}, None
    for n in range(1, ORDER + 1):
        grams, seen = levels[n]
        contexts, where = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(where, seen)
        weight = DISCOUNT * np.bincount(where) / total
        below = UNSEEN if lower is None else lower[np.searchsorted(levels[n - 1][0], grams & ((1 << BITS * (n - 1)) - 1))]
        lower = (seen - DISCOUNT) / total[where] + weight[where] * below
        model |= {f"keys{n}": grams, f"logp{n}": np.log(lower).astype(np.float32),
                  f"contexts{n}": contexts, f"logw{n}": np.log(weight).astype(np.float32)}
    return model


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def log_probability(model: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Natural log-probability of every predicted character."""
    out, rest = np.zeros(len(keys), np.float32), np.arange(len(keys))
    for n in range(ORDER, 0, -1):
        part = keys[rest] & ((1 << BITS * n) - 1)
        at, known = _find(model[f"keys{n}"], part)
        out[rest[known]] += model[f"logp{n}"][at[known]]
        rest, part = rest[~known], part[~known]
        at, known = _find(model[f"contexts{n}"], part >> BITS)
        out[rest[known]] += model[f"logw{n}"][at[known]]
    out[rest] += np.float32(np.log(UNSEEN))
    return out


def cross_entropies(models: list[dict[str, np.ndarray]], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Nats per character of every text under every model, and the texts' numbers of characters."""
    points, starts, ends, text = letter_runs(texts)
    length = np.bincount(text, ends - starts + 1, len(texts))
    if not len(starts):
        return np.zeros((len(texts), len(models))), length
    _, first, word = np.unique(run_hashes(points, starts, ends), return_index=True, return_inverse=True)
    keys, at = word_keys(points, starts[first], ends[first])
    totals = [np.bincount(text, np.add.reduceat(-log_probability(m, keys), at)[word], len(texts)) for m in models]
    return np.stack(totals, 1) / np.maximum(length, 1)[:, None], length


def _pack(model: dict[str, np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, **model)
    return out.getvalue()


def _unpack(model: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(model)) as arrays:
        return dict(arrays)


def train_models(labelled: DataFrame, text_col: str, label_col: str) -> dict[str, bytes]:
    """One packed model per label, from character counts that Spark adds up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 2 << 20):
                labels = part.column("label").to_numpy(zero_copy_only=False)
                for label in set(labels):
                    points, starts, ends, _ = letter_runs(part.column("text").filter(pa.array(labels == label)))
                    if len(starts):
                        keys, counts = np.unique(word_keys(points, starts, ends)[0], return_counts=True)
                        yield pa.RecordBatch.from_arrays([pa.array([label] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                                                         names=["label", "key", "count"])

    def fit(rows: pa.Table) -> pa.Table:
        model = fit_kneser_ney(rows.column("key").to_numpy(), rows.column("count").to_numpy())
        return pa.table({"label": rows.column("label")[:1], "model": pa.array([_pack(model)], pa.binary())})

    pairs = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label"))
    counts = pairs.mapInArrow(count, "label string, key long, count long").groupBy("label", "key").agg(F.sum("count").alias("count"))
    return {r["label"]: r["model"] for r in counts.groupBy("label").applyInArrow(fit, "label string, model binary").collect()}


def identify(docs: DataFrame, models: dict[str, bytes], limits: dict[str, float], text_col: str = "text",
             into: tuple[str, str, str, str] = ("lang_pred", "score", "excess", "rejected")) -> DataFrame:
    """Append the language, its score from 0 to 1, the cross-entropy as a share of the language's limit, and
    whether that rejects the text."""
    docs = docs.drop(*into)
    shared = docs.sparkSession.sparkContext.broadcast(sorted(models.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([name for name, _ in shared.value] + [UNKNOWN], object)
        own = [_unpack(model) for _, model in shared.value]
        limit = np.array([limits.get(n, np.inf) for n in names[:-1]] + [1.0])
        for batch in batches:
            for part in slices(batch, text_col, 2 << 20):
                length = np.zeros(part.num_rows)
                best, score, excess = np.full(part.num_rows, len(own)), np.zeros(part.num_rows), np.full(part.num_rows, np.inf)
                if own:
                    entropy, length = cross_entropies(own, part.column(text_col))
                    low = entropy.min(1, keepdims=True)
                    sure = 1 / np.exp((low - entropy) * np.minimum(length, SURE_AFTER)[:, None]).sum(1)
                    some = length > 0
                    best[some], score[some] = entropy.argmin(1)[some], sure[some]
                    excess[some] = _excess(low[:, 0], length)[some] / limit[best[some]]
                new = [pa.array(names[best], pa.string()), pa.array(score), pa.array(excess), pa.array(excess > 1)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *into])

    kinds = (T.StringType(), T.DoubleType(), T.DoubleType(), T.BooleanType())
    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *[T.StructField(n, k) for n, k in zip(into, kinds)]]))


def _excess(entropy: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Cross-entropy with the spread of short texts taken into account."""
    return entropy * np.sqrt(length / (length + 20))


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "lang", rows_per_language: int = 1500,
        slack: float = 2.0) -> tuple[dict[str, bytes], dict[str, float]]:
    """Models and rejection limits. A limit is the highest value among the texts kept back, times ``slack``,
    so that a language's ordinary texts stay."""
    rows = labelled.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, label_col)
    share = {r[0]: min(1.0, rows_per_language / r[1]) for r in rows.groupBy(label_col).count().collect()}
    if not share:
        return {}, {}
    draw = F.pmod(F.xxhash64(text_col), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = draw / F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col(label_col))
    sample = rows.withColumn("_drawn", drawn).filter("_drawn < 1")
    models = train_models(sample.filter("_drawn < 0.8"), text_col, label_col)
    judged = identify(sample.filter("_drawn >= 0.8"), models, dict.fromkeys(models, 1.0), text_col,
                      ("_pred", "_score", "_excess", "_rejected"))
    highest = judged.filter(F.col("_pred") == F.col(label_col)).groupBy("_pred").agg(F.max("_excess"))
    return models, {name: top * slack for name, top in highest.collect()}

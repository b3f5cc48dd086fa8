"""Shared steps of the vector operators: which vectors count, and how Arrow lists become matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, and all of its components finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row of doubles per list, shorter lists padded with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    size = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def sampled(vectors: DataFrame, column: str, key: Column, rows: int) -> tuple[np.ndarray, int]:
    """About ``rows`` directions drawn by a hash of ``key``, and the number of all vectors."""
    total, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size(column)), F.lit(0))).first()
    draw = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = vectors.filter(draw < min(1.0, rows / max(total, 1))).orderBy(key).select(column).toArrow().column(0)
    return directions(matrix(drawn, width)), total


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of at most ``k`` clusters; an empty cluster moves to a point far from its centre."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = np.concatenate([squared_distances(p, centres).argmin(1) for p in np.array_split(points, -(-len(points) // 4096))])
        count = np.bincount(near, minlength=len(centres))
        for d in range(points.shape[1]):
            centres[:, d] = np.where(count, np.bincount(near, points[:, d], len(centres)) / np.maximum(count, 1), centres[:, d])
        empty = np.flatnonzero(count == 0)
        far = np.argsort(-((points - centres[near]) ** 2).sum(1))[: len(empty)]
        centres[empty[: len(far)]] = points[far]
    return centres

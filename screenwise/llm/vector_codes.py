"""Compress vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled and rounded down to whole numbers, so that codebooks and
distances are exact and don't depend on the order of the rows. A codebook per
part is learned by rounds of assigning every part to its nearest entry and
moving each entry to the mean of its parts; tasks add up their parts, Spark adds
up the tasks, and only the codebooks reach the driver.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components. The squared gap between two sums, over the dimension,
never exceeds the squared distance; so the search starts at a part's own sum,
goes outward in both directions, and ends where the gap alone is larger than
the best distance so far.

Defined cases: vectors that are null or hold null or non-finite components are
left out; the first entries come from the smallest ids (nulls last); with fewer
vectors than entries, codebooks are shorter; vectors shorter than the longest
one count as filled up with zeros; components so large that distances would pass
64 bits count as the largest that don't; repeated rows count each time; other columns pass through, but for those named
like the results, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.llm.vectors import matrix

#: Vectors that are compared at a time.
BATCH = 1 << 14


@dataclass
class Codebooks:
    """``entries[part, entry, place]`` in whole numbers, and how vectors are scaled to them."""

    entries: np.ndarray
    scale: int

    def parts_of(self, vectors: pa.Array) -> np.ndarray:
        parts, _, size = self.entries.shape
        return whole_numbers(vectors, parts, size, self.scale)

    def nearest(self, part: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each point, the lower number on ties."""
        entries = self.entries[part]
        total = entries.sum(1)
        order = np.argsort(total, kind="stable")
        total, size = total[order], entries.shape[1]
        own = points.sum(1)
        above = np.searchsorted(total, own)
        below = above - 1
        none = np.iinfo(np.int64).max
        best, code = np.full(len(points), none), np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        while len(rows):
            low, high = below[rows], above[rows]
            down = np.where(low >= 0, own[rows] - total[low], none)
            up = np.where(high < len(total), total[np.minimum(high, len(total) - 1)] - own[rows], none)
            gap, downward = np.minimum(down, up), down <= up
            going = gap < none
            # Distances are whole numbers, so gap * gap / size is above the best one just when its ceiling is.
            going[going] = -(-(gap[going] ** 2) // size) <= best[rows[going]]
            rows, downward = rows[going], downward[going]
            entry = order[np.where(downward, low[going], high[going])]
            distance = ((points[rows] - entries[entry]) ** 2).sum(1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < code[rows]))
            best[rows[closer]], code[rows[closer]] = distance[closer], entry[closer]
            below[rows[downward]] -= 1
            above[rows[~downward]] += 1
        return code, best


def whole_numbers(vectors: pa.Array, parts: int, size: int, scale: int) -> np.ndarray:
    """The scaled vectors, rounded down and cut into parts."""
    largest = 2 ** 30 // max(size, (parts * size) ** 0.5)
    return np.clip(np.floor(matrix(vectors, parts * size) * scale), -largest, largest).astype(np.int64).reshape(-1, parts, size)


def complete(vector: Column) -> Column:
    """Whether a vector is there with all of its components, and these are finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad), F.lit(False))


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 8, entries: int = 16,
                    rounds: int = 6, scale: int = 4096) -> Codebooks:
    """Codebooks of ``entries`` entries for each of ``parts`` equal parts, learned from all complete vectors."""
    kept = vectors.filter(complete(F.col(vector_col))).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    width = kept.agg(F.max(F.size("v"))).first()[0] or 0
    size = max(-(-width // parts), 1)
    first = kept.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).toArrow().column("v")
    start = whole_numbers(first, parts, size, scale)
    books = Codebooks(start.transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds if len(start) else 0):
        for row in part_sums(kept, books).collect():
            books.entries[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return books


def part_sums(kept: DataFrame, books: Codebooks) -> DataFrame:
    """``(part, entry, place, total, n)``: sum per component, and number, of the parts nearest to each entry."""
    parts, entries, size = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((parts, entries, size), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH):
                points = books.parts_of(batch.column("v").slice(begin, BATCH))
                for part in range(parts):
                    code, _ = books.nearest(part, points[:, part])
                    member = (code == np.arange(entries)[:, None]).astype(float)
                    total[part] += (member @ points[:, part]).astype(np.int64)
                    n[part] += member.sum(1).astype(np.int64)
        part, entry, place = (x.ravel() for x in np.indices(total.shape))
        used = n[part, entry] > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (part, entry, place, total.ravel(), n[part, entry])],
                                         names=["part", "entry", "place", "total", "n"])

    sums = kept.select("v").mapInArrow(run, "part long, entry long, place long, total long, n long")
    return sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def encode(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", into: tuple[str, str] = ("code", "error")) -> DataFrame:
    """The complete vectors with their code (a byte per part) and its squared distance from them, in place of the vector."""
    code, error = into
    others = [c for c in vectors.columns if c not in (vector_col, *into)]
    kept = vectors.filter(complete(F.col(f"`{vector_col}`"))).select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("row") if others else F.lit(None).cast("int").alias("row"),
        F.col(f"`{vector_col}`").cast("array<double>").alias("v"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, BATCH):
                some = batch.slice(begin, BATCH)
                points = books.parts_of(some.column("v"))
                found = [books.nearest(part, points[:, part]) for part in range(points.shape[1])]
                codes = np.stack([c for c, _ in found], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([some.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()),
                                                  pa.array(sum(d for _, d in found))], names=["row", "code", "error"])

    row = kept.schema["row"].dataType.simpleString()
    coded = kept.mapInArrow(run, f"row {row}, code binary, error long")
    return coded.select(*[F.col("row")[c].alias(c) for c in others], F.col("code").alias(code), F.col("error").alias(error))


def decode(code: Column, books: Codebooks) -> Column:
    """The vector that a code stands for."""
    values = F.lit((books.entries / books.scale).tolist())
    entry = lambda part: F.conv(F.hex(F.substring(code, part + 1, 1)), 16, 10).cast("int")
    return F.flatten(F.transform(values, lambda book, part: F.get(book, entry(part))))

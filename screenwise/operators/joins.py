"""Joins against dimension tables whose size is checked before broadcasting.

A side is broadcast only when a count shows it holds at most ``max_rows``
rows and, at its estimated row width, at most ``max_bytes``; otherwise the join is left to a shuffle (AQE may still convert it, and
its skew-join handling splits hot keys). Counting a dimension table is one
cheap job over a small input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def row_bytes(schema: T.StructType) -> int:
    """Estimated bytes per row from the column types (text and nested values at a typical width)."""
    def size(dt: T.DataType) -> int:
        if isinstance(dt, (T.StringType, T.BinaryType)):
            return 32
        if isinstance(dt, T.StructType):
            return sum(size(f.dataType) for f in dt.fields)
        if isinstance(dt, (T.ArrayType, T.MapType)):
            return 256
        if isinstance(dt, (T.BooleanType, T.ByteType)):
            return 1
        if isinstance(dt, (T.ShortType,)):
            return 2
        if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
            return 4
        return 8
    return 16 + sum(size(f.dataType) for f in schema.fields)


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_MAX_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and its estimated size is
    at most ``max_bytes``; else ``df`` unchanged, for a shuffle join."""
    limit = min(max_rows, max(max_bytes // row_bytes(df.schema), 0))
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    salt_buckets: int = 16,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Equi-join a large table to a dimension, robust to a hot key.

    Broadcasts the dimension when its size allows. Otherwise each big-side row
    gets a salt in ``0..salt_buckets-1`` and the dimension is replicated once
    per salt, so one hot key is spread over ``salt_buckets`` tasks.
    """
    limit = min(max_broadcast_rows, DEFAULT_MAX_BROADCAST_BYTES // row_bytes(small.schema))
    n = small.limit(limit + 1).count()
    if n <= limit:
        return big.join(F.broadcast(small), on=on, how=how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, on=[*on, "_salt"], how=how).drop("_salt")

"""Small text and number helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_number(text: Column | str) -> Column:
    """Text to double; junk becomes null instead of failing under ANSI mode."""
    return _col(text).try_cast("double")


def is_blank(text: Column | str) -> Column:
    """True when the value is null or exactly the empty string."""
    c = _col(text)
    return c.isNull() | (c == F.lit(""))


def binary_label(result: Column | str, positive: str = "Positive") -> Column:
    """1 for the positive class, 0 for anything else (null included)."""
    return F.coalesce((_col(result) == F.lit(positive)).cast("int"), F.lit(0))

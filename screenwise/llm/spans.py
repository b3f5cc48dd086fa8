"""Spans of regular-expression matches in texts, as columns, in nearly linear time however many there are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def running_totals(sizes: Column) -> Column:
    """For each element of an array of integers, the sum of those before it.

    Sums run over blocks of about the square root of the array's length, since
    every step of a fold over an array copies what it has gathered.
    """
    def scan(values: Column) -> Column:
        first = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        step = lambda done, x: F.struct((done["sum"] + x).alias("sum"), F.array_append(done["before"], done["sum"]).alias("before"))
        return F.aggregate(values, first, step)

    def in_blocks(sizes: Column) -> Column:
        block = F.ceil(F.sqrt(F.size(sizes))).cast("int")
        starts = F.sequence(F.lit(1), F.size(sizes), block)
        return bound(F.transform(starts, lambda at: scan(F.slice(sizes, at, block))), joined)

    def joined(blocks: Column) -> Column:
        bases = scan(F.transform(blocks, lambda b: b["sum"]))["before"]
        return F.flatten(F.zip_with(blocks, bases, lambda b, base: F.transform(b["before"], lambda x: x + base)))

    return bound(sizes, lambda s: F.when(F.size(s) > 0, in_blocks(s)).otherwise(F.array().cast("array<int>")))


def match_spans(text: Column, pattern: str, nearby: int = 0) -> Column:
    """The leftmost non-overlapping matches of ``pattern`` as ``array<struct<start,end,match,around>>``.

    ``around`` holds up to ``nearby`` characters on each side, as far as the neighbouring matches.
    """
    def spans(m: Column) -> Column:
        found = F.arrays_zip(m["found"], F.slice(m["gaps"], 1, F.size(m["found"])).alias("gap"), F.slice(m["gaps"], 2, F.size(m["found"])).alias("next"))
        return bound(found, lambda f: F.zip_with(f, running_totals(F.transform(f, lambda p: F.length(p["gap"]) + F.length(p["found"]))), span))

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        around = F.concat(F.right(part["gap"], F.lit(nearby)), F.lit(" "), F.left(part["next"], F.lit(nearby))) if nearby else F.lit("")
        return F.struct(start.alias("start"), (start + F.length(part["found"])).alias("end"), part["found"].alias("match"), around.alias("around"))

    matches = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int,match:string,around:string>>")
    return F.when(text.rlike(pattern), bound(matches, spans)).otherwise(none)

"""Ordered recode rules compiled to one CASE expression.

A rule set is a list of :class:`Rule`. Rules are tried in order and the first
one that holds gives the output value; if none holds the default is returned.
Conditions are built from a few matchers:

* ``has(*needles)``      - the lower-cased text contains any needle anywhere;
* ``is_(*values)``       - the text equals one of the values exactly;
* ``is_lower(*values)``  - the lower-cased text equals one of the values;
* ``missing()``          - the value is null.

A rule may OR several matchers and AND an optional guard on another column
(for instance an age bound). A null input matches no text matcher, and a
guard that evaluates to null fails, which is what SQL CASE does anyway.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Matcher:
    kind: str
    values: tuple[str, ...] = ()

    def column(self, value: Column) -> Column:
        if self.kind == "has":
            low = F.lower(value)
            cond = None
            for needle in self.values:
                c = low.contains(needle)
                cond = c if cond is None else (cond | c)
            return cond
        if self.kind == "is":
            return value.isin(list(self.values))
        if self.kind == "is_lower":
            return F.lower(value).isin(list(self.values))
        if self.kind == "missing":
            return value.isNull()
        raise ValueError(f"unknown matcher kind {self.kind!r}")


def has(*needles: str) -> Matcher:
    return Matcher("has", tuple(needles))


def is_(*values: str) -> Matcher:
    return Matcher("is", tuple(values))


def is_lower(*values: str) -> Matcher:
    return Matcher("is_lower", tuple(values))


def missing() -> Matcher:
    return Matcher("missing")


@dataclass(frozen=True)
class Rule:
    """Output ``result`` when any matcher holds and the guard (if any) holds."""

    result: str | None
    any_of: tuple[Matcher, ...]
    guard: tuple[str, str, float] | None = None  # (column, op, bound)

    def condition(self, value: Column, context: dict[str, Column]) -> Column:
        cond = None
        for m in self.any_of:
            c = m.column(value)
            cond = c if cond is None else (cond | c)
        if self.guard is not None:
            name, op, bound = self.guard
            g = context[name]
            gc = {">=": g >= bound, "<": g < bound, ">": g > bound, "<=": g <= bound}[op]
            cond = cond & gc
        return cond


def compile_rules(
    value: Column | str,
    rules: Sequence[Rule],
    default: str | Column | None = None,
    context: dict[str, Column] | None = None,
) -> Column:
    """Compile ordered rules into a single ``CASE WHEN ... END`` column.

    ``default`` is a literal, or a Column (for rules that keep the input value
    when nothing matches).
    """
    v = F.col(value) if isinstance(value, str) else value
    ctx = context or {}
    expr = None
    for rule in rules:
        cond = rule.condition(v, ctx)
        out = F.lit(rule.result).cast("string")
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    fallback = default if isinstance(default, Column) else F.lit(default).cast("string")
    if expr is None:
        return fallback
    return expr.otherwise(fallback)

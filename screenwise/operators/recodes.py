"""Categorical recodes of raw test-record fields, one CASE expression each."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from screenwise import profiles as P
from screenwise.functions.recode import compile_rules


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_population_group(value: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    v = _c(value)
    default = v if profile.key_population_passthrough else profile.key_population_default
    return compile_rules(v, profile.key_population, default)


def marital_group(value: Column | str, age: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    return compile_rules(_c(value), profile.marital_status, None, {"age": _c(age)})


def disability_group(value: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    if not profile.recode_disability:
        return _c(value)
    return compile_rules(_c(value), P.DISABILITY, P.DISABILITY_DEFAULT)


def tested_as_group(value: Column | str) -> Column:
    return compile_rules(_c(value), P.TESTED_AS, P.TESTED_AS_DEFAULT)


def entry_group(value: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    return compile_rules(_c(value), profile.entry_point, None)


def strategy_group(value: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    return compile_rules(_c(value), profile.strategy, None)


def tb_group(value: Column | str, profile: P.Profile = P.COUNTY) -> Column:
    return compile_rules(_c(value), profile.tb_screening, None)


def self_tested_group(value: Column | str) -> Column:
    return compile_rules(_c(value), P.SELF_TESTED, None)


def recode_request_fields(requests, recodes: dict | None = None):
    """Serving-time recodes on exact values; everything else is kept."""
    recodes = recodes if recodes is not None else P.REQUEST_RECODES
    cols = {}
    for column, mapping in recodes.items():
        expr = None
        for src, dst in mapping.items():
            cond = F.col(column) == F.lit(src)
            out = F.lit(dst).cast("string")
            expr = F.when(cond, out) if expr is None else expr.when(cond, out)
        cols[column] = expr.otherwise(F.col(column))
    return requests.withColumns(cols)

"""Descriptive reports over clean or scored records.

All of these are ordinary partial-plus-final aggregates. Several columns are
handled in one pass by unpivoting to ``(column_name, value)`` first; the
unpivot is narrow and the aggregate's map-side combine keeps the shuffle at
(columns x distinct values) rows per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenwise.operators.ranking import exact_quantiles


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide to long: one row per id and column (values cast to text)."""
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols])
    return cast.unpivot(list(ids), list(cols), name, value)


def frequencies(df: DataFrame, cols: Sequence[str], include_null: bool = True) -> DataFrame:
    long = to_long(df, [], cols, "column_name", "value")
    if not include_null:
        long = long.filter(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count("*").alias("records"))


def first_modes(df: DataFrame, cols: Sequence[str], order: str = "record_id") -> DataFrame:
    """Most frequent non-null value per column; ties go to the value seen first (lowest ``order``)."""
    long = to_long(df, [order], cols).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(
        F.count("*").alias("records"), F.min(order).alias("first_seen")
    )
    best = counts.groupBy("column_name").agg(
        F.max_by(F.struct("value", "records"), F.struct(F.col("records"), -F.col("first_seen"))).alias("m")
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(F.broadcast(best), "column_name", "left").select(
        "column_name",
        F.col("m.value").alias("mode"),
        F.coalesce(F.col("m.records"), F.lit(0)).cast("bigint").alias("records"),
    )


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"), F.var_samp(v).alias(f"{c}__var")]
    wide = df.agg(*aggs)
    parts = ", ".join(f"'{c}', `{c}__n`, `{c}__mean`, `{c}__var`" for c in cols)
    return wide.selectExpr(f"stack({len(cols)}, {parts}) as (column_name, non_null, mean, variance)").select(
        "column_name",
        F.col("non_null").cast("bigint"),
        "mean",
        F.when(F.col("non_null") >= 2, F.col("variance")).alias("variance"),
    )


def observed_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return to_long(df, [], cols, "column_name", "level").filter(F.col("level").isNotNull()).distinct()


def missingness(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    parts = ", ".join(f"{i}, '{c}', `{c}`" for i, c in enumerate(cols))
    return wide.selectExpr(f"stack({len(cols)}, {parts}) as (ord, column_name, missing)").select(
        "column_name",
        F.col("missing").cast("bigint"),
        (F.col("missing") > 0).alias("has_missing"),
    )


def histogram_right_closed(df: DataFrame, col: str, width: int = 5) -> DataFrame:
    """Counts per bin (width(b-1), width b]; a value of 0 falls in bin 1. Empty bins get 0."""
    vals = df.select(F.col(col)).filter(F.col(col).isNotNull())
    binned = vals.select(F.greatest(F.ceil(F.col(col) / F.lit(width)), F.lit(1)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count("*").alias("records"))
    top = counts.agg(F.max("bin").alias("top"))
    bins = top.filter(F.col("top").isNotNull()).select(F.explode(F.sequence(F.lit(1), F.col("top"))).alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin",
        ((F.col("bin") - 1) * width).cast("int").alias("lower"),
        (F.col("bin") * width).cast("int").alias("upper"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
    )


def profile_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """min, quartiles (exact, linear interpolation), mean and max per column."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])).alias("x")
    ).select("x.column_name", "x.v")
    stats = long.groupBy("column_name").agg(
        F.min("v").alias("min"), F.avg("v").alias("mean"), F.max("v").alias("max")
    )
    qs = exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["column_name"])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        names.join(stats, "column_name", "left")
        .join(qs, "column_name", "left")
        .select(
            "column_name", "min",
            F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"),
            "mean", "max",
        )
    )


def positivity(df: DataFrame, key: str = "facility_name", result: str = "result") -> DataFrame:
    return df.groupBy(key).agg(
        F.count("*").alias("tests"), F.count_if(F.col(result) == "Positive").alias("positives")
    ).withColumn("positivity", F.col("positives") / F.col("tests"))

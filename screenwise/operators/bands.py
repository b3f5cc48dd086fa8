"""Risk bands from cutoffs, and the message shown with a band.

* Fixed bands (monitoring): a score at or above each published threshold.
* Cutoff bands (serving): a score strictly above the tier thresholds of the
  record's own scope, falling back to ``Overall`` for the whole set when the
  scope has no cutoffs. A null threshold never assigns its band.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.operators.joins import broadcast_if_small

BAND_NAMES = ["Highest", "High", "Medium"]
LOW = "Low"
# Published national thresholds for the Highest, High and Medium bands.
FIXED_THRESHOLDS = [0.0289241020, 0.0106387809, 0.002625179]
OVERALL = "Overall"


def band_fixed(score: Column | str = "score", thresholds: Sequence[float] = FIXED_THRESHOLDS) -> Column:
    """Band with inclusive bounds: Highest if score >= t1, High if >= t2, Medium if >= t3."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for name, t in zip(BAND_NAMES, thresholds):
        cond = s >= F.lit(float(t))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(LOW))


def band_strict(score: Column | str, t1: Column, t2: Column, t3: Column) -> Column:
    """Band with strict bounds over per-row thresholds; a null threshold never matches."""
    s = F.col(score) if isinstance(score, str) else score
    return (
        F.when(s > t1, F.lit("Highest"))
        .when(s > t2, F.lit("High"))
        .when(s > t3, F.lit("Medium"))
        .otherwise(F.lit(LOW))
    )


def wide_cutoffs(cutoffs: DataFrame) -> DataFrame:
    """One row per scope with ``t1..t3`` thresholds and ``p1..p3`` / ``r1..r3``."""
    aggs = []
    for tier in (1, 2, 3):
        at = F.col("tier") == tier
        aggs += [
            F.max(F.when(at, F.col("threshold"))).alias(f"t{tier}"),
            F.max(F.when(at, F.col("precision"))).alias(f"p{tier}"),
            F.max(F.when(at, F.col("recall"))).alias(f"r{tier}"),
        ]
    return cutoffs.groupBy(F.col("scope").alias("cutoff_scope")).agg(*aggs)


def attach_cutoffs(scored: DataFrame, cutoffs: DataFrame, scope_col: str = "facility_name") -> DataFrame:
    """Add ``cutoff_scope`` and the tier columns of that scope.

    The scope is the row's own ``scope_col`` text when the cutoff table has
    that exact scope, else ``Overall``. Both lookups are broadcast joins
    against the (checked) small cutoff table, so the scored rows never
    shuffle.
    """
    wide = broadcast_if_small(wide_cutoffs(cutoffs))
    scopes = wide.select(F.col("cutoff_scope").alias("_own_scope"))
    with_scope = scored.join(scopes, scored[scope_col] == scopes["_own_scope"], "left")
    with_scope = with_scope.withColumn(
        "cutoff_scope", F.coalesce(F.col("_own_scope"), F.lit(OVERALL))
    ).drop("_own_scope")
    return with_scope.join(wide, on="cutoff_scope", how="left")


def band_by_cutoffs(scored: DataFrame, cutoffs: DataFrame, score: str = "score", scope_col: str = "facility_name") -> DataFrame:
    with_cut = attach_cutoffs(scored, cutoffs, scope_col)
    return with_cut.withColumn("band", band_strict(score, F.col("t1"), F.col("t2"), F.col("t3")))


def band_message(band: Column | str = "band") -> Column:
    """``'<band> risk: precision P%, recall R%'`` from the band's tier; ``'Low risk'`` for Low."""
    b = F.col(band) if isinstance(band, str) else band

    def text(p: str, r: str) -> Column:
        return F.format_string(
            "%s risk: precision %.1f%%, recall %.1f%%",
            b,
            F.bround(F.col(p) * 100, 1),
            F.bround(F.col(r) * 100, 1),
        )

    return (
        F.when(b == "Highest", text("p1", "r1"))
        .when(b == "High", text("p2", "r2"))
        .when(b == "Medium", text("p3", "r3"))
        .otherwise(F.lit("Low risk"))
    )


def band_summary(scored: DataFrame, keys: Sequence[str] = ("band",), label: str = "label") -> DataFrame:
    """Tests, positives, negatives and positivity per key (one partial+final aggregate)."""
    return scored.groupBy(*keys).agg(
        F.count("*").alias("tests"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ).withColumn("pos_rate", F.col("positives") / F.col("tests"))

"""Jobs that explain the supplied model's margins over the clean records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.operators import shap as H
from screenwise.plans.inputs import clean, ensemble

SUMMARY_TOP = 12
DEFAULT_TOP = 10
DEPENDENCE_BINS = 20


def shap_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.shap_values(clean(spark, base_dir), ensemble(spark, base_dir))


def path_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.path_contributions(clean(spark, base_dir), ensemble(spark, base_dir))


def shap_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.importance(shap_values(spark, base_dir))


def top_features(spark: SparkSession, base_dir: str, n: int = DEFAULT_TOP) -> DataFrame:
    model = ensemble(spark, base_dir)
    if not 1 <= n <= len(model.features):
        raise ValueError(f"n must be within 1..{len(model.features)}, got {n}")
    return H.importance(H.shap_values(clean(spark, base_dir), model)).filter(F.col("rank") <= n)


def summary_table(spark: SparkSession, base_dir: str, n: int = SUMMARY_TOP) -> DataFrame:
    """Per record and top feature: shap, raw input, min-max scaled input and the feature's mean |shap|."""
    model = ensemble(spark, base_dir)
    if not 1 <= n <= len(model.features):
        raise ValueError(f"n must be within 1..{len(model.features)}, got {n}")
    wide = H.shap_wide(clean(spark, base_dir), model, keep_inputs=True)
    idx = {f.feature: j for j, f in enumerate(model.features)}
    long = wide.select("record_id", F.explode(F.array(*[
        F.struct(F.lit(f.feature).alias("feature"), F.col(f"_p{j}").alias("shap"),
                 F.col(model.column_name(f.feature)).alias("raw"))
        for j, f in enumerate(model.features)
    ])).alias("p")).select("record_id", "p.feature", "p.shap", "p.raw")
    ranked = H.importance(long.select("feature", "shap")).filter(F.col("rank") <= n)
    top = [(r["feature"], r["mean_abs"]) for r in ranked.collect()]
    names = [t[0] for t in top]
    stats = long.filter(F.col("feature").isin(names)).groupBy("feature").agg(
        F.min("raw").alias("lo"), F.max("raw").alias("hi")
    ).collect()
    bounds = {r["feature"]: (r["lo"], r["hi"]) for r in stats}
    del idx
    scaled = None
    mean_abs = None
    for name, m in top:
        lo, hi = bounds.get(name, (None, None))
        cond = F.col("feature") == name
        value = (F.col("raw") - F.lit(lo)) / F.lit(hi - lo) if lo is not None and hi is not None and hi != lo else F.lit(None)
        scaled = F.when(cond, value) if scaled is None else scaled.when(cond, value)
        mean_abs = F.when(cond, F.lit(m)) if mean_abs is None else mean_abs.when(cond, F.lit(m))
    return long.filter(F.col("feature").isin(names)).select(
        "record_id", "feature", "shap", "raw",
        F.when(F.col("raw").isNotNull(), scaled).cast("double").alias("scaled"),
        mean_abs.cast("double").alias("mean_abs"),
    )


def shap_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary_table(spark, base_dir, SUMMARY_TOP)


def shap_dependence(spark: SparkSession, base_dir: str, bins: int = DEPENDENCE_BINS) -> DataFrame:
    """Mean contribution per equal-width bin of each top feature's raw value."""
    rows = summary_table(spark, base_dir, SUMMARY_TOP).filter(F.col("raw").isNotNull())
    rng = rows.groupBy("feature").agg(F.min("raw").alias("lo"), F.max("raw").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = rows.join(F.broadcast(rng), "feature").withColumn(
        "bin",
        F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
            F.least(F.floor((F.col("raw") - F.col("lo")) / width) + 1, F.lit(bins))
        ).cast("int"),
    )
    return binned.groupBy("feature", "bin").agg(
        F.first(F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)).alias("lower"),
        F.first(F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width)).alias("upper"),
        F.count("*").alias("records"),
        F.avg("raw").alias("mean_raw"),
        F.avg("shap").alias("mean_shap"),
    )

"""Feature preparation: rare-level lumping, level vocabularies, encoding,
the stratified split and simple imputation.

Fitted quantities (level lists, fill values) are small - at most one row per
distinct level - and are the only things that reach the driver.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.operators.joins import broadcast_if_small
from screenwise.operators.ranking import positions
from screenwise.operators.reports import first_modes, to_long

LEVEL_COLUMNS = [
    "result", "gender", "disabled", "marital_status", "key_population", "ever_tested", "tested_as",
    "tb_screening", "entry_point", "strategy", "self_tested", "test_month", "test_weekday",
]
CATEGORY_COLUMNS = [
    "result", "gender", "disabled", "marital_status", "key_population", "ever_tested", "tested_as",
    "tb_screening", "entry_point", "strategy", "self_tested", "county",
]
IMPUTED_MODE_COLUMNS = ["marital_status", "entry_point", "strategy", "tb_screening", "self_tested"]
LUMPING = {"key_population": "OtherKP", "entry_point": "Other"}
SPLIT_SEED = 2231
SPLIT_FRACTIONS = (0.6, 0.5)


# --- rare levels --------------------------------------------------------------

def rare_levels(df: DataFrame, columns: Sequence[str] = tuple(LUMPING), share: float = 0.01) -> DataFrame:
    """``(column_name, level)`` of the levels that strictly fewer than ``share`` of a column's non-null rows hold."""
    counts = materialize(to_long(df, [], columns, "column_name", "level").filter(F.col("level").isNotNull())
                         .groupBy("column_name", "level").agg(F.count("*").alias("n")))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    return materialize(counts.join(totals, "column_name").filter(F.col("n") < F.lit(share) * F.col("total")).select("column_name", "level"))


def lump_levels(df: DataFrame, rare: DataFrame, targets: dict[str, str] = LUMPING) -> DataFrame:
    """Replace the listed levels of each column by its catch-all level."""
    for col, other in targets.items():
        listed = rare.filter(F.col("column_name") == col).select(F.col("level").alias("_rare"))
        lumped = F.when(F.col("_rare").isNotNull(), F.lit(other)).otherwise(F.col(col))
        df = df.join(broadcast_if_small(listed), df[col] == F.col("_rare"), "left").withColumn(col, lumped).drop("_rare")
    return df


def lump_rare(df: DataFrame, targets: dict[str, str] = LUMPING, share: float = 0.01) -> DataFrame:
    """Levels held by strictly fewer than ``share`` of the non-null rows become the catch-all level."""
    return lump_levels(df, rare_levels(df, list(targets), share), targets)


# --- vocabularies ---------------------------------------------------------------

def fit_levels(df: DataFrame, cols: Sequence[str] = LEVEL_COLUMNS, order: str = "record_id") -> DataFrame:
    """Levels of each column in order of first appearance (lowest ``order``)."""
    long = to_long(df, [order], cols, "column_name", "level").filter(F.col("level").isNotNull())
    firsts = long.groupBy("column_name", "level").agg(F.min(order).alias("first_seen"))
    from pyspark.sql import Window

    w = Window.partitionBy("column_name").orderBy("first_seen", "level")
    return firsts.select("column_name", "level", F.row_number().over(w).cast("int").alias("position"))


def levels_dict(levels: DataFrame) -> dict[str, list[str]]:
    """Collect a (small) level table into ``{column: [levels in order]}``."""
    out: dict[str, list[tuple[int, str]]] = {}
    for r in levels.collect():
        out.setdefault(r["column_name"], []).append((int(r["position"]), r["level"]))
    return {k: [lv for _, lv in sorted(v)] for k, v in out.items()}


def model_levels(model_features: DataFrame) -> dict[str, list[str]]:
    """Levels per source column from a model feature list, in model order."""
    out: dict[str, list[tuple[int, str]]] = {}
    for r in model_features.filter(F.col("level").isNotNull()).collect():
        out.setdefault(r["source_column"], []).append((int(r["position"]), r["level"]))
    return {k: [lv for _, lv in sorted(v)] for k, v in out.items()}


def apply_levels(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Values outside a column's vocabulary become null."""
    cols = {}
    for col, lv in levels.items():
        if col in df.columns:
            c = F.col(col).cast("string") if col in ("test_month", "test_weekday") else F.col(col)
            cols[col] = F.when(c.isin(lv), F.col(col))
    return df.withColumns(cols)


# --- stratified split --------------------------------------------------------------

def split_hash(key: Column | str, seed: int = SPLIT_SEED) -> Column:
    """A seeded pseudo-random 60-bit integer of a key (MD5 based, engine independent)."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def stratified_split(
    df: DataFrame,
    label: str = "result",
    key: str = "record_id",
    seed: int = SPLIT_SEED,
    fractions: tuple[float, float] = SPLIT_FRACTIONS,
) -> DataFrame:
    """Add ``split`` in {train, validation, test} with exact counts per class.

    Within each class of n rows the ceil(0.6 n) rows with the smallest seeded
    hash go to train, then ceil(half of the rest) to validation. Only key,
    class and hash are ranked; the split is joined back to the rows. ``key``
    must be unique. The result does not depend on partitioning.
    """
    train_frac, val_frac = fractions
    hashed = materialize(df.select(key, label, split_hash(key, seed).alias("_h")))
    ranked = positions(hashed, [label], "_h", descending=False, tiebreak=[F.col(key)], name="_rank")
    counts = hashed.groupBy(label).agg(F.count("*").alias("_n"))
    ranked = ranked.join(broadcast_if_small(materialize(counts)), on=label, how="inner")
    n = F.col("_n")
    n_train = F.ceil(n * F.lit(train_frac))
    n_val = F.ceil((n - n_train) * F.lit(val_frac))
    split = (
        F.when(F.col("_rank") <= n_train, F.lit("train"))
        .when(F.col("_rank") <= n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return df.join(ranked.select(key, split.alias("split")), key).select(*df.columns, "split")


# --- simple imputation -------------------------------------------------------------

def fit_simple_imputer(train: DataFrame, mode_cols: Sequence[str] = IMPUTED_MODE_COLUMNS, mean_cols: Sequence[str] = ("months_since_test",)) -> dict:
    """Fill values from the training rows: first-seen modes and means."""
    modes = {r["column_name"]: r["mode"] for r in first_modes(train, mode_cols).collect()}
    mean_row = train.agg(*[F.avg(c).alias(c) for c in mean_cols]).first()
    means = {c: mean_row[c] for c in mean_cols}
    return {"modes": modes, "means": means}


def apply_simple_imputer(df: DataFrame, fills: dict, zero_if_never_tested: bool = True) -> DataFrame:
    cols = {}
    for c, v in fills["modes"].items():
        cols[c] = F.coalesce(F.col(c), F.lit(v))
    for c, v in fills["means"].items():
        cols[c] = F.coalesce(F.col(c), F.lit(v).cast("double"))
    out = df.withColumns(cols)
    if zero_if_never_tested:
        out = out.withColumn(
            "months_since_test",
            F.when(F.col("ever_tested") == "No", F.lit(0.0)).otherwise(F.col("months_since_test")),
        )
    return out


# --- multiple imputations ----------------------------------------------------------

def pool_imputations(long: DataFrame, categorical: Sequence[str] = IMPUTED_MODE_COLUMNS, numeric: Sequence[str] = ("months_since_test",), key: str = "record_id", copy: str = "imputation") -> DataFrame:
    """Per record: mode over the copies for categories (ties to the lowest copy), mean for numbers.

    Each record has a bounded number of copies, so they are brought together in
    one shuffle of plain rows. Most cells were observed and are equal in all copies.
    """
    copies = F.collect_list(F.struct(F.col(copy).alias("_copy"), *categorical)).alias("_copies")
    grouped = long.select(key, copy, *categorical, *numeric).repartition(key).groupBy(key).agg(*[F.avg(c).alias(c) for c in numeric], copies)

    def mode_of(c: str) -> Column:
        given = F.filter("_copies", lambda e: e[c].isNotNull())
        scored = F.transform(given, lambda e: F.struct(
            F.size(F.filter(given, lambda x: x[c] == e[c])).alias("cnt"),
            (-F.array_min(F.transform(F.filter(given, lambda x: x[c] == e[c]), lambda x: x["_copy"]))).alias("first"),
            e[c].alias("v"),
        ))
        values = F.col("_copies")[c]
        return F.when(F.array_min(values) == F.array_max(values), F.array_min(values)).otherwise(F.array_max(scored)["v"])

    return grouped.select(key, *[mode_of(c).alias(c) for c in categorical], *numeric)


def pick_imputation(long: DataFrame, train_copy: int = 1, other_copy: int = 2, copy: str = "imputation") -> DataFrame:
    """Research profile: copy 1 for training rows, copy 2 for validation and test rows."""
    wanted = F.when(F.col("split") == "train", F.lit(train_copy)).otherwise(F.lit(other_copy))
    # The first condition spares reading the other copies, whatever the split comes from.
    return long.filter(F.col(copy).isin(train_copy, other_copy)).filter(F.col(copy) == wanted)

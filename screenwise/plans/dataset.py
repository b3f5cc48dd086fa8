"""Jobs that turn clean records into a modelling dataset: rare-level lumping,
level vocabularies, the stratified split, simple and chained imputation, and
the published dataset of sparse, simple and chained variants."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import materialize, run_folder
from screenwise.operators import features as FT
from screenwise.operators import impute as IM
from screenwise.operators.clean import DEFAULT_AS_OF
from screenwise.plans.inputs import clean, table
from screenwise.plans.spatial import PC_COLUMNS, component_table
from screenwise.operators.joins import salted_join

IMPUTED_COLUMNS = [*FT.IMPUTED_MODE_COLUMNS, "months_since_test"]
NO_TIME = {"test_month", "test_weekday"}
PLACE_SOURCES = {"facility_name", "county"}


def lumped(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean records with rare key-population and entry-point levels lumped.

    Lumping counts levels per column before rewriting them, so the records are
    cleaned once and checkpointed rather than cleaned for every pass."""
    return FT.lump_rare(materialize(clean(spark, base_dir, as_of)), FT.LUMPING)


def lump_rare_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return lumped(spark, base_dir).select("record_id", "key_population", "entry_point")


def fit_category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return FT.fit_levels(lumped(spark, base_dir), FT.LEVEL_COLUMNS)


def split_table(records: DataFrame) -> DataFrame:
    """Records with their 60/20/20 split, written once and read back."""
    spark = records.sparkSession
    out = run_folder(spark, "split_records")
    FT.stratified_split(records).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def split_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lumped clean records with their split."""
    return split_table(lumped(spark, base_dir))


def simple_imputed(records: DataFrame) -> DataFrame:
    fills = FT.fit_simple_imputer(records.filter(F.col("split") == "train"))
    return FT.apply_simple_imputer(records, fills)


def impute_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    return simple_imputed(split_records(spark, base_dir)).select("record_id", "split", *IMPUTED_COLUMNS)


# --- chained imputation --------------------------------------------------------


def fit_chained_on(records: DataFrame, imputations: int = 5, sweeps: int = 5):
    """Fit the chains on the training rows of ``records`` (which carry ``split``)."""
    train = records.filter(F.col("split") == "train")
    levels = FT.levels_dict(FT.fit_levels(train, [*IM.COMPLETE_CATEGORIES, *IM.IMPUTED_CATEGORIES]))
    start = FT.fit_simple_imputer(train)
    spec = IM.chain_spec(train, levels, {**start["modes"], **start["means"]})
    return IM.fit_chained(train, spec, imputations, sweeps)


def _chained(spark: SparkSession, base_dir: str):
    records = split_records(spark, base_dir)
    imputer, train_long = fit_chained_on(records)
    return records, imputer, train_long


def fit_chained_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows in long form: one row per record and imputation (1..5)."""
    _, _, train_long = _chained(spark, base_dir)
    return train_long


def apply_chained_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation and test rows imputed with the stored chains, in long form."""
    records, imputer, _ = _chained(spark, base_dir)
    return imputer.transform(records.filter(F.col("split") != "train"))


def chained_long(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """All records imputed five times (train rows by the fit, others by the stored models)."""
    records, imputer, train_long = _chained(spark, base_dir)
    held_out = imputer.transform(records.filter(F.col("split") != "train"))
    out = run_folder(spark, "chained_imputations")
    train_long.unionByName(held_out).write.mode("errorifexists").partitionBy("imputation").parquet(out)
    return records, spark.read.parquet(out)


def pool_imputations(spark: SparkSession, base_dir: str) -> DataFrame:
    _, long = chained_long(spark, base_dir)
    return FT.pool_imputations(long).select("record_id", *IMPUTED_COLUMNS)


def pick_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    records, long = chained_long(spark, base_dir)
    with_split = long.join(records.select("record_id", "split"), "record_id", "inner")
    picked = FT.pick_imputation(with_split)
    return picked.select("record_id", "split", F.col("imputation").cast("int"))


# --- feature sets and the dataset ---------------------------------------------


def feature_set_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    feats = table(spark, base_dir, "model_features").select("feature", "position", "source_column")
    no_time = ~F.col("feature").isin(*NO_TIME)
    place = F.col("feature").isin(*PC_COLUMNS) | F.col("source_column").isin(*PLACE_SOURCES)
    variants = [
        feats.withColumn("variant", F.lit("full")),
        feats.filter(no_time).withColumn("variant", F.lit("no_time")),
        feats.filter(no_time & ~place).withColumn("variant", F.lit("no_time_place")),
    ]
    out = variants[0]
    for v in variants[1:]:
        out = out.unionByName(v)
    return out.select("variant", "feature", F.col("position").cast("int"))


def attach_components(records: DataFrame, components: DataFrame) -> DataFrame:
    """Every record once, with the components of its facility, null if unknown.

    Facilities are known by exact name. Where several share a name, the
    record's site code decides, or else the lowest site code is taken.
    """
    comps = materialize(components.select("facility_name", F.col("site_code").cast("string").alias("site_code"), F.struct(
        F.col("site_code").cast("long").alias("site"), *PC_COLUMNS).alias("c")))
    first = materialize(comps.groupBy("facility_name").agg(F.min("c").alias("_first")))
    own = comps.groupBy("facility_name", "site_code").agg(F.min("c").alias("_own"))
    if "site_code" in records.columns:
        records = salted_join(records, materialize(own), ["facility_name", "site_code"], "left")
    else:
        records = records.withColumn("_own", F.lit(None).cast(own.schema["_own"].dataType))
    joined = salted_join(records, first, ["facility_name"], "left")
    return joined.withColumns({c: F.coalesce("_own", "_first")[c] for c in PC_COLUMNS}).drop("_own", "_first")


def with_components(spark: SparkSession, base_dir: str, records: DataFrame) -> DataFrame:
    """Clean records with the components of the facilities that they name."""
    return attach_components(records, component_table(spark, base_dir, records))


def build_training_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the dataset partitioned by variant and split; returns its rows.

    ``sparse`` keeps missing values; ``simple`` fills them from the training
    split; ``chained`` pools five chained-equation imputations per record.
    Every variant carries the facility components.
    """
    records, long = chained_long(spark, base_dir)
    pooled = FT.pool_imputations(long).select("record_id", *IMPUTED_COLUMNS)
    sparse = records
    simple = simple_imputed(records)
    chained = records.drop(*IMPUTED_COLUMNS).join(pooled, "record_id", "left")
    cols = records.columns
    parts = [
        sparse.select(*cols).withColumn("variant", F.lit("sparse")),
        simple.select(*cols).withColumn("variant", F.lit("simple")),
        chained.select(*cols).withColumn("variant", F.lit("chained")),
    ]
    data = parts[0].unionByName(parts[1]).unionByName(parts[2])
    data = attach_components(data, component_table(spark, base_dir, records))
    out = run_folder(spark, "training_dataset")
    data.write.mode("errorifexists").partitionBy("variant", "split").parquet(out)
    return load_dataset(spark, out)


def load_dataset(spark: SparkSession, path: str, variant: str | None = None, split: str | None = None) -> DataFrame:
    """Read a published dataset, or one variant or split of it; partition pruning reads only the matching folders."""
    df = spark.read.parquet(path)
    for column, value in (("variant", variant), ("split", split)):
        df = df if value is None else df.filter(F.col(column) == value)
    return df

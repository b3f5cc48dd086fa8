"""Jobs over raw and clean test records: cleaning, recodes and descriptive reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise import profiles as P
from screenwise.context import run_folder
from screenwise.operators import clean as C
from screenwise.operators import recodes as R
from screenwise.operators import reports
from screenwise.operators.features import CATEGORY_COLUMNS, LUMPING, lump_rare
from screenwise.plans.inputs import clean, table


#: Most files that a county's clean records are written to.
FILES_PER_COUNTY = 16


def clean_test_records(spark: SparkSession, base_dir: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Clean the raw extract (county profile); publish it partitioned by county.

    Writes the clean records (partitioned by a county folder key, with the
    exact county text kept in the rows) and a quarantine table naming the
    first rule each dropped record failed. Returns the published records.
    """
    raw = table(spark, base_dir, "test_records")
    records = C.clean_records(raw, P.COUNTY, as_of)
    out = run_folder(spark, "clean_records")
    # Each county's rows go to a few tasks, so that it gets a few files and not one from every task.
    (
        records.withColumn("county_part", F.coalesce(F.col("county"), F.lit("")))
        .repartition("county_part", F.pmod(F.xxhash64("record_id"), F.lit(FILES_PER_COUNTY)))
        .write.mode("errorifexists")
        .partitionBy("county_part")
        .parquet(out)
    )
    C.quarantined_records(raw, P.COUNTY, as_of).write.mode("errorifexists").parquet(run_folder(spark, "quarantine_records"))
    return spark.read.schema(records.schema.add("county_part", "string")).parquet(out).select(*C.CLEAN_COLUMNS)


def clean_test_records_national(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw extract by the national rules (month-day-year dates, patient key kept)."""
    return clean(spark, base_dir, profile=P.NATIONAL)


def cleaning_funnel(spark: SparkSession, base_dir: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return C.cleaning_funnel(table(spark, base_dir, "test_records"), P.COUNTY, as_of)


def parse_record_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.record_dates(table(spark, base_dir, "test_records"))


def _distinct_raw(spark: SparkSession, base_dir: str, cols: list[str]) -> DataFrame:
    return table(spark, base_dir, "test_records").select("record_id", *cols).dropDuplicates(["record_id"])


def recode_key_population(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["key_population"])
    return df.withColumn("key_population_group", R.key_population_group("key_population"))


def recode_marital_status(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = table(spark, base_dir, "test_records")
    parsed = C.with_parsed_fields(raw.select("record_id", "marital_status", "dob", "test_date"))
    return parsed.select(
        "record_id", "marital_status", "age", R.marital_group("marital_status", "age").alias("marital_group")
    ).dropDuplicates(["record_id"])


def recode_disability(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["disabled"])
    return df.withColumn("disability_group", R.disability_group("disabled"))


def recode_tested_as(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["tested_as"])
    return df.withColumn("tested_as_group", R.tested_as_group("tested_as"))


def recode_entry_point(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["entry_point"])
    return df.withColumn("entry_group", R.entry_group("entry_point"))


def recode_testing_strategy(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["strategy"])
    return df.withColumn("strategy_group", R.strategy_group("strategy"))


def recode_tb_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["tb_screening"])
    return df.withColumn("tb_group", R.tb_group("tb_screening"))


def recode_self_tested(spark: SparkSession, base_dir: str) -> DataFrame:
    df = _distinct_raw(spark, base_dir, ["self_tested"])
    return df.withColumn("self_tested_group", R.self_tested_group("self_tested"))


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.frequencies(clean(spark, base_dir), CATEGORY_COLUMNS)


def column_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.first_modes(clean(spark, base_dir), CATEGORY_COLUMNS)


def column_moments(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.moments(clean(spark, base_dir), ["age", "months_since_test", "test_month", "test_weekday"])


def observed_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.observed_levels(lump_rare(clean(spark, base_dir), LUMPING), CATEGORY_COLUMNS)


def missingness(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.missingness(clean(spark, base_dir), C.CLEAN_COLUMNS)


def age_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.histogram_right_closed(clean(spark, base_dir), "age", 5)


def positivity_by_facility(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.positivity(clean(spark, base_dir), "facility_name", "result")


def decode_code_lists(spark: SparkSession, base_dir: str, list_name: str = "entry_point") -> DataFrame:
    """Attach display names from a code list to raw codes; blank codes are ignored.

    When one code has several names the name that sorts first wins. The code
    list is small and is broadcast after a size check.
    """
    from screenwise.operators.joins import broadcast_if_small

    codes = (
        table(spark, base_dir, "code_lists")
        .filter((F.col("list_name") == list_name) & ~F.col("code").rlike(r"^\s*$"))
        .groupBy("code")
        .agg(F.min("name").alias("entry_name"))
    )
    raw = _distinct_raw(spark, base_dir, [list_name])
    return raw.join(broadcast_if_small(codes), raw[list_name] == codes["code"], "left").select(
        "record_id", F.col(list_name).alias("entry_point"), "entry_name"
    )

"""Jobs that score clean records with the supplied ensemble and report by band."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import run_folder
from screenwise.functions.dates import parse_date
from screenwise.operators import reports
from screenwise.operators.bands import band_fixed as fixed_band_column
from screenwise.operators.bands import band_summary
from screenwise.operators.joins import broadcast_if_small
from screenwise.plans.inputs import SCORED_COLUMNS, ensemble, score_records, scored, table
from screenwise.operators.clean import clean_records
from screenwise import profiles as P

OMISSION_THRESHOLD = 0.010737761


def score_test_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir).select(*SCORED_COLUMNS)


def band_fixed(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir).select("record_id", "score", fixed_band_column("score").alias("band"))


def monitor_quarter(spark: SparkSession, base_dir: str, start: str = "2023-01-01", end: str = "2023-04-01") -> DataFrame:
    """Tests, positives and negatives per fixed band for one quarter of records.

    Records tested in [start, end), cleaned with ``as_of = end``, matched to
    a known facility (broadcast semi join against the checked-small geocode
    table), scored and banded. The banded quarter is written as a table; the
    report is one aggregate over it.
    """
    raw = table(spark, base_dir, "test_records")
    in_quarter = raw.filter(
        parse_date("test_date").between(_dt.date.fromisoformat(start), _dt.date.fromisoformat(end) - _dt.timedelta(days=1))
    )
    records = clean_records(in_quarter, P.COUNTY, as_of=end)
    names = table(spark, base_dir, "facility_geocodes").select("facility_name").distinct()
    matched = records.join(broadcast_if_small(names), "facility_name", "left_semi")
    banded = score_records(matched, ensemble(spark, base_dir)).withColumn("band", fixed_band_column("score"))
    out = run_folder(spark, "monitor_quarter")
    banded.select(*SCORED_COLUMNS, "band").write.mode("errorifexists").parquet(out)
    quarter = spark.read.parquet(out)
    return band_summary(quarter, ["band"]).select("band", "tests", "positives", "negatives", "pos_rate")


def clean_quarter(spark: SparkSession, base_dir: str, as_of: str = "2023-10-01") -> DataFrame:
    """Clean records of the national quarterly extract, written as a table and read back.

    The extract does not say how clients were tested or whether they tested
    themselves; those fields are null.
    """
    raw = table(spark, base_dir, "quarter_extract").withColumnRenamed("test_id", "record_id")
    none = F.lit(None).cast("string")
    records = clean_records(raw, P.QUARTER, as_of).withColumns({
        "gender": F.initcap("gender"), "tested_as": none, "self_tested": none})
    out = run_folder(spark, "clean_quarter")
    records.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def monitor_quarter_national(spark: SparkSession, base_dir: str, as_of: str = "2023-10-01") -> DataFrame:
    """Tests, positives and negatives per cohort and fixed band for a new national quarter.

    Only records of known facilities count. Writes the banded records, and
    the positive tests that the model put in the Low band.
    """
    names = table(spark, base_dir, "facility_geocodes").select("facility_name").distinct()
    matched = clean_quarter(spark, base_dir, as_of).join(broadcast_if_small(names), "facility_name", "left_semi")
    banded = score_records(matched, ensemble(spark, base_dir)).withColumn("band", fixed_band_column("score"))
    out = run_folder(spark, "monitor_quarter_national")
    banded.select(*SCORED_COLUMNS, "band").write.mode("errorifexists").parquet(out)
    banded = spark.read.parquet(out)
    missed = banded.filter((F.col("label") == 1) & (F.col("band") == "Low"))
    missed.write.mode("errorifexists").parquet(run_folder(spark, "missed_positives_national"))
    return band_summary(_by_cohort(banded), ["cohort", "band"])


def _by_cohort(banded: DataFrame) -> DataFrame:
    """Each row once per cohort it belongs to: all, its age group and its county."""
    cohorts = F.array(
        F.lit("all"),
        F.when(F.col("age") > 15, F.lit("adults")).when(F.col("age") <= 15, F.lit("children")),
        F.concat(F.lit("county:"), F.col("county")),
    )
    return banded.select(F.explode(cohorts).alias("cohort"), "band", "label").filter(F.col("cohort").isNotNull())


def _banded(spark: SparkSession, base_dir: str) -> DataFrame:
    return scored(spark, base_dir).withColumn("band", fixed_band_column("score"))


def band_summary_by_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """One pass: each row is expanded to its cohorts (all, age group, county) then aggregated."""
    return band_summary(_by_cohort(_banded(spark, base_dir)), ["cohort", "band"]).select("cohort", "band", "tests", "positives", "negatives")


def band_summary_by_county(spark: SparkSession, base_dir: str) -> DataFrame:
    return band_summary(_banded(spark, base_dir), ["county", "band"]).select("county", "band", "tests", "positives", "pos_rate")


def scored_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scored clean records, written once to the shared folder and read back.

    Jobs that filter on the score read this table: a filter written against
    the scoring projection would be pushed below it and repeat the whole
    ensemble expression inside the predicate.
    """
    out = run_folder(spark, "scored_records")
    scored(spark, base_dir).select(*SCORED_COLUMNS).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def omission_rate(spark: SparkSession, base_dir: str, threshold: float = OMISSION_THRESHOLD) -> DataFrame:
    below = scored_table(spark, base_dir).filter(F.col("score") < F.lit(threshold))
    groups = F.array(
        F.when(F.col("age") > 15, F.lit("age:adult")).when(F.col("age") <= 15, F.lit("age:child")),
        F.concat(F.lit("gender:"), F.coalesce(F.col("gender"), F.lit(""))),
    )
    expanded = below.select(F.explode(groups).alias("group_name"), "label").filter(F.col("group_name").isNotNull())
    return expanded.groupBy("group_name").agg(
        F.count("*").alias("below"), F.count_if(F.col("label") == 1).alias("missed")
    ).withColumn("omission_rate", F.col("missed") / F.col("below"))


def missed_positives(spark: SparkSession, base_dir: str, threshold: float = OMISSION_THRESHOLD) -> DataFrame:
    s = scored_table(spark, base_dir)
    return s.filter((F.col("label") == 1) & (F.col("score") < F.lit(threshold))).select(
        "record_id", "facility_name", "age", "gender", "score"
    )


def missed_positive_profile(spark: SparkSession, base_dir: str, threshold: float = OMISSION_THRESHOLD) -> DataFrame:
    return reports.profile_columns(missed_positives(spark, base_dir, threshold), ["age", "score"])

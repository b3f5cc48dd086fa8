"""Golden cases for the ordered substring recodes, including missing and odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from screenwise.operators import recodes as R


def _apply(spark, values, fn, extra=None):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, v string")
    if extra is not None:
        df = df.withColumn("age", F.element_at(F.array(*[F.lit(a) for a in extra]), F.col("i") + 1))
    out = df.select("i", fn(df).alias("g")).orderBy("i").collect()
    return [r["g"] for r in out]


def test_key_population(spark):
    values = ["MSM", "Fishermen", "FSW", "sex worker", "PWID", "people who inject drugs", "", " ", "N/A", None, "Truck driver"]
    got = _apply(spark, values, lambda d: R.key_population_group(F.col("v")))
    # "fishermen" contains "men": the rule order sends it to MSM.
    assert got == ["MSM", "MSM", "SW", "SW", "PWID", "PWID", "GP", "GP", "GP", "GP", "OtherKP"]


def test_marital_with_age(spark):
    values = ["Married Monogamous", "Never married", "Single", "Single", "", "Divorced", "Widowed", "Polygamous", None, "Unknown"]
    ages = [30, 30, 30, 10, 10, 40, 50, 45, 20, 12]
    got = _apply(spark, values, lambda d: R.marital_group(F.col("v"), F.col("age")), extra=ages)
    # "never married" contains "married", so it is Married under the ordered rules.
    assert got == ["Married", "Married", "Single", "Minor", "Minor", "Divorced", "Widowed", "Polygamous", None, "Minor"]


def test_disability_missing_is_disabled(spark):
    values = ["No", "", "<NA>", "I: Individual", "Yes", None, "Blind"]
    got = _apply(spark, values, lambda d: R.disability_group(F.col("v")))
    assert got == ["Not Disabled", "Not Disabled", "Not Disabled", "Not Disabled", "Disabled", "Disabled", "Disabled"]


def test_tb_and_self_test(spark):
    tb = _apply(spark, ["Presumed TB", "No TB signs", "No presumed TB", "Not Done", None, "TBRx"], lambda d: R.tb_group(F.col("v")))
    # "no presumed tb" contains "presumed tb", which is checked first.
    assert tb == ["Presumed TB", "No Presumed TB", "Presumed TB", None, None, "Presumed TB"]
    st = _apply(spark, ["1", "Yes", "0", "No", "yes", "", None], lambda d: R.self_tested_group(F.col("v")))
    assert st == ["Yes", "Yes", "No", "No", None, None, None]


def test_entry_and_strategy(spark):
    ep = _apply(spark, ["CCC", "PMTCT ANC", "Home based", "IPD", "OPD", "Mobile Outreach", "Peds", "TB clinic", "VCT", "VMMC", "Other", None],
                lambda d: R.entry_group(F.col("v")))
    assert ep == ["CCC", "MTC", "HB", "IPD", "OPD", "MOBILE", "PEDS", "TB", "VCT", "VMMC", None, None]
    st = _apply(spark, ["HB: Home Based", "HP: Hospital Patient Testing", "VCT", "NP: Non provider", "Mobile", "PNS", None],
                lambda d: R.strategy_group(F.col("v")))
    # "non provider" reaches the VCT rule before NP.
    assert st == ["HB", "HP", "VCT", "VCT", "MOBILE", "PNS", None]

"""Properties of the split, imputation and pooling operators."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from screenwise.operators import features as FT
from screenwise.operators import reports
from screenwise.plans.dataset import attach_components
from screenwise.plans.spatial import PC_COLUMNS


def test_split_counts_and_partition_independence(spark):
    rows = [(i, "Positive" if i % 7 == 0 else "Negative") for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "record_id long, result string")
    a = {r["record_id"]: r["split"] for r in FT.stratified_split(df).collect()}
    b = {r["record_id"]: r["split"] for r in FT.stratified_split(df.repartition(5)).collect()}
    assert a == b
    for cls in ("Positive", "Negative"):
        n = sum(1 for _, c in rows if c == cls)
        ids = [i for i, c in rows if c == cls]
        n_train = math.ceil(0.6 * n)
        n_val = math.ceil((n - n_train) * 0.5)
        assert sum(a[i] == "train" for i in ids) == n_train
        assert sum(a[i] == "validation" for i in ids) == n_val
        assert sum(a[i] == "test" for i in ids) == n - n_train - n_val


def test_first_mode_ties_to_first_seen(spark):
    rows = [(5, "b"), (2, "a"), (9, "b"), (3, "a"), (1, None), (7, "c")]
    df = spark.createDataFrame(rows, "record_id long, v string")
    m = reports.first_modes(df, ["v"]).first()
    assert m["mode"] == "a" and m["records"] == 2


def test_pool_ties_to_lowest_copy(spark):
    # Made-up imputed copies: 'x' and 'y' twice each; 'y' appears in copy 1.
    long = spark.createDataFrame(
        [(1, 1, "y", 3.0), (1, 2, "x", None), (1, 3, "x", 5.0), (1, 4, "y", 1.0), (1, 5, "z", 2.0)],
        "record_id long, imputation int, marital_status string, months_since_test double",
    )
    out = FT.pool_imputations(long, categorical=["marital_status"]).first()
    assert out["marital_status"] == "y"
    assert math.isclose(out["months_since_test"], 11.0 / 4)


def test_simple_imputer_keeps_observed(spark):
    df = spark.createDataFrame(
        [(1, "train", "A", 2.0, "Yes"), (2, "train", None, None, "No"), (3, "test", None, None, "Yes"), (4, "train", "A", 4.0, "Yes")],
        "record_id long, split string, marital_status string, months_since_test double, ever_tested string",
    )
    fills = FT.fit_simple_imputer(df.filter(F.col("split") == "train"), ["marital_status"])
    out = {r["record_id"]: r for r in FT.apply_simple_imputer(df, fills).collect()}
    assert out[1]["months_since_test"] == 2.0 and out[4]["months_since_test"] == 4.0
    assert out[2]["months_since_test"] == 0.0  # never tested
    assert out[3]["months_since_test"] == 3.0 and out[3]["marital_status"] == "A"


def test_every_record_gets_one_facility(spark):
    """Facilities that share a name do not multiply records: the site code decides, or else the lowest one."""
    comps = spark.createDataFrame([("A", s, 34.0, 0.0, *[float(s)] * 10) for s in (7, 3)] + [("B", 5, 34.0, 0.0, *[5.0] * 10)],
                                  ["facility_name", "site_code", "lon", "lat", *PC_COLUMNS])
    records = spark.createDataFrame([(1, "A", "7"), (2, "A", ""), (3, "A", None), (4, "A", "99"), (5, "B", "7"), (6, "C", "3"), (7, None, "3")],
                                    "record_id long, facility_name string, site_code string")
    got = {r["record_id"]: r["pc1"] for r in attach_components(records, comps).collect()}
    assert got == {1: 7.0, 2: 3.0, 3: 3.0, 4: 3.0, 5: 5.0, 6: None, 7: None}
    assert attach_components(records, comps).count() == 7


def test_facility_components_are_computed_once(spark):
    """The size checks and joins read the stored components instead of computing them again."""
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    comps = spark.createDataFrame([("A", s, 34.0, 0.0, *[float(s)] * 10) for s in range(5)], ["facility_name", "site_code", "lon", "lat", *PC_COLUMNS])
    records = spark.createDataFrame([(1, "A", "3")], "record_id long, facility_name string, site_code string")
    assert attach_components(records, comps.mapInArrow(counted, comps.schema)).first()["pc1"] == 3.0
    assert seen.value == 5


def test_copies_are_gathered_once_for_all_columns(spark):
    long = spark.createDataFrame([(1, 1, "a", "b", 1.0)], "record_id long, imputation int, strategy string, entry_point string, months_since_test double")
    plans = [FT.pool_imputations(long, categorical=c)._jdf.queryExecution().optimizedPlan().toString() for c in (["strategy"], ["strategy", "entry_point"])]
    assert plans[0].count("collect_list(") == plans[1].count("collect_list(") == 1


def test_only_picked_copies_are_read(spark, tmp_path):
    rows = [(r, i, f"v{i}") for r in range(4) for i in range(1, 6)]
    spark.createDataFrame(rows, "record_id long, imputation int, strategy string").write.partitionBy("imputation").parquet(f"{tmp_path}/long")
    split = spark.createDataFrame([(r, "train" if r % 2 else "test") for r in range(4)], "record_id long, split string")
    picked = FT.pick_imputation(spark.read.parquet(f"{tmp_path}/long").join(split, "record_id"))
    assert sorted((r["record_id"], r["strategy"]) for r in picked.collect()) == [(0, "v2"), (1, "v1"), (2, "v2"), (3, "v1")]
    filters = picked._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert " IN (1,2)" in filters

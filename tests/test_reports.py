"""Cutoffs, bands, request checks, outcomes and zonal statistics on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from screenwise import profiles as P
from screenwise.operators import bands
from screenwise.operators import spatial as G
from screenwise.operators.clean import clean_records
from screenwise.operators.ranking import exact_quantiles, positions
from screenwise.plans import serving as jobs
from screenwise.sources import prediction_log as plog


def test_latest_outcome_wins(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, 10, "Positive", at[1]), (2, 10, "Negative", at[0]), (3, 11, "Pending", at[2]), (4, 11, "negative", at[2]), (5, 99, "Positive", at[0])]
    outcomes = spark.createDataFrame(rows, "outcome_id long, request_id long, test_result string, recorded_at timestamp")
    log = spark.createDataFrame([(10, None), (11, None), (12, None)], "request_id long, test_result string")
    got = {r["request_id"]: r["test_result"] for r in plog.apply_outcomes(log, outcomes).collect()}
    assert got == {10: "Positive", 11: "negative", 12: None}


def test_zonal_statistics(spark):
    pairs = spark.createDataFrame([(1, "pop", 2.0), (1, "pop", None), (1, "pop", 3.0), (1, "sti", 0.2), (1, "sti", 0.4)],
                                  "site_code long, layer string, value double")
    sites = spark.createDataFrame([(1,), (2,)], "site_code long")
    got = {(r["site_code"], r["layer"]): (r["value"], r["cells"]) for r in G.zonal_stats(sites, pairs).collect()}
    assert got[1, "pop"] == (5.0, 2) and got[1, "sti"] == (pytest.approx(0.3), 2)
    assert got[2, "pop"] == (0.0, 0) and got[2, "sti"] == (None, 0) and len(got) == 2 * len(G.LAYERS)


@pytest.mark.parametrize("rows_per_range", [500_000, 7])
def test_positions_and_quantiles_do_not_depend_on_ranges(spark, rows_per_range):
    rows = [(g, i, 5 if i % 3 else i) for g in ("x", "y") for i in range(60)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(6)
    got = positions(df, ["g"], "v", tiebreak=[F.col("k").asc()], rows_per_range=rows_per_range).collect()
    order = sorted((r for r in rows if r[0] == "x"), key=lambda r: (-r[2], r[1]))
    assert [(r["k"]) for r in sorted((r for r in got if r["g"] == "x"), key=lambda r: r["position"])] == [r[1] for r in order]
    row = exact_quantiles(df, "v", [0.0, 0.1, 0.5, 1.0], ["g"]).filter("g = 'x'").first()
    assert [row[f"q{i}"] for i in range(4)] == [0.0, 5.0, 5.0, 57.0]


def test_national_extract_reads_month_first(spark):
    # Made-up records as the national extract delivers them.
    columns = ["record_id", "facility_name", "site_code", "county", "patient_key", "result", "test_type", "dob", "test_date", "marital_status",
               "ever_tested", "months_since_test", "entry_point", "strategy", "tb_screening", "key_population", "gender", "disabled"]
    base = dict(zip(columns, [1, "A", "7", "X", "p", "Positive", "Initial", "2/9/1990", "08-31-2023", "Married Polygamous", "No", "NULL",
                              "Family Planning", "HP", None, "NULL", "FEMALE", "Disabled"]))
    rows = [base, base | {"record_id": 2, "test_date": "2023-08-31"}, base | {"record_id": 3, "marital_status": "Separated", "entry_point": "PNS"}]
    raw = spark.createDataFrame([tuple(r.values()) for r in rows], ", ".join(f"{c} {'long' if c == 'record_id' else 'string'}" for c in columns))
    got = {r["record_id"]: r for r in clean_records(raw, P.QUARTER, "2023-10-01").collect()}
    assert set(got) == {1, 3} and got[1]["marital_status"] == "Polygamous" and got[1]["entry_point"] == "MTC"
    assert (got[1]["months_since_test"], got[1]["key_population"], got[1]["test_month"]) == (None, "GP", 8)
    assert got[3]["marital_status"] == "Divorced" and got[3]["entry_point"] == "PNS"
    assert clean_records(raw, P.NATIONAL, "2023-10-01").count() == 3


def test_cutoff_audit_counts_requests(spark, small_dir):
    served = {r["request_id"]: r for r in jobs.score_screening_requests(spark, small_dir).collect()}
    latest: dict = {}
    for r in spark.read.parquet(f"{small_dir}/test_outcomes.parquet").orderBy("recorded_at", "outcome_id").collect():
        latest[r["request_id"]] = r["test_result"]
    audit = jobs.audit_served_cutoffs(spark, small_dir).collect()
    cutoffs = {(r["scope"], r["tier"]): r["threshold"] for r in spark.read.parquet(f"{small_dir}/served_cutoffs.parquet").collect()}
    assert len(audit) == len(cutoffs) and sum(r["flagged"] for r in audit) > 0
    for row in audit:
        limit = cutoffs[row["scope"], row["tier"]]
        mine = [(latest.get(i), limit is not None and r["score"] > limit) for i, r in served.items() if r["cutoff_scope"] == row["scope"]]
        hits = [result for result, over in mine if over]
        tested, positives = sum(h in ("Positive", "Negative") for h in hits), hits.count("Positive")
        assert (row["flagged"], row["tested"], row["positives"]) == (len(hits), tested, positives)
        assert row["observed_precision"] == (positives / tested if tested else None)

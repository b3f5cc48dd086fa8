"""Jobs over the odd table set: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenwise.plans import records, scoring, serving


def test_clean_records_are_unique_and_typed(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    clean = records.clean_test_records(spark, odd)
    assert clean.groupBy("record_id").count().filter(F.col("count") > 1).count() == 0
    assert clean.filter(~F.col("result").isin("Positive", "Negative")).count() == 0
    assert dict(clean.dtypes)["months_since_test"] == "double"


def test_scores_are_probabilities(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    scored = scoring.score_test_records(spark, odd)
    bad = scored.filter((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull())
    assert bad.count() == 0


def test_requests_are_scored_once(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    out = serving.score_screening_requests(spark, odd)
    assert out.groupBy("request_id").count().filter(F.col("count") > 1).count() == 0

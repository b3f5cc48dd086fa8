"""Streams give the batch result, and a restart appends nothing twice."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from screenwise.plans import serving
from screenwise.sources import prediction_log as plog


def test_stream_equals_batch(spark, small_dir):
    cols = ["request_id", "band", "cutoff_scope"]
    stream = serving.stream_score_requests(spark, small_dir)
    batch = serving.score_screening_requests(spark, small_dir)
    s = sorted(tuple(r[c] for c in cols) for r in stream.select(*cols).collect())
    b = sorted(tuple(r[c] for c in cols) for r in batch.select(*cols).collect())
    assert s == b
    got = {r["request_id"]: r["score"] for r in stream.collect()}
    for r in batch.collect():
        assert abs(got[r["request_id"]] - r["score"]) < 1e-12


def test_log_restart_adds_no_duplicates(spark, small_dir):
    log_path = tempfile.mkdtemp(prefix="prediction-log-", dir="/tmp") + "/log"
    serving.run_prediction_log(spark, small_dir, log_path)
    first = plog.read_log(spark, log_path).count()
    serving.run_prediction_log(spark, small_dir, log_path)
    log = plog.read_log(spark, log_path)
    assert log.count() == first
    assert log.groupBy("request_id").count().filter(F.col("count") > 1).count() == 0


def test_batch_replayed_after_a_crash_is_logged_once(spark, small_dir, tmp_path):
    log_path, commits = str(tmp_path / "log"), tmp_path / "log" / "checkpoint" / "commits"
    serving.run_prediction_log(spark, small_dir, log_path)
    first = plog.read_log(spark, log_path).count()
    # A stream that stopped after writing its last batch and before recording it has everything but that commit.
    for name in os.listdir(commits):
        os.remove(commits / name)
    serving.run_prediction_log(spark, small_dir, log_path)
    log = plog.read_log(spark, log_path)
    assert os.listdir(commits) and first > 0
    assert log.count() == log.select("request_id").distinct().count() == first


def test_logging_into_an_older_log(spark, small_dir, tmp_path):
    path = str(tmp_path / "log")
    # A made-up older log, with one row and fewer columns.
    spark.createDataFrame([(-1, 0.5)], "request_id long, score double").write.parquet(f"{path}/{plog.EPOCH}=0")
    serving.run_prediction_log(spark, small_dir, path)
    log = plog.read_log(spark, path)
    assert log.filter("request_id = -1").count() == 1 and log.count() > 1
    described = [r["column_name"] for r in plog.schema_rows(spark, path).orderBy("position").collect()]
    assert described == plog.LOG_SCHEMA.names


def test_files_of_an_unfinished_batch_are_not_read(spark, small_dir, tmp_path):
    serving.run_prediction_log(spark, small_dir, str(tmp_path / "log"))
    log = plog.read_log(spark, str(tmp_path / "log"))
    first = log.count()
    log.limit(5).write.mode("append").parquet(str(tmp_path / "other"))
    for name in os.listdir(tmp_path / "other"):  # as a task leaves them whose batch never finished
        if name.endswith(".parquet"):
            shutil.copy(tmp_path / "other" / name, tmp_path / "log" / "appended" / name)
    assert plog.read_log(spark, str(tmp_path / "log")).count() == first


def test_ensure_log_keeps_rows_and_is_idempotent(spark):
    path = tempfile.mkdtemp(prefix="old-log-", dir="/tmp") + "/log"
    # A made-up older log that lacks the later columns.
    old = spark.createDataFrame([(1, 0.5), (2, 0.1)], "request_id long, score double")
    old.write.parquet(f"{path}/{plog.EPOCH}=0")
    plog.ensure_log(spark, path)
    plog.ensure_log(spark, path)
    log = plog.read_log(spark, path)
    assert log.count() == 2
    assert [f.name for f in log.schema.fields] == [f.name for f in plog.LOG_SCHEMA.fields]
    assert log.filter(F.col("provider").isNotNull()).count() == 0

"""Jobs over submitted screening requests: validation, scoring, the prediction
log and the outcomes that arrive later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import run_folder
from screenwise.operators import serving as S
from screenwise.operators.features import apply_levels, model_levels
from screenwise.operators.joins import broadcast_if_small
from screenwise.operators.recodes import recode_request_fields as _recode_fields
from screenwise.plans.inputs import ensemble, table
from screenwise.sources import prediction_log as plog
from screenwise.streaming.outcomes import outcome_stream, read_outcomes
from screenwise.streaming.requests import log_stream, score_stream


def _requests(spark: SparkSession, base_dir: str) -> DataFrame:
    # Re-delivered copies are identical rows.
    return table(spark, base_dir, "screening_requests").distinct()


def _source(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid flag and first missing field per request; rejected requests are written to their own table."""
    checked = S.validate(_requests(spark, base_dir)).select("request_id", "valid", "reject_reason")
    out = run_folder(spark, "rejected_requests")
    checked.filter(~F.col("valid")).write.mode("errorifexists").parquet(out)
    return checked


def recode_request_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recode_fields(_requests(spark, base_dir)).select("request_id", "key_population", "marital_status", "strategy")


def apply_category_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    levels = model_levels(table(spark, base_dir, "model_features"))
    conformed = apply_levels(_recode_fields(_requests(spark, base_dir)), {k: v for k, v in levels.items() if k in S.LEVEL_FIELDS})
    return conformed.select("request_id", *S.LEVEL_FIELDS)


def one_hot_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    model = ensemble(spark, base_dir)
    conformed = S.conform_requests(S.with_request_calendar(_requests(spark, base_dir)), model.levels_by_column())
    return S.one_hot_long(conformed, model)


def _scored_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.score_requests(
        _requests(spark, base_dir),
        ensemble(spark, base_dir),
        table(spark, base_dir, "facility_geocodes"),
        table(spark, base_dir, "served_cutoffs"),
    )


def score_screening_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch scoring; rejected and unknown-facility requests are quarantined once each."""
    requests = _requests(spark, base_dir)
    names = table(spark, base_dir, "facility_geocodes")
    rejected = S.validate(requests).filter(~F.col("valid")).drop("valid")
    rejected.write.mode("errorifexists").parquet(run_folder(spark, "rejected_requests"))
    S.unknown_facility_requests(requests, names).write.mode("errorifexists").parquet(run_folder(spark, "unknown_facility_requests"))
    return _scored_requests(spark, base_dir).select(*S.SCORED_REQUEST_COLUMNS)


def audit_served_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall that each published cutoff reached, by the results later recorded for served requests.

    A request counts for the scope whose cutoffs served it. Only those whose
    current result is exactly Positive or Negative are tested.
    """
    served = _scored_requests(spark, base_dir).select("request_id", F.col("cutoff_scope").alias("scope"), "score")
    results = plog.latest_outcomes(table(spark, base_dir, "test_outcomes")).select("request_id", "test_result")
    known = served.join(results, "request_id", "left").withColumns({
        "positive": F.coalesce(F.col("test_result") == "Positive", F.lit(False)),
        "tested": F.coalesce(F.col("test_result").isin("Positive", "Negative"), F.lit(False))})
    cutoffs = table(spark, base_dir, "served_cutoffs").select("scope", "tier", "target", "precision", "threshold").distinct()
    flagged = F.coalesce(F.col("score") > F.col("threshold"), F.lit(False))
    counts = known.join(broadcast_if_small(cutoffs), "scope").groupBy("scope", "tier").agg(
        F.count_if(flagged).alias("flagged"), F.count_if(flagged & F.col("tested")).alias("tested"),
        F.count_if(flagged & F.col("positive")).alias("positives"), F.count_if("positive").alias("all_positives"))
    joined = cutoffs.drop("threshold").join(counts, ["scope", "tier"], "left").na.fill(0, ["flagged", "tested", "positives", "all_positives"])
    return joined.select(
        "scope", F.col("tier").cast("int"), "target", "precision", "flagged", "tested", "positives",
        F.when(F.col("tested") > 0, F.col("positives") / F.col("tested")).alias("observed_precision"),
        F.when(F.col("all_positives") > 0, F.col("positives") / F.col("all_positives")).alias("observed_recall"))


def band_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return _scored_requests(spark, base_dir).select("request_id", "band", "message")


def _stream_inputs(spark: SparkSession, base_dir: str):
    schema = table(spark, base_dir, "screening_requests").schema
    return (
        _source(base_dir, "screening_requests"),
        schema,
        ensemble(spark, base_dir),
        table(spark, base_dir, "facility_geocodes"),
        table(spark, base_dir, "served_cutoffs"),
    )


def stream_score_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the request stream to completion; returns the sink's rows."""
    out = run_folder(spark, "scored_requests")
    score_stream(spark, *_stream_inputs(spark, base_dir), out, run_folder(spark, "quarantined_requests"),
                 run_folder(spark, "scored_requests_checkpoint"))
    return spark.read.schema(S.SCORED_REQUEST_SCHEMA).parquet(out)


def run_prediction_log(spark: SparkSession, base_dir: str, log_path: str | None = None) -> str:
    """Log the request stream into ``log_path`` (a new folder when omitted); returns the path."""
    log_path = log_path or run_folder(spark, "prediction_log")
    log_stream(spark, *_stream_inputs(spark, base_dir), log_path)
    return log_path


def log_scored_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return plog.read_log(spark, run_prediction_log(spark, base_dir))


def latest_log_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return plog.latest_id(plog.read_log(spark, run_prediction_log(spark, base_dir)))


def apply_test_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state log: each logged request with its latest outcome; the state table is written."""
    log = plog.read_log(spark, run_prediction_log(spark, base_dir))
    current = plog.apply_outcomes(log, table(spark, base_dir, "test_outcomes")).select(
        "request_id", "score", "test_result", F.col("recorded_at").alias("result_at")
    )
    out = run_folder(spark, "prediction_log_current")
    current.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def track_test_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream outcomes into the outcome table, then report the current result per request."""
    schema = table(spark, base_dir, "test_outcomes").schema
    out = run_folder(spark, "test_outcomes_table")
    outcome_stream(spark, _source(base_dir, "test_outcomes"), schema, out, f"{out}_checkpoint")
    latest = plog.latest_outcomes(read_outcomes(spark, out))
    ids = table(spark, base_dir, "screening_requests").select("request_id").distinct()
    return ids.join(latest, "request_id", "left").select(
        "request_id",
        "test_result",
        "recorded_at",
        F.coalesce(F.col("n_outcomes") - 1, F.lit(0)).cast("bigint").alias("corrections"),
    )


def ensure_prediction_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log the submitted requests, then create or extend the log's schema in place
    and describe it. Existing rows are kept; a second run changes nothing."""
    return describe_ensured_log(spark, run_prediction_log(spark, base_dir))


def describe_ensured_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Create or extend the log at ``log_path`` and describe its resulting schema."""
    plog.ensure_log(spark, log_path)
    return plog.schema_rows(spark, log_path)


"""The prediction log: an append-only Parquet table of scored requests.

The log is a folder. ``appended`` in it is the table that the logging stream
writes; Spark's file sink keeps account of its finished batches there. Folders
named ``epoch=<n>`` hold the rows of older logs, and empty files that carry the
schema. Rows are never updated in place: outcomes are appended to their own
table and the current state is a last-write-wins view (:func:`apply_outcomes`).
Creating the log and adding later columns only ever writes new, empty schema
files, so existing rows are kept; old rows read the added columns as null.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("key_population", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("disabled", T.StringType()),
        T.StructField("ever_tested", T.StringType()),
        T.StructField("months_since_test", T.IntegerType()),
        T.StructField("tested_as", T.StringType()),
        T.StructField("entry_point", T.StringType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("tb_screening", T.StringType()),
        T.StructField("self_tested", T.StringType()),
        T.StructField("facility_name", T.StringType()),
        T.StructField("eligibility", T.StringType()),
        T.StructField("client_number", T.StringType()),
        T.StructField("provider", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("test_result", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)
EPOCH = "epoch"


def appended(path: str) -> str:
    """Where the logging stream appends."""
    return f"{path}/appended"


def _found(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet files at ``path``, or None where there are none yet."""
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", True)
    try:
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """Columns of the log as its files hold them, or None when there is no log."""
    held = _found(spark, f"{path}/{EPOCH}=*")
    return held.schema if held is not None else None


def ensure_log(spark: SparkSession, path: str, schema: T.StructType = LOG_SCHEMA) -> None:
    """Create the log if absent and add missing columns; a second call changes nothing."""
    have = stored_schema(spark, path)
    if have is None or not set(schema.names) <= set(have.names):
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{EPOCH}=-1")


def read_log(spark: SparkSession, path: str, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    earlier, later = _found(spark, f"{path}/{EPOCH}=*", schema), _found(spark, appended(path), schema)
    return earlier if later is None else earlier.unionByName(later)


def schema_rows(spark: SparkSession, path: str) -> DataFrame:
    """One row per column that the log's files hold: 1-based position, name and Spark type.

    Columns of the log schema come first, in its order.
    """
    held = {f.name: f.dataType.simpleString() for f in stored_schema(spark, path).fields}
    names = [n for n in LOG_SCHEMA.names if n in held] + [n for n in held if n not in LOG_SCHEMA.names]
    rows = [(i, name, held[name]) for i, name in enumerate(names, start=1)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Current result per request: latest ``recorded_at``, ties to the highest ``outcome_id``."""
    return outcomes.groupBy("request_id").agg(
        F.max_by(F.struct("test_result", "recorded_at"), F.struct("recorded_at", "outcome_id")).alias("cur"),
        F.count("*").alias("n_outcomes"),
    ).select(
        "request_id",
        F.col("cur.test_result").alias("test_result"),
        F.col("cur.recorded_at").alias("recorded_at"),
        "n_outcomes",
    )


def apply_outcomes(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Logged requests with their latest outcome; unknown ids change nothing."""
    latest = latest_outcomes(outcomes)
    return log.drop("test_result").join(latest, "request_id", "left")


def latest_id(log: DataFrame) -> DataFrame:
    return log.agg(F.max("request_id").alias("latest_id"), F.count("*").alias("logged"))

"""Streaming capture of test outcomes.

Every outcome is appended once to the outcome table (checkpointed Parquet file
sink). The current result per request is a last-write-wins view over that
table, so corrections that arrive at any later time are applied and none is
dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise.streaming.requests import append_available, read_stream


def outcome_stream(spark: SparkSession, source: str, schema, table_path: str, checkpoint_path: str,
                   files_per_batch: int | None = None) -> None:
    append_available(read_stream(spark, source, schema, files_per_batch), table_path, checkpoint_path).awaitTermination()


def read_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path)

"""Readers for the input tables, and storage of raw CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A small file in one row group is read by one task; the per-row work that
    follows (parsing, recodes, scoring) then runs on one core. On a large
    input the scan already has many splits and this is a no-op.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV extract with every field as text.

    Spark reads an empty CSV field as null; the extracts distinguish empty
    text from the missing marker ``NA``, so nulls become ``""`` and ``"NA"``
    becomes null.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return df.select(*[F.nullif(F.coalesce(F.col(c), F.lit("")), F.lit("NA")).alias(c) for c in df.columns])


def ingest_extract(spark: SparkSession, path: str, out: str, id_column: str = "record_id") -> DataFrame:
    """Store a CSV extract as Parquet in the new folder ``out``, each row with an id.

    An extract that brings no ids gets them here, once: two tests with equal
    fields stay two records, and later reads see the same ids.
    """
    rows = read_extract(spark, path)
    given = F.col(id_column).cast("bigint") if id_column in rows.columns else F.monotonically_increasing_id()
    rows.withColumn(id_column, given).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)

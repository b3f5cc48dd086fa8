"""Shared building blocks of the jobs: reading inputs, cleaning, scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenwise import profiles as P
from screenwise.context import materialize
from screenwise.functions.text import binary_label
from screenwise.operators.clean import DEFAULT_AS_OF, clean_records
from screenwise.operators.features import stratified_split
from screenwise.operators.trees import TreeEnsemble
from screenwise.sources.tables import read_table, spread

SCORED_COLUMNS = ["record_id", "facility_name", "county", "age", "gender", "label", "margin", "score"]


# Fact tables whose rows carry the heavy per-row work.
FACT_TABLES = {"test_records", "screening_requests", "raster_tiles", "test_outcomes"}


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = read_table(spark, base_dir, name)
    return spread(df) if name in FACT_TABLES else df


def clean(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, profile: P.Profile = P.COUNTY) -> DataFrame:
    return clean_records(table(spark, base_dir, "test_records"), profile, as_of)


def ensemble(spark: SparkSession, base_dir: str) -> TreeEnsemble:
    return TreeEnsemble.from_tables(table(spark, base_dir, "tree_nodes"), table(spark, base_dir, "model_features"))


def score_records(records: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Clean records with ``label``, ``margin`` and ``score``."""
    with_label = records.withColumn("label", binary_label("result"))
    return model.score(with_label)


def scored(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return score_records(clean(spark, base_dir, as_of), ensemble(spark, base_dir))


def split(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean records with their split. The split reads the records several times
    (bucket bounds, class counts, ranks), so the records are cleaned once and
    the result is checkpointed."""
    return materialize(stratified_split(materialize(clean(spark, base_dir, as_of))))


def scored_split(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return score_records(split(spark, base_dir, as_of), ensemble(spark, base_dir))

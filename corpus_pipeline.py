"""Prepare the document table for training, stage by stage.

Every stage takes the previous stage's documents and returns the ones it
keeps. Between stages the documents are written as Parquet to the folder that
``spark.checkpoint.dir`` names and read back, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import run_folder
from screenwise.llm import byte_bpe, jobs, language_id, mixing, ngram_join, secret_scan


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that read like none of the languages the corpus is labelled with.

    Without labels to learn from, every document that has letters stays.
    """
    models, limits = language_id.fit(docs)
    if not models:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    judged = language_id.identify(docs, models, limits, into=("_lang", "_score", "_excess", "_rejected"))
    return judged.filter("not _rejected").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return ngram_join.keep_first(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace every secret by a mark; no document goes."""
    found = secret_scan.find_secrets(docs, into="_secrets")
    text = secret_scan.redact(F.col("text"), F.col("_secrets"))
    changed = F.size("_secrets") > 0
    return found.withColumns({"text": text, "n_chars": F.when(changed, F.length(text).cast("long")).otherwise(F.col("n_chars"))}).select(
        docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources come near their target weights."""
    return mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add every text's token ids, packed for training loaders."""
    model = jobs.tokenizer_model()
    return byte_bpe.encode(docs, model)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_copy),
    ("secrets", redact_secrets),
    ("mix sources", mix_to_weights),
    ("byte BPE", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

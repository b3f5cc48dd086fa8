"""Corpus jobs over the tables in one folder; each takes ``(spark, base_dir)``.

A job applies one operator with its production parameters to a whole table and
reduces the operator's output (texts, token ids, spans) to a report per row.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.llm import (
    byte_bpe, language_id, markov_lm, mixing, ngram_join, page_wrappers, partition_search, personal_data, phrases, quantized_dedup,
    secret_scan, toxicity, vector_codes)
from screenwise.operators.joins import broadcast_if_small

#: Labelled documents that the toxicity classifier learns from, at most about.
LABELLED_ROWS = 20_000


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    pages = table(spark, base_dir, "pages").select("page_id", "url", "html")
    return page_wrappers.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def count_kind(kind: int) -> Column:
    """How many of a row's ``spans`` are of one kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def scan_corpus_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts per known format, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"] < secret_scan.KINDS.index("random"))
    counts = [count_kind(k).alias(f"n_{kind}") for k, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("spans")).alias("spans"))


def scan_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of the kinds that need no context, a digest of their spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = [k.name for k in personal_data.KINDS[:4]]
    counts = [count_kind(k).alias(f"n_{kind}") for k, kind in enumerate(kinds)]
    base = F.filter("spans", lambda s: s["kind"] < len(kinds))
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(base), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def link_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to, and how many documents it links to."""
    return ngram_join.join_similar(table(spark, base_dir, "documents"))


def fold(folds: int) -> Column:
    """A document's fold from 0 to ``folds - 1``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents outside fold 1 of 3."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic").filter((fold(3) != 1) & F.col("toxic").isNotNull())
    labels = toxicity.bounded_sample(labels, "doc_id", LABELLED_ROWS)
    model = toxicity.fit(docs.join(F.broadcast(labels), "doc_id"), max_rows=LABELLED_ROWS)
    held_out = docs.withColumn("held_out", F.coalesce(fold(3) == 1, F.lit(False)))
    return toxicity.score(held_out, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside fold 1 of 3."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    models, limits = language_id.fit(docs.filter(fold(3) != 1))
    held_out = docs.select("doc_id", "text", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"))
    return language_id.identify(held_out, models, limits).select("doc_id", "held_out", "lang_pred", "score", "rejected")


def score_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document, learned from the documents outside fold 0 of 10."""
    held_out = F.coalesce(fold(10) == 0, F.lit(False))
    docs = table(spark, base_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    model = markov_lm.fit(docs.filter("not held_out"))
    return markov_lm.score(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")


def link_near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vectors of equal label that nearly coincide: links per vector and the group it belongs to."""
    return quantized_dedup.link_vectors(table(spark, base_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one."""
    return partition_search.search(table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def compress_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding, how far it lies from it, how far those of its label do, and a digest of the codebooks."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn_codebooks(vectors)
    coded = materialize(vector_codes.encode(vectors, books))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mine_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    found = phrases.collocations(table(spark, base_dir, "documents").select("text", "lang"))
    return found.select(F.col("group").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def mix_corpus_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, and its source's target."""
    return mixing.plan_mix(table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def tokenizer_model(folder: str | None = None) -> bytes:
    """The byte-level BPE vocabulary of ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return byte_bpe.sentencepiece_model(byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))


def encode_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its ids and of the bytes they decode to."""
    model = tokenizer_model()
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    ids = byte_bpe.encode(docs, model).drop("text")
    return byte_bpe.decode(ids, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

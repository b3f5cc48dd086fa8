"""Mix the sources of a corpus to target weights by repeating or dropping whole documents.

Tokens are summed per source, each source gets a repetition rate (target over
size), and every document is emitted ``floor(rate)`` times plus one more copy
drawn with probability equal to the rate's fraction. Draws are hashes of the
document's id and size under a seed, so a rerun emits the same rows. Each
source uses whichever of a fixed number of seeds brings its total closest to
the target, which keeps sources of few documents near theirs.

Defined cases: a null text has size 0; null is a source of its own, ordered
last; a source without words gets target 0 and its documents are dropped from
the mix; equal rows are drawn alike; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.operators.joins import salted_join

WORD = r"[^\x20\x09-\x0D]+"
KEY = ["_no_source", "_source"]


def count_words(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int | Column) -> Column:
    """Uniform number in [0, 1) from a row's id and size."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64("_id", "_size", seed), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _keyed(docs: DataFrame, id_col: str, source_col: str, size: Column) -> DataFrame:
    return docs.withColumns({
        "_id": F.col(id_col), "_size": size, "_no_source": F.col(source_col).isNull(),
        "_source": F.coalesce(F.col(source_col), F.lit(""))})


def source_rates(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), limit: float = 3.0, seeds: int = 64) -> DataFrame:
    """Per source: words, target, repetition rate and the seed of its draws.

    ``weights`` go round the sources in code point order. A target stops at
    ``limit`` times its source's words and the excess is shared again by
    weight. The windows here see one row per source, not the documents.
    """
    sources = sizes.groupBy(*KEY).agg(F.sum("_size").alias("source_size"))
    order = Window.orderBy(*KEY)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * F.lit(float(limit))
    sources = sources.withColumn("weight", weight).withColumn("fills_at", most / F.col("weight"))
    # Sources reach their limit in the order of fills_at. The first one that stays below it fixes the common level;
    # the levels after it, which take even more sources for full, are lower.
    filled = Window.orderBy("fills_at", *KEY).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(filled), F.lit(0.0))
    level = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(whole)
    sources = sources.withColumn("target", F.least(most, F.col("weight") * common))
    sources = materialize(sources.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                                             .otherwise(0.0)).select(*KEY, "source_size", "target", "rate"))
    part = F.col("rate") - F.floor("rate")
    drawn = salted_join(sizes, sources, KEY).groupBy(*KEY).agg(
        F.array(*[F.sum(F.when(_draw(k) < part, F.col("_size")).otherwise(0)) for k in range(seeds)]).alias("drawn"))
    off = F.transform("drawn", lambda total, k: F.struct(
        F.abs(total + F.floor("rate") * F.col("source_size") - F.col("target")).alias("off"), k.alias("seed")))
    return materialize(sources.join(drawn, KEY).select(
        *KEY, "source_size", "target", "rate", F.array_min(off)["seed"].alias("seed")))


def _copies(docs: DataFrame, rates: DataFrame) -> DataFrame:
    extra = (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("int")
    return salted_join(docs, rates, KEY).withColumn("copies", (F.floor("rate") + extra).cast("int"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **rules) -> DataFrame:
    """One row per document: its size, its source's size and target, and how many copies the mix takes."""
    sizes = materialize(_keyed(docs.select(id_col, source_col, text_col), id_col, source_col, count_words(F.col(text_col)))
                        .select("_id", "_size", *KEY))
    return _copies(sizes, source_rates(sizes, **rules)).select(
        F.col("_id").alias(id_col), F.when(~F.col("_no_source"), F.col("_source")).alias(source_col),
        F.col("_size").alias("size"), "source_size", "target", "copies")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **rules) -> DataFrame:
    """The mixed corpus: every document's row as often as the mix takes it, with the columns of ``docs``."""
    size = count_words(F.col(text_col))
    sizes = materialize(_keyed(docs.select(id_col, source_col, text_col), id_col, source_col, size).select("_id", "_size", *KEY))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    keyed = _keyed(docs, id_col, source_col, size).select(row, "_id", "_size", *KEY)
    mixed = _copies(keyed, source_rates(sizes, **rules))
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("_row.*")

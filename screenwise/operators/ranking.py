"""Global order statistics without a single-task window.

A window with no partition key (or one per class) runs on one task. Instead,
rows are dealt into ranges of the ordering key, each range is totalled, the
(small) table of totals gets its running offsets, and a window per range
finishes the job. The number of ranges follows the number of rows, and ties on
the key are parted by the tiebreak, so a task's share stays the same however
large the table or one of its groups is.

Callers pass narrow rows and join the result back where they need more.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenwise.context import materialize
from screenwise.operators.joins import broadcast_if_small

ROWS_PER_RANGE = 500_000


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    rows_per_range: int = ROWS_PER_RANGE,
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` in order of ``order_col`` within groups.

    Ties on ``order_col`` are ordered by ``tiebreak`` (which should make the
    order total). Adds one ``<prefix><value>`` column per value column.
    """
    group_cols = list(group_cols)
    df = materialize(df)
    order = [F.col(order_col).desc() if descending else F.col(order_col).asc(), *tiebreak]
    ranges = -(-df.count() // rows_per_range)
    if ranges > 1:
        df = materialize(df.repartitionByRange(ranges, *group_cols, *order).withColumn("_range", F.spark_partition_id()))
    else:
        df = df.withColumn("_range", F.lit(0))
    totals = df.groupBy(*group_cols, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_range",
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    joined = df.join(broadcast_if_small(materialize(offsets)), on=[*group_cols, "_range"])
    within = Window.partitionBy(*group_cols, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(*[c for c in df.columns if c != "_range"],
                         *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"{prefix}{v}") for v in value_cols])


def positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    descending: bool = True,
    tiebreak: Sequence[Column] = (),
    rows_per_range: int = ROWS_PER_RANGE,
    name: str = "position",
) -> DataFrame:
    """1-based row number in order of ``order_col`` (then ``tiebreak``) within groups."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    out = running_totals(ones, group_cols, order_col, ["_one"], descending, tiebreak, rows_per_range, prefix="_pos")
    return out.withColumnRenamed("_pos_one", name).drop("_one")


def exact_quantiles(df: DataFrame, value_col: str, probs: Sequence[float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles by linear interpolation between order statistics at (n - 1) p.

    Equal values are counted once with their number, so a value that most rows
    share is one row. Returns one row per group with ``q0, q1, ...``.
    """
    group_cols = list(group_cols)
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counted = running_totals(values.groupBy(*group_cols, "_v").agg(F.count("*").alias("_n")), group_cols, "_v", ["_n"],
                             descending=False, prefix="_upto")
    counted = materialize(counted)
    whole = counted.groupBy(*group_cols).agg(F.max("_upto_n").alias("_rows"))
    ranked = counted.join(broadcast_if_small(materialize(whole)), on=group_cols) if group_cols else counted.crossJoin(F.broadcast(whole))
    aggs = []
    for i, p in enumerate(probs):
        place = (F.col("_rows") - 1) * F.lit(float(p))
        at = lambda k: F.max(F.when((k > F.col("_upto_n") - F.col("_n")) & (k <= F.col("_upto_n")), F.col("_v")))
        low, high = at(F.floor(place) + 1), at(F.ceil(place) + 1)
        aggs.append((low + (high - low) * F.max(place - F.floor(place))).alias(f"q{i}"))
    return ranked.groupBy(*group_cols).agg(*aggs)

"""Broadcast only behind a size check; otherwise a shuffle join."""

from __future__ import annotations

from screenwise.operators.joins import broadcast_if_small, row_bytes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_size_check_decides_broadcast(spark):
    prior = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, max_rows=5), "k"))
        tight = row_bytes(small.schema) * 5
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, max_bytes=tight), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prior)
        spark.conf.set("spark.sql.adaptive.enabled", "true")

"""The size-checked join gives the same rows on both of its paths."""

from __future__ import annotations

from reelstat.operators.joins import join_checked


def test_broadcast_and_shuffle_paths_agree(spark):
    big = spark.createDataFrame([(i % 7, i) for i in range(200)], "k bigint, v bigint")
    small = spark.createDataFrame([(k, f"h{k}") for k in range(5)], "k bigint, h string")
    broadcast = join_checked(big, small, "k", max_rows=10)
    shuffled = join_checked(big, small, "k", max_rows=2)
    assert "Broadcast" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    assert broadcast.count() == sum(1 for i in range(200) if i % 7 < 5)

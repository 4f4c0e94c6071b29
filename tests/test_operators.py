"""Operators against brute force: distributed positions, quantiles, sized broadcast."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from starledger.operators import joins, ranking
from starledger.plans.estimates import exact_quantiles


def test_positions_equal_row_number(spark):
    rnd = random.Random(3)
    # One hot group holding most rows, small groups and a NULL group.
    data = [(rnd.choice([1] * 8 + [2, 3, None]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g bigint, v int, id int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = ranking.positions_within_groups(df, ["g"], order, alias="pos", size_alias="n", partitions=7)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "v", "id", "pos").collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)
    sizes = {r["g"]: r["n"] for r in got.select("g", "n").distinct().collect()}
    counts = {r["g"]: r["count"] for r in df.groupBy("g").count().collect()}
    assert sizes == counts


def test_global_positions_without_group(spark):
    df = spark.range(0, 1000).withColumn("v", (F.col("id") * 7919) % 1000)
    got = ranking.positions_within_groups(df, [], [F.col("v").desc()], partitions=5)
    assert sorted((r["v"], r["pos"]) for r in got.collect()) == [(999 - i, i + 1) for i in range(1000)][::-1]


def test_exact_quantiles_brute_force(spark):
    rnd = random.Random(5)
    data = [(rnd.randint(1, 3), rnd.randint(-100, 100)) for _ in range(777)]
    df = spark.createDataFrame(data, "g int, v int")
    got = {r["g"]: (r["tickets"], r["p50"], r["p90"])
           for r in exact_quantiles(df, "g", "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in {d[0] for d in data}:
        vals = sorted(v for gg, v in data if gg == g)
        n = len(vals)
        assert got[g] == (n, vals[math.ceil(0.5 * n) - 1], vals[math.ceil(0.9 * n) - 1])


def test_sized_broadcast_checks_size(spark):
    small = spark.range(10)
    big = spark.range(100)
    assert joins.fits_broadcast(small, 10) and not joins.fits_broadcast(big, 10)
    plan = big.join(joins.sized_broadcast(small, 10), "id")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_bottom_m_per_group_keeps_small_groups(spark):
    df = spark.createDataFrame([(1, 5), (1, 3), (1, 4), (2, 9)], "g int, v int")
    got = ranking.bottom_m_per_group(df, ["g"], [F.col("v").asc()], 2).collect()
    assert sorted((r["g"], r["v"], r["rank"]) for r in got) == [(1, 3, 1), (1, 4, 2), (2, 9, 1)]

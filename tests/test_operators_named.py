"""Named operators: top/bottom k, joins, aggregates and list explosion."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from starledger.functions.columns import explode_ranked, format_money, label_key
from starledger.operators import aggregates, filters, joins, ranking


def test_top_and_bottom_k(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 5), (4, 1)], "k int, v int")
    assert [r["k"] for r in ranking.top_k(df, "v", 3, "k").collect()] == [1, 3, 4]
    assert [r["k"] for r in ranking.bottom_k(df, "v", 2, "k").collect()] == [2, 4]


def test_joins(spark):
    fact = spark.createDataFrame([(1, 10), (1, 5), (2, 7), (None, 1), (9, 3)], "s bigint, x int")
    dim = spark.createDataFrame([(1, 100), (1, 120), (2, None), (3, 50)], "d bigint, f int")
    assert joins.join_inner(fact, dim, "s", "d").count() == 5  # key 1 fans out to 2 x 2 rows
    totals = fact.groupBy("s").agg(F.sum("x").alias("t"))
    got = sorted(tuple(r) for r in joins.join_broadcast_lookup(totals, dim, "s", "d", "f").select("s", "f", "t").collect())
    assert got == [(1, 120, 15)]
    kept = sorted(tuple(r) for r in joins.join_shuffle_preserving_dim(totals, dim, "s", "d", "f", "t", 0).collect())
    assert kept == [(1, 15, 120), (3, 0, 50)]
    top = spark.createDataFrame([(2,)], "s bigint")
    assert joins.join_top_groups(fact, top, "s").count() == 1


def test_aggregates_and_lists(spark):
    df = spark.createDataFrame([(1, 7, 3), (1, 8, 1), (1, 9, 2), (2, 7, 4), (None, 1, 1)], "g bigint, i bigint, u int")
    assert sorted(map(tuple, aggregates.sum_by_key(df, "g", "u").collect()), key=repr) == \
        sorted([(1, 6), (2, 4), (None, 1)], key=repr)
    per = aggregates.sum_by_keys(df, ["g", "i"], "u")
    assert aggregates.reaggregate(per, "g", "total").where("g = 1").first()["total"] == 6
    lists = {r["g"]: r for r in aggregates.collect_smallest(per, "g", "i", "total", 2).collect()}
    assert [(e["units"], e["item"]) for e in lists[1]["smallest"]] == [(1, 8), (2, 9)]
    assert lists[None]["total"] == 1
    rows = explode_ranked(lists_df := aggregates.collect_smallest(per, "g", "i", "total", 2), "smallest")
    assert rows.where("g = 1").orderBy("pos").select("pos").collect()[0]["pos"] == 1
    assert lists_df.count() == 3


def test_filters_and_labels(spark):
    df = spark.createDataFrame([(1, 5, Decimal("1.50")), (None, 6, None), (3, None, Decimal("2"))],
                               "k bigint, d int, m decimal(7,2)")
    assert filters.filter_date_range(df, 5, 6, "d").count() == 2
    assert filters.filter_date_range(df, 6, 5, "d").count() == 0
    assert filters.drop_incomplete(df, ["k", "m"]).count() == 2
    assert filters.project(df, key="k").columns == ["key"]
    labels = [r[0] for r in df.select(label_key("k")).collect()]
    assert labels == ["k_1", None, "k_3"]
    assert [r["m"] for r in format_money(df, "m").collect()] == ["1.50", None, "2.00"]

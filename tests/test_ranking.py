"""Distributed quintiles equal Spark's single-partition ntile."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from custscope.operators import ranking


def _frame(spark, values):
    rows = [(f"id{i:04d}", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "customer_id string, v bigint").repartition(3)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 11, 23, 64, 199])
def test_distributed_ntile_equals_window_ntile(spark, n):
    rnd = random.Random(n)
    values = [rnd.choice([None, 0, 0, 0, 1, 2, 5, 9, rnd.randint(0, 1000)]) for _ in range(n)]
    df = _frame(spark, values)
    for nulls_first in (True, False):
        a = ranking.ntile(df, "v", "t", nulls_first=nulls_first).select("customer_id", "t")
        b = ranking.window_ntile(df, "v", "t", nulls_first=nulls_first).select("customer_id", "t")
        assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("n, tiles", [(7, [1, 1, 2, 2, 3, 4, 5]), (3, [1, 2, 3])])
def test_uneven_tiles(spark, n, tiles):
    df = _frame(spark, list(range(n)))
    got = ranking.ntile(df, "v", "t").orderBy("v").select("t").collect()
    assert [r["t"] for r in got] == tiles


def test_tile_sizes_differ_by_at_most_one(spark):
    df = _frame(spark, [i % 4 for i in range(1003)])
    sizes = [r["count"] for r in ranking.ntile(df, "v", "t").groupBy("t").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1003


def test_ties_are_split_by_id(spark):
    """Heavily tied values still fill the tiles in id order."""
    df = _frame(spark, [0] * 10)
    got = ranking.ntile(df, "v", "t").orderBy("customer_id").select("t").collect()
    assert [r["t"] for r in got] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]


def test_several_metrics_in_one_sort(spark):
    rnd = random.Random(3)
    rows = [(f"id{i:04d}", rnd.choice([None, 1, 2, 3]), rnd.randint(0, 9), float(rnd.choice([0, 0, 1.5, 2.25, 7]))) for i in range(141)]
    df = spark.createDataFrame(rows, "customer_id string, a bigint, b bigint, c double")
    specs = [("a", "ta", True), ("b", "tb", False), ("c", "tc", True)]
    got = ranking.ntile_columns(df, specs).select("customer_id", "ta", "tb", "tc")
    exp = df
    for value, out, nulls_first in specs:
        exp = ranking.window_ntile(exp, value, out, nulls_first=nulls_first)
    assert sorted(got.collect()) == sorted(exp.select("customer_id", "ta", "tb", "tc").collect())


def test_no_window_over_customer_rows(spark):
    df = _frame(spark, list(range(50)))
    out = ranking.ntile(df, "v", "t")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "ntile" not in plan.lower()
    assert out.where(F.col("t").isNull()).count() == 0

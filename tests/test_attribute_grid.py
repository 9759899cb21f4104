"""The per-attribute retention grid equals the plain grid over each part of the hub."""

from __future__ import annotations

from pyspark.sql import functions as F

from custscope.operators import activity
from custscope.plans import jobs, lifecycle
from custscope.sources.tables import load_sources
from tests.helpers import assert_same_bag


def test_each_region_part_is_its_own_grid(spark, data_root):
    folder = str(data_root / "odd")
    got = jobs.cohort_retention_by_attribute_job(spark, folder, attribute="region").cache()
    src = load_sources(spark, folder)
    frame = activity.activity_frame(src.activity())
    values = [r["region"] for r in src.crm_customers.select("region").distinct().collect()]
    total = 0
    for v in values:
        part = src.crm_customers.where(F.col("region").eqNullSafe(F.lit(v)))
        expected = lifecycle.cohort_retention(part, frame)
        mine = got.where(F.col("attribute_value").eqNullSafe(F.lit(v))).drop("attribute_value")
        assert_same_bag(mine, expected.toPandas())
        total += expected.count()
    assert got.count() == total

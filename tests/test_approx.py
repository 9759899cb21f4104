"""Approximate jobs stay within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from custscope.plans import jobs


def test_approx_monthly_active_bounds(spark, data_root):
    folder = str(data_root / "sf0.01")
    got = {r["month"]: r["approx_customers"] for r in jobs.approx_monthly_active_job(spark, folder).collect()}
    frame = jobs._frame(jobs.load_sources(spark, folder))
    exact = {
        r["m"]: r["n"]
        for r in frame.where(F.col("customer_id").isNotNull())
        .groupBy(F.trunc("activity_date", "month").alias("m"))
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.02 * n
        if n < 100:
            assert got[m] == n


def test_approx_cohort_retention_bounds(spark, data_root):
    folder = str(data_root / "sf0.001")
    got = {(r["cohort_month"], r["month_offset"]): r for r in jobs.approx_cohort_retention_job(spark, folder).collect()}
    exact = {(r["cohort_month"], r["month_offset"]): r for r in jobs.cohort_retention_job(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, e in exact.items():
        n = e["retained_customers"]
        assert got[k]["cohort_size"] == e["cohort_size"]
        assert abs(got[k]["approx_retained"] - n) <= 0.03 * n


def test_approx_rfm_cutoffs_positions(spark, data_root):
    folder = str(data_root / "sf0.01")
    src = jobs.load_sources(spark, folder)
    feats = jobs.features.rfm_features(jobs.lifecycle.hub_feature_table(src.crm_customers, jobs._frame(src)))
    cuts = jobs.approx_rfm_cutoffs_job(spark, folder).collect()
    assert len(cuts) == 12
    for r in cuts:
        values = sorted(x[0] for x in feats.select(r["metric"]).collect() if x[0] is not None)
        n = len(values)
        assert r["n_values"] == n
        target = r["quintile"] * n / 5
        ok = [p for p in range(1, n + 1) if values[p - 1] == r["cutoff"] and abs(p - target) <= 0.01 * n + 1]
        assert ok, (r["metric"], r["quintile"], r["cutoff"])

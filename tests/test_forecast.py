"""The silence forecast: snapshots by hand, no look ahead, and better than recency on the delivered customers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from custscope.operators.forecast import churn_probability, snapshots
from custscope.plans import jobs

DAY = dt.date(2025, 6, 30)


def frame_of(spark, rows):
    """An invented timeline: customer, days before DAY, source."""
    dated = [(c, DAY - dt.timedelta(ago), source) for c, ago, source in rows]
    return spark.createDataFrame(dated, "customer_id string, activity_date date, source string")


def test_snapshots_know_who_was_active_and_who_left(spark):
    rows = [("stays", 5, "event"), ("stays", -90, "event"), ("leaves", 90, "social"), ("leaves", -91, "event"),
            ("gone", 91, "event"), ("gone", -1, "event"), ("later", -1, "event"), (None, 1, "event")]
    got = snapshots(frame_of(spark, rows + rows[:3]), [F.lit(DAY)]).collect()
    assert {r.customer_id: r.lost for r in got} == {"stays": False, "leaves": True}


def test_later_activity_changes_no_feature(spark):
    rows = [("a", 5, "event"), ("a", 40, "transaction"), ("b", 80, "social")]
    later = [("a", -3, "transaction"), ("b", -50, "event"), ("b", -51, "event")]
    before, after = (
        {r.customer_id: r.features for r in snapshots(frame_of(spark, r), [F.lit(DAY)]).collect()} for r in (rows, rows + later)
    )
    assert before == after and len(before) == 2


def test_nothing_to_learn_from(spark):
    now = snapshots(frame_of(spark, [("a", 5, "event")]), [F.lit(DAY)])
    assert churn_probability(now.limit(0), now).first().churn_probability == 0.5
    # All customers of the earlier snapshot left: so will everybody.
    assert churn_probability(now, now).first().churn_probability == pytest.approx(1)


def test_forecast_after_rows_were_counted_on_a_write(spark, scratch):
    counted = Observation("rows")
    spark.range(3).observe(counted, F.count("*").alias("n")).write.parquet(str(scratch / "counted-rows"))
    assert counted.get == {"n": 3}
    now = snapshots(frame_of(spark, [("a", 5, "event"), ("b", 80, "event"), ("b", -9, "event")]), [F.lit(DAY)])
    chance = {r.customer_id: r.churn_probability for r in churn_probability(now, now).collect()}
    assert chance["a"] > 0.5 > chance["b"]


def test_forecast_beats_recency(spark, data_root):
    folder = str(data_root / "sf0.01")
    result = jobs.churn_prediction_job(spark, folder)
    past = result.where("lost IS NOT NULL").toPandas()
    assert len(past) >= 1000 and past.churn_probability.between(0, 1).all()
    risk = jobs.churn_risk_as_of_job(spark, folder, past.as_of_date[0]).where("recency_days <= 90")
    both = past.merge(risk.select("customer_id", "recency_days").toPandas(), on="customer_id", how="outer", validate="1:1")
    assert len(both) == len(past) and both.recency_days.notna().all()
    assert abs(both.churn_probability.mean() - both.lost.mean()) < 0.1
    assert _area(both.churn_probability, both.lost) > _area(both.recency_days, both.lost) + 0.02


def _area(score, lost) -> float:
    """Area under the ROC curve, from ranks."""
    lost = lost.astype(bool)
    n = lost.sum()
    return (score.rank()[lost].sum() - n * (n + 1) / 2) / (n * (~lost).sum())

"""One customer holding a third of all rows: results stay exact.

The rows are made up for the test: a heavy account with activity every day,
many light customers, and one transaction id repeated many times.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from collections import defaultdict

from pyspark.sql import functions as F

from custscope.operators import activity, features

D = dt.date


def _frame(spark):
    rnd = random.Random(11)
    start = D(2025, 1, 1)
    rows = []
    for i in range(3000):
        rows.append(("hot", start + dt.timedelta(days=i % 365), rnd.choice(activity.SOURCE_TAGS), 1, None))
    for i in range(6000):
        c = f"c{rnd.randint(0, 400):03d}"
        src = rnd.choice(activity.SOURCE_TAGS)
        spend = Decimal(rnd.randint(-5000, 50000)) / 100 if src == "transaction" else None
        rows.append((c, start + dt.timedelta(days=rnd.randint(0, 364)), src, 1, spend))
    schema = "customer_id string, activity_date date, source string, n_rows bigint, spend decimal(38,2)"
    return spark.createDataFrame(rows, schema).repartition(6), rows


def _month_index(d, start):
    return (d.year - start.year) * 12 + d.month - start.month


def test_features_with_a_heavy_customer(spark):
    frame, rows = _frame(spark)
    t = D(2025, 12, 31)
    got = {r["customer_id"]: r for r in features.customer_features(frame, F.lit(t)).collect()}
    six, three = D(2025, 7, 1), D(2025, 10, 1)
    exp = defaultdict(lambda: {"n": 0, "months": set(), "sources": set(), "last": None, "last3": 0, "prior3": 0, "spend": None})
    for c, d, s, n, spend in rows:
        e = exp[c]
        e["n"] += 1
        e["sources"].add(s)
        e["last"] = d if e["last"] is None else max(e["last"], d)
        if d >= six:
            e["months"].add((d.year, d.month))
            if s == "transaction" and spend is not None:
                e["spend"] = (e["spend"] or 0) + int(spend * 100)
        e["last3"] += three <= d <= t
        e["prior3"] += six <= d <= three
    assert set(got) == set(exp)
    for c, e in exp.items():
        r = got[c]
        assert r["n_rows"] == e["n"]
        assert r["frequency_months"] == len(e["months"])
        assert r["source_diversity"] == len(e["sources"])
        assert r["recency_days"] == (t - e["last"]).days
        assert (r["last_3mo_activity"], r["prior_3mo_activity"]) == (e["last3"], e["prior3"])
        got_cents = None if r["monetary_6mo"] is None else int(r["monetary_6mo"] * 100)
        assert got_cents == e["spend"]

"""The Cox model against the partial likelihood written out customer by customer."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from custscope.operators.hazards import fit_hazards

SCHEMA = "churned boolean, follow_up_days int, a double, b double, same double"


def made_up_customers(n: int = 120) -> list[tuple]:
    """Invented customers with many ties, of whom those with a large ``a`` leave sooner."""
    draw = random.Random(4)
    rows = []
    for _ in range(n):
        a, b = draw.gauss(50, 20), draw.gauss(0, 1)
        stay = 1 + int(draw.expovariate(math.exp(0.03 * (a - 50) - 0.4 * b) / 20))
        rows.append((stay < 40, min(stay, 40), a, b, 7.0))
    return rows


def log_likelihood(rows: list[tuple], a: float, b: float) -> float:
    total = 0.0
    for churned, day, xa, xb, _ in rows:
        if churned:
            total += a * xa + b * xb - math.log(sum(math.exp(a * r[2] + b * r[3]) for r in rows if r[1] >= day))
    return total


def test_coefficients_have_the_greatest_likelihood(spark):
    rows = made_up_customers()
    model = fit_hazards(spark.createDataFrame(rows, SCHEMA), ("a", "b", "same"))
    a, b, same = model.coefficients
    assert same == 0 and a > 0 > b
    best = log_likelihood(rows, a, b)
    for da, db in [(1e-4, 0), (-1e-4, 0), (0, 1e-3), (0, -1e-3)]:
        assert log_likelihood(rows, a + da, b + db) < best
    slope = (log_likelihood(rows, a + 1e-5, b) - log_likelihood(rows, a - 1e-5, b)) / 2e-5
    assert slope == pytest.approx(0, abs=1e-2)


def test_expected_days_are_the_area_under_the_curve(spark):
    rows = made_up_customers()
    df = spark.createDataFrame(rows, SCHEMA)
    model = fit_hazards(df, ("a", "b"))
    a, b = model.coefficients
    weight = [math.exp(a * r[2] + b * r[3]) for r in rows]
    hazard = {d: sum(r[0] and r[1] == d for r in rows) / sum(w for r, w in zip(rows, weight) if r[1] >= d) for d in range(1, 41)}
    got = [r[0] for r in df.select(model.expected_days(40)).collect()]
    for w, days in zip(weight, got):
        alive = [math.exp(-w * sum(hazard[d] for d in range(1, day + 1))) for day in range(40)]
        assert days == pytest.approx(sum(alive), rel=1e-6)


def test_units_do_not_matter(spark):
    df = spark.createDataFrame(made_up_customers(), SCHEMA)
    cents = df.withColumn("a", F.col("a") * 100)
    plain, scaled = fit_hazards(df, ("a", "b")), fit_hazards(cents, ("a", "b"))
    assert scaled.coefficients[0] * 100 == pytest.approx(plain.coefficients[0], rel=1e-6)
    x, y = (d.select(m.expected_days(40)).first()[0] for d, m in ((df, plain), (cents, scaled)))
    assert x == pytest.approx(y, rel=1e-9)


def test_nobody_and_no_churn(spark):
    df = spark.createDataFrame(made_up_customers(5), SCHEMA)
    for odd in (df.limit(0), df.withColumn("churned", F.lit(False))):
        model = fit_hazards(odd, ("a", "b"))
        assert model.coefficients == (0.0, 0.0)
        assert df.select(model.expected_days(40)).first()[0] == 40

"""Calendar arithmetic and exact rounding."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custscope.functions.dates import month_diff, month_shift
from custscope.functions.rounding import round_ratio

D = dt.date


@pytest.mark.parametrize(
    "day, months, expected",
    [
        (D(2025, 12, 31), 6, D(2025, 7, 1)),
        (D(2025, 12, 31), 3, D(2025, 10, 1)),
        (D(2025, 5, 31), 3, D(2025, 3, 3)),
        (D(2024, 5, 31), 3, D(2024, 3, 2)),
        (D(2025, 8, 31), 6, D(2025, 3, 3)),
        (D(2025, 12, 15), 6, D(2025, 6, 15)),
        (D(2024, 3, 31), 1, D(2024, 3, 2)),
        (D(2024, 1, 1), 13, D(2022, 12, 1)),
    ],
)
def test_month_shift_overflows_instead_of_clamping(spark, day, months, expected):
    got = spark.range(1).select(month_shift(F.lit(day), months).alias("d")).first()["d"]
    assert got == expected


def test_month_shift_of_null_is_null(spark):
    got = spark.range(1).select(month_shift(F.lit(None).cast("date"), 3).alias("d")).first()["d"]
    assert got is None


def test_month_diff_counts_calendar_months(spark):
    row = spark.range(1).select(
        month_diff(F.lit(D(2025, 1, 1)), F.lit(D(2024, 12, 31))).alias("a"),
        month_diff(F.lit(D(2024, 11, 30)), F.lit(D(2024, 11, 1))).alias("b"),
        month_diff(F.lit(D(2024, 1, 1)), F.lit(D(2025, 1, 1))).alias("c"),
    ).first()
    assert (row["a"], row["b"], row["c"]) == (1, 0, -12)


@pytest.mark.parametrize(
    "num, den, places, expected",
    [
        (2000, 6, 1, 333.3),
        (1000, 6, 1, 166.7),
        (-35000, 1000, 1, -35.0),
        (-4296, 123, 1, -34.9),
        (1, 8, 2, 0.13),
        (-1, 8, 2, -0.13),
        (1, 2, 0, 1.0),
        (-1, 2, 0, -1.0),
        (0, 7, 1, 0.0),
        (5, 0, 1, None),
    ],
)
def test_round_ratio_is_exact_half_away_from_zero(spark, num, den, places, expected):
    got = spark.range(1).select(round_ratio(F.lit(num), F.lit(den), places).alias("r")).first()["r"]
    assert got == expected
    if got == 0.0:
        assert str(got) == "0.0"


def test_to_cents_rounds_half_away_and_nulls_impossible_values(spark):
    from decimal import Decimal

    from custscope.functions.rounding import to_cents

    df = spark.createDataFrame([(1.005,), (-2.675,), (12.344999,), (float("nan"),), (None,)], "a double")
    got = [r["c"] for r in df.select(to_cents(F.col("a")).alias("c")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.68"), Decimal("12.34"), None, None]

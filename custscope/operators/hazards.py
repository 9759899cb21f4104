"""Expected lifetimes that depend on a customer's own behaviour: a Cox proportional-hazards model.

The model is fitted by Newton's method.  Follow-up is counted in whole days, so a
step needs only sums per day of follow-up: how many customers churned on it, and the
weights and weighted features of those whose follow-up ended then.  Spark sums them
over all customers; what comes back is one row per day of the observed period,
whatever the number of customers, and the sums over everybody still at risk follow
from it by adding up days from the last one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Newton steps after which fitting ends; a handful suffice unless the likelihood has no maximum.
MOST_STEPS = 50
#: Relative gain in log-likelihood below which the fit has converged.
TOLERANCE = 1e-12


@dataclass(frozen=True)
class Hazards:
    """A fitted model: log hazard ratios per unit of each feature, and the baseline at the features' means."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    means: tuple[float, ...]
    #: Days on which somebody churned, and the baseline's cumulated hazard from each of them on.
    days: tuple[int, ...]
    hazard: tuple[float, ...]

    def risk(self) -> Column:
        """A row's hazard relative to the baseline."""
        return F.exp(_weighted(self.features, self.coefficients, self.means))

    def expected_days(self, horizon: int) -> Column:
        """Area under a row's survival curve from day 0 to ``horizon``."""
        steps = [(day, h) for day, h in zip(self.days, self.hazard) if day < horizon]
        if not steps:
            return F.lit(float(horizon))
        ends = [day for day, _ in steps[1:]] + [horizon]
        widths = F.array(*[F.lit(float(end - day)) for (day, _), end in zip(steps, ends)])
        hazard = F.array(*[F.lit(h) for _, h in steps])

        def area(risk: Column) -> Column:
            alive = F.zip_with(widths, hazard, lambda width, h: width * F.exp(-h * risk))
            return F.aggregate(alive, F.lit(0.0), lambda total, part: total + part)

        # The risk is an array of one, so that it is worked out once a row and not once a day.
        return F.lit(float(steps[0][0])) + F.element_at(F.transform(F.array(self.risk()), area), 1)


def _weighted(features: tuple[str, ...], coefficients: tuple[float, ...], means: tuple[float, ...]) -> Column:
    total = F.lit(0.0)
    for name, coefficient, mean in zip(features, coefficients, means):
        if coefficient:
            total = total + (F.col(name).cast("double") - F.lit(float(mean))) * F.lit(float(coefficient))
    return total


def fit_hazards(observed: DataFrame, features: tuple[str, ...]) -> Hazards:
    """Fit ``churned`` and ``follow_up_days`` of ``observed`` by greatest partial likelihood, ties after Breslow.

    ``observed`` is read once per step and should be stored.  Rows with a null in any
    column used are left out.  A feature that is equal for all rows gets coefficient 0;
    without churn all coefficients are 0 and nobody ever leaves.
    """
    rows = observed.select("churned", "follow_up_days", *[F.col(f).cast("double").alias(f) for f in features]).dropna()
    spread = rows.agg(*[F.avg(f).alias(f"m{i}") for i, f in enumerate(features)], *[F.stddev_pop(f).alias(f"s{i}") for i, f in enumerate(features)],
                      *[(F.max(f) > F.min(f)).alias(f"v{i}") for i, f in enumerate(features)]).first()
    count = range(len(features))
    means = tuple(float(spread[f"m{i}"] or 0) for i in count)
    used = [i for i in count if spread[f"v{i}"]]
    # Features are measured in their own standard deviations, so that units do not matter.
    names = tuple(features[i] for i in used)
    centres, scales = tuple(means[i] for i in used), np.array([spread[f"s{i}"] for i in used], dtype=float)

    beta = np.zeros(len(used))
    best = _likelihood(rows, names, centres, scales, beta)
    for _ in range(MOST_STEPS if used and best.days.size else 0):
        step = np.linalg.lstsq(best.curvature, best.slope, rcond=None)[0]
        tried = _likelihood(rows, names, centres, scales, beta + step)
        while not tried.value >= best.value and np.abs(step).max() > 1e-9:
            step = step / 2
            tried = _likelihood(rows, names, centres, scales, beta + step)
        if not tried.value >= best.value:
            break
        gain, beta, best = tried.value - best.value, beta + step, tried
        if gain <= TOLERANCE * abs(best.value):
            break
    coefficients = np.zeros(len(features))
    coefficients[used] = beta / scales
    return Hazards(features, tuple(map(float, coefficients)), means, tuple(map(int, best.days)), tuple(map(float, best.hazard)))


@dataclass(frozen=True)
class _Fit:
    value: float
    slope: np.ndarray
    curvature: np.ndarray
    days: np.ndarray
    hazard: np.ndarray


def _likelihood(rows: DataFrame, names: tuple[str, ...], centres: tuple[float, ...], scales: np.ndarray, beta: np.ndarray) -> _Fit:
    """Log partial likelihood at ``beta`` with its derivatives, and the baseline hazard that goes with it."""
    k = len(names)
    x = [(F.col(n) - F.lit(float(c))) / F.lit(float(s)) for n, c, s in zip(names, centres, scales)]
    scaled = rows.select("churned", F.col("follow_up_days").alias("day"), *[v.alias(f"x{i}") for i, v in enumerate(x)])
    scaled = scaled.withColumn("w", F.exp(sum((F.col(f"x{i}") * F.lit(float(b)) for i, b in enumerate(beta)), F.lit(0.0))))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = [F.count_if("churned"), F.sum("w")]
    sums += [F.sum(F.when(F.col("churned"), F.col(f"x{i}")).otherwise(0.0)) for i in range(k)]
    sums += [F.sum(F.col("w") * F.col(f"x{i}")) for i in range(k)]
    sums += [F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]
    days = scaled.groupBy("day").agg(*[s.cast("double").alias(f"s{i}") for i, s in enumerate(sums)]).orderBy(F.desc("day")).collect()
    table = np.array(days, dtype=float).reshape(len(days), 1 + len(sums))
    day, churned, gone = table[:, 0], table[:, 1], table[:, 3 : 3 + k]
    # Everybody whose follow-up lasts at least to a day is at risk on it.
    at_risk = np.cumsum(np.delete(table, [0, 1, *range(3, 3 + k)], axis=1), axis=0)
    event = churned > 0
    day, churned, gone, at_risk = day[event], churned[event], gone[event], at_risk[event]
    weight, first = at_risk[:, 0], at_risk[:, 1 : 1 + k]
    second = np.zeros((len(day), k, k))
    for column, (i, j) in enumerate(pairs, start=1 + k):
        second[:, i, j] = second[:, j, i] = at_risk[:, column]
    with np.errstate(all="ignore"):
        mean = first / weight[:, None]
        value = float((gone @ beta).sum() - (churned * np.log(weight)).sum())
        slope = (gone - churned[:, None] * mean).sum(axis=0)
        curvature = (churned[:, None, None] * (second / weight[:, None, None] - mean[:, :, None] * mean[:, None, :])).sum(axis=0)
        hazard = np.cumsum((churned / weight)[::-1])
    finite = np.isfinite(value) and np.isfinite(slope).all() and np.isfinite(curvature).all()
    return _Fit(value if finite else float("-inf"), slope, curvature, day[::-1], hazard)

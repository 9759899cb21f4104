"""Which active customers will fall silent: a forecast learned from how earlier customers went on.

A snapshot describes every active customer on one day by what was known then, and
says whether the customer fell silent in the period after it.  The forecast for a
day is a logistic regression fitted to the snapshot one period earlier, whose
outcomes are known on that day, so nothing later takes part.  Everything comes from
the days on which a customer was active; how often a delivery is repeated, or how
many events a busy day has, changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length of the period in which a lost customer has no activity.
PERIOD_DAYS = 90
#: Time after which an active day counts for 1/e in the sum of recent activity.
FADING_DAYS = 45
#: Periods, in days before the snapshot, whose active days are counted.
LOOKBACKS = ((0, 30), (0, 60), (0, 90), (90, 180), (0, 180), (0, 360))
#: Strength of the ridge penalty, on standardised features.
PENALTY = 1e-4
#: Relative gain at which fitting ends; each step reads the snapshot once, and later ones hardly change a forecast.
TOLERANCE = 1e-4


def snapshots(frame: DataFrame, dates: Sequence[Column], days: int = PERIOD_DAYS) -> DataFrame:
    """``as_of_date, customer_id, lost`` and ``features`` of the customers active in the ``days`` up to each date.

    ``lost`` says that no activity followed within ``days`` days.  A customer's days are
    made distinct first, so the busiest one has a row a day; they are then read once for
    all dates.
    """
    active = frame.where("customer_id IS NOT NULL AND activity_date IS NOT NULL").groupBy("customer_id", F.col("activity_date").alias("day"))
    daily = active.agg(F.max(F.col("source") == "event").alias("used"), F.max(F.col("source") == "transaction").alias("bought"))
    gap = F.date_diff("day", F.lag("day").over(Window.partitionBy("customer_id").orderBy("day")))
    dated = daily.withColumn("gap", gap).withColumn("as_of_date", F.explode(F.array(*dates)))
    ago = F.date_diff("as_of_date", "day")
    seen = dated.withColumn("ago", ago).where(F.col("ago") >= -days)
    past = F.col("ago") >= 0
    counted = [F.count_if(F.col("ago").between(start, end - 1)).alias(f"days_{start}_{end}") for start, end in LOOKBACKS]
    customers = seen.groupBy("customer_id", "as_of_date").agg(
        F.min(F.when(past, F.col("ago"))).alias("recency"),
        F.max("ago").alias("age"),
        F.count_if(past).alias("active_days"),
        F.coalesce(F.max(F.when(past, F.col("gap"))), F.lit(0)).alias("longest_gap"),
        F.count_if(past & F.col("bought")).alias("purchase_days"),
        F.count_if(F.col("used") & F.col("ago").between(0, 179)).alias("product_days"),
        F.coalesce(F.sum(F.when(past, F.exp(-F.col("ago") / FADING_DAYS))), F.lit(0.0)).alias("fading"),
        (~F.max(~past)).alias("lost"),
        *counted,
    )
    described = customers.where(F.col("recency") <= days)
    # Silence means more for a customer who used to come often: visits expected since the last one.
    rate = F.col("active_days") / (F.col("age") + 1)
    missed = F.col("recency") * rate
    logs = ["recency", "age", "longest_gap", "purchase_days", "product_days", "fading", *(f"days_{start}_{end}" for start, end in LOOKBACKS)]
    share = F.col("recency") / days
    values = {name: F.log1p(name) for name in logs} | {
        "share": share, "share_squared": share * share, "rate": F.log1p(rate * days), "missed": missed, "unmissed": F.exp(-missed)
    }
    inputs = described.select("as_of_date", "customer_id", "lost", *[v.cast("double").alias(f"x_{n}") for n, v in values.items()])
    assembled = VectorAssembler(inputCols=[f"x_{n}" for n in values], outputCol="features").transform(inputs)
    return assembled.select("as_of_date", "customer_id", "lost", "features")


def churn_probability(known: DataFrame, current: DataFrame) -> DataFrame:
    """Add ``churn_probability`` to the snapshot ``current``, learned from ``known``, an earlier one.

    ``known`` is read repeatedly and should be stored.  Without a single row in it
    nothing can be learned, and every probability is one half.
    """
    if known.isEmpty():
        return current.withColumn("churn_probability", F.lit(0.5))
    learner = LogisticRegression(labelCol="label", regParam=PENALTY, tol=TOLERANCE, family="binomial")
    model = learner.fit(known.select(F.col("lost").cast("double").alias("label"), "features"))
    # The model itself holds on to its session and cannot always be sent to tasks; its coefficients can.
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    products = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
    log_odds = F.aggregate(products, F.lit(float(model.intercept)), lambda total, part: total + part)
    return current.withColumn("churn_probability", 1 / (1 + F.exp(-log_odds)))

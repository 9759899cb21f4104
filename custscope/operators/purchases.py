"""What carts turn into, and which segment revenue came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custscope.functions.dates import month_start
from custscope.functions.rounding import round_ratio, to_cents


def cart_conversion(events: DataFrame, transactions: DataFrame, days: int = 7) -> DataFrame:
    """Cart days per month that a purchase by the same customer follows within ``days`` days.

    A cart day is a customer and date with an ``add_to_cart`` event; case and outer
    spaces of the event type do not matter.  A purchase has an amount above 0.
    Cart days whose window the transactions do not cover yet are left out.
    Returns ``month, cart_days, converted_days, conversion_pct,
    avg_days_to_purchase``.
    """
    kind = F.lower(F.trim("event_type"))
    carts = events.where((kind == "add_to_cart") & F.col("customer_id").isNotNull())
    carts = carts.select("customer_id", F.to_date("event_timestamp").alias("day"), F.lit(True).alias("cart")).distinct()
    last = F.broadcast(transactions.agg(F.max("transaction_date").alias("last_day")))  # one row
    bought = transactions.where("amount > 0 and customer_id is not null")
    bought = bought.select("customer_id", F.col("transaction_date").alias("day"), F.lit(False).alias("cart")).distinct()
    # One pass per customer: the first purchase on or after each cart day.
    ahead = Window.partitionBy("customer_id").orderBy(F.col("day").desc(), "cart").rowsBetween(Window.unboundedPreceding, 0)
    following = F.last(F.when(~F.col("cart"), F.col("day")), ignorenulls=True).over(ahead)
    wait = F.date_diff("next", "day")
    waited = carts.union(bought).withColumn("next", following).where("cart").select("day", F.when(wait <= days, wait).alias("wait"))
    complete = waited.join(last).where(F.date_diff("last_day", "day") >= days)
    months = complete.groupBy(month_start("day").alias("month")).agg(
        F.count("*").alias("cart_days"), F.count("wait").alias("converted_days"), F.avg("wait").alias("avg_days_to_purchase")
    )
    share = round_ratio(F.col("converted_days") * 100, F.col("cart_days"))
    return months.select("month", "cart_days", "converted_days", share.alias("conversion_pct"), "avg_days_to_purchase")


def last_changes(updates: DataFrame) -> DataFrame:
    """``customer_id`` and ``changes``, the time and segment of the customer's last change on each day.

    Purchases have dates only, so earlier changes of a day never decide, and a list
    is no longer than the number of days, however many changes a customer has.
    """
    last = F.max(F.struct("updated_at", "segment")).alias("change")
    daily = updates.groupBy("customer_id", F.to_date("updated_at").alias("day")).agg(last)
    return daily.groupBy("customer_id").agg(F.collect_list("change").alias("changes"))


def segment_revenue_at_purchase(customers: DataFrame, transactions: DataFrame, updates: DataFrame) -> DataFrame:
    """Monthly revenue by the segment that each customer held on the day of purchase.

    The latest change dated on or before the purchase decides, of changes at the
    same moment the greatest segment; without one, the hub's segment.  Returns
    ``month, segment, purchases, customers, revenue``; refunds count with their
    sign.
    """
    hub = customers.select("customer_id", "segment").join(last_changes(updates), "customer_id", "full")
    # A day's purchases share their segment, so a heavy customer meets its changes with one row a day.
    daily = transactions.groupBy("customer_id", "transaction_date").agg(F.count("*").alias("n"), F.sum(to_cents(F.col("amount"))).alias("amount"))
    sales = daily.join(hub, "customer_id", "left")
    due = F.array_max(F.filter("changes", lambda c: F.to_date(c.updated_at) <= F.col("transaction_date")))
    held = sales.withColumn("change", due).withColumn(
        "segment", F.when(F.col("change").isNotNull(), F.col("change.segment")).otherwise(F.col("segment"))
    )
    return held.groupBy(month_start("transaction_date").alias("month"), "segment").agg(
        F.sum("n").alias("purchases"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"),
    )

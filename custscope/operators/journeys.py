"""What leads to what: contacts before a purchase, the first weeks after signup, silence after a support contact.

All three look at a customer's days, not at single rows.  Days are made distinct
before anything is joined or ordered, so repeated deliveries change nothing and
the busiest customer has no more rows than the period has days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custscope.functions.dates import month_start
from custscope.functions.rounding import MONEY, round_ratio
from custscope.operators.activity import SOURCE_TAGS, reference_date_value, unified_activity
from custscope.operators.features import source_bit

#: Sources that count as contacts before a purchase.
TOUCHPOINTS = tuple(tag for tag in SOURCE_TAGS if tag != "transaction")
#: A purchase is split among one to four touchpoints; twelfths hold every share exactly.
SHARES = 12


def purchase_attribution(frame: DataFrame, days: int = 30) -> DataFrame:
    """Monthly revenue credited to the kinds of contact in the ``days`` days up to each purchase.

    ``frame`` is an activity frame.  A purchase's amount is split equally among the
    distinct sources, other than purchases, that its customer used in that time; one
    without any, or without a customer id, goes to ``none``.  Returns ``month,
    touchpoint, purchases, revenue``; a purchase counts under each of its touchpoints.
    """
    bought = F.col("source") == "transaction"
    daily = frame.groupBy("customer_id", "activity_date").agg(
        F.count_if(bought).alias("n"),
        F.coalesce(F.sum(F.when(bought, F.col("spend"))), F.lit(0)).cast(MONEY).alias("amount"),
        F.bit_or(F.when(~bought, source_bit(F.col("source")))).alias("used"),
    )
    day = F.unix_date("activity_date")
    # Rows of nobody are spread by date; they share no history.
    known = F.col("customer_id").isNotNull() & F.col("activity_date").isNotNull()
    recent = Window.partitionBy("customer_id", F.when(~known, day)).orderBy(day).rangeBetween(-days, 0)
    sales = daily.withColumn("used", F.when(known, F.bit_or("used").over(recent))).where("n > 0")
    found = F.array_compact(F.array(*[F.when(F.col("used").bitwiseAND(source_bit(F.lit(t))) != 0, F.lit(t)) for t in TOUCHPOINTS]))
    # The sums per month and set of contacts come first: at most sixteen rows a month are split.
    sets = sales.groupBy(month_start("activity_date").alias("month"), found.alias("found")).agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )
    credited = F.when(F.size("found") > 0, F.col("found")).otherwise(F.array(F.lit("none")))
    split = sets.withColumn("twelfths", F.lit(SHARES) / F.size(credited)).select("month", "n", "amount", "twelfths", F.explode(credited).alias("touchpoint"))
    revenue = F.sum(F.col("amount") * F.col("twelfths").cast("int")).cast("double") / SHARES
    return split.groupBy("month", "touchpoint").agg(F.sum("n").alias("purchases"), revenue.alias("revenue"))


def signup_activation(customers: DataFrame, activity: Mapping[str, DataFrame], days: int = 30) -> DataFrame:
    """New customers per signup month and channel who were active, filled a cart and bought within ``days`` days.

    Each stage counts by itself.  Customers whose first ``days`` days are not over yet,
    or who have no signup date, are left out.  Returns ``cohort_month,
    acquisition_channel, customers, active_customers, cart_customers,
    purchasing_customers, purchase_pct``.
    """
    timeline = unified_activity(activity)
    no = F.lit(False)
    carts = F.coalesce(F.lower(F.trim("event_type")) == "add_to_cart", no)
    events = activity["product_events"].select("customer_id", F.to_date("event_timestamp").alias("day"), carts.alias("cart"), no.alias("buy"))
    sales = activity["transactions"].select("customer_id", F.col("transaction_date").alias("day"), no.alias("cart"), F.coalesce(F.col("amount") > 0, no).alias("buy"))
    others = timeline.where(~F.col("source").isin("event", "transaction")).select("customer_id", F.col("activity_date").alias("day"), no.alias("cart"), no.alias("buy"))
    active = events.union(sales).union(others).groupBy("customer_id", "day").agg(F.max("cart").alias("cart"), F.max("buy").alias("buy"))

    ended = F.date_add("signup_date", days) <= reference_date_value(timeline)
    hub = customers.where(ended).select("customer_id", "signup_date", "acquisition_channel").distinct()
    in_window = (active.customer_id == hub.customer_id) & active.day.between(hub.signup_date, F.date_add(hub.signup_date, days))
    reached = hub.join(active, in_window, "left").groupBy(hub.customer_id, month_start("signup_date").alias("cohort_month"), "acquisition_channel")
    stages = reached.agg(F.max(F.col("day").isNotNull()).alias("active"), F.max("cart").alias("cart"), F.max("buy").alias("buy"))
    counts = stages.groupBy("cohort_month", "acquisition_channel").agg(
        F.count("*").alias("customers"),
        F.count_if("active").alias("active_customers"),
        F.count_if("cart").alias("cart_customers"),
        F.count_if("buy").alias("purchasing_customers"),
    )
    return counts.withColumn("purchase_pct", round_ratio(F.col("purchasing_customers") * 100, F.col("customers")))


def next_active_days(timeline: DataFrame) -> DataFrame:
    """``customer_id, day, next_day`` of every day on which a customer was active; null after the last one."""
    active = timeline.select("customer_id", F.col("activity_date").alias("day")).where("customer_id IS NOT NULL AND day IS NOT NULL").distinct()
    return active.withColumn("next_day", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))


def support_outcome_churn(customers: DataFrame, support: DataFrame, timeline: DataFrame, days: int = 90) -> DataFrame:
    """How many support contacts were followed by ``days`` silent days, by outcome and rating.

    Rows with the same id, customer and date are states of one contact, which is resolved
    if any of them is and has the best valid rating among them.  Contacts of unknown
    customers, and those whose ``days`` days are not over yet, are left out.  Returns
    ``resolved, csat_score, contacts, lost_contacts, lost_pct``.
    """
    over = F.date_diff(reference_date_value(timeline), "interaction_date") >= days
    known = support.where(over).join(customers.select("customer_id"), "customer_id", "left_semi")
    contacts = known.groupBy("customer_id", "interaction_date", "interaction_id").agg(
        _any(F.col("resolved") == 1).alias("resolved"),
        F.max(F.when(F.col("csat_score").between(1, 5), F.col("csat_score"))).alias("csat_score"),
    )
    # Contacts are activity themselves, so the day of each one is among the active days.
    daily = contacts.groupBy("customer_id", F.col("interaction_date").alias("day"), "resolved", "csat_score").agg(F.count("*").alias("n"))
    followed = daily.join(next_active_days(timeline), ["customer_id", "day"])
    lost = F.coalesce(F.date_diff("next_day", "day") > days, F.lit(True))
    counts = followed.groupBy("resolved", "csat_score").agg(
        F.sum("n").alias("contacts"), F.sum(F.when(lost, F.col("n")).otherwise(0)).alias("lost_contacts")
    )
    return counts.withColumn("lost_pct", round_ratio(F.col("lost_contacts") * 100, F.col("contacts")))


def _any(condition: Column) -> Column:
    return F.coalesce(F.max(condition), F.lit(False))

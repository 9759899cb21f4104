"""Segments held on the day of purchase."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from custscope.operators.purchases import last_changes, segment_revenue_at_purchase


def test_many_changes_of_one_customer_leave_one_a_day(spark):
    start = datetime(2025, 3, 1)
    rows = [(1, start + timedelta(minutes=i), f"s{i:04}") for i in range(2880)] + [(1, start + timedelta(minutes=2879), None)]
    updates = spark.createDataFrame(rows, "customer_id long, updated_at timestamp, segment string")
    (found,) = last_changes(updates).collect()
    assert sorted(change.segment for change in found.changes) == ["s1439", "s2879"]
    customers = spark.createDataFrame([(1, "hub")], "customer_id long, segment string")
    sales = [(1, date(2025, 2, 28), 1.0), (1, date(2025, 3, 1), 2.0), (1, date(2025, 3, 9), 4.0)]
    transactions = spark.createDataFrame(sales, "customer_id long, transaction_date date, amount double")
    revenue = segment_revenue_at_purchase(customers, transactions, updates).collect()
    assert {row.segment: row.revenue for row in revenue} == {"hub": 1.0, "s1439": 2.0, "s2879": 4.0}

"""Misspelt ids find their customer, repeated deliveries merge (all ids made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custscope.operators.curation import curated_frame, merged_rows, with_hub_id

DAY = dt.date(2025, 1, 5)


def test_like_ids_and_repeats(spark):
    hub = spark.createDataFrame([("0a1b2c3d",), ("Twin",), ("twin",), (" pad",)], "customer_id string")
    ids = [
        "0a1b2c3d",
        " 0A1B2C3D ",
        "0a1b2c3d-0000-4000-8000-000000000000",
        "Twin",
        "TWIN",  # two customers are alike: nobody's row
        "pad",
        "nobody",
        None,
    ]
    schema = "source string, row_id string, customer_id string, activity_date date, amount decimal(38,2)"
    rows = spark.createDataFrame([("event", "e1", i, DAY, None) for i in ids], schema)
    got = {r["customer_id"]: r["n_rows"] for r in merged_rows(with_hub_id(rows, hub)).collect()}
    assert got == {"0a1b2c3d": 3, "Twin": 1, " pad": 1, None: 3}


def test_a_repeated_delivery_changes_no_score(spark):
    schema = "source string, row_id string, customer_id string, activity_date date, amount decimal(38,2)"
    row, other = ("transaction", "t1", "0a1b2c3d", DAY, Decimal("9.50")), ("event", "e1", " 0A1B2C3D", DAY, None)
    hub = spark.createDataFrame([("0a1b2c3d",)], "customer_id string")
    frames = [
        curated_frame(merged_rows(with_hub_id(spark.createDataFrame(rows, schema), hub)))
        for rows in ([row, other], [row, other, row, other, other])
    ]
    assert sorted(frames[0].collect()) == sorted(frames[1].collect())
    assert sum(r["n_rows"] for r in frames[0].collect()) == 2

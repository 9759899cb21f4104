"""Keyed upsert against a brute-force merge."""

from __future__ import annotations

from custscope.operators.upsert import keyed_upsert
from custscope.sources.tables import load_tables


def test_upsert_matches_brute_force(spark, data_root):
    t = load_tables(spark, str(data_root / "odd"), ("crm_customers", "crm_customer_updates"))
    hub, changes = t["crm_customers"], t["crm_customer_updates"]
    got = {r["customer_id"]: tuple(r)[1:] for r in keyed_upsert(hub, changes).collect()}

    expected = {r["customer_id"]: tuple(r)[1:] for r in hub.collect()}
    latest: dict[str, list] = {}
    for r in changes.collect():
        best = latest.get(r["customer_id"])
        if best is None or r["updated_at"] > best[0]["updated_at"]:
            latest[r["customer_id"]] = [r]
        elif r["updated_at"] == best[0]["updated_at"]:
            best.append(r)
    assert set(got) == set(expected) | set(latest)
    for key, rows in latest.items():
        assert got[key] in [tuple(r)[1:5] for r in rows]
    for key in set(expected) - set(latest):
        assert got[key] == expected[key]

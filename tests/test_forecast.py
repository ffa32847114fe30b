"""The demand forecast against a brute-force computation over small rows."""

from __future__ import annotations

import datetime as dt

from partstock.plans.inventory import forecast_demand

D = dt.date


def test_forecast_matches_brute_force(spark):
    products = spark.createDataFrame([("P",), ("Q",), ("R",)], "part_no string")
    orders = spark.createDataFrame(
        [
            ("P", D(2025, 5, 5), None, 7, "ordered"),     # a Monday in the history window
            ("P", None, D(2025, 5, 12), 3, None),         # a Monday, estimate only
            ("P", D(2025, 5, 13), None, 4, "cancel"),     # not firm
            ("P", D(2024, 11, 1), None, 100, "ordered"),  # before the window
            ("P", D(2025, 6, 2), None, 5, "ordered"),     # in the horizon: known demand
            ("Q", D(2025, 5, 31), None, None, "Cancel"),  # firm, no quantity
            ("Z", D(2025, 5, 5), None, 9, "ordered"),     # not a master part
        ],
        "part_no string, actual_ship_date date, estimated_ship_date date, qty int, status string",
    )
    out = forecast_demand(products, orders, as_of="2025-06-16", history_days=182)
    rows = {(r.part_no, r.day): r for r in out.collect()}
    assert len(rows) == 3 * 181
    start = D(2025, 6, 1)
    window = [start - dt.timedelta(days=i) for i in range(1, 183)]
    mondays = sum(1 for d in window if d.weekday() == 0)
    assert rows[("P", D(2025, 6, 2))].forecast == (7 + 3) / mondays
    assert rows[("P", D(2025, 6, 2))].known_demand == 5
    assert rows[("P", D(2025, 6, 3))].forecast == 0.0
    assert rows[("Q", D(2025, 6, 7))].forecast == 0.0
    assert all(r.forecast == 0.0 and r.known_demand == 0 for (p, _), r in rows.items() if p == "R")

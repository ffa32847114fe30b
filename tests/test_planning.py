"""Planning queries against plain Python over the same loaded rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from partstock.functions.calendar import NON_FIRM_STATUSES
from partstock.plans import inventory, loads, planning
from support import assert_same_rows, duck


def test_proposals_cover_each_new_low(spark):
    day = dt.date(2025, 6, 1)
    report = spark.createDataFrame([("p", day + dt.timedelta(i), b) for i, b in enumerate((5, -3, -1, -7))], "part_no string, day date, balance long")
    products = spark.createDataFrame([("p", 20)], "part_no string, lead_time int")
    got = planning.proposals(report, products, "2025-06-16").orderBy("need_day").collect()
    assert [(r.need_day.day, r.qty, r.order_by, r.overdue) for r in got] == [
        (2, 3, dt.date(2025, 5, 13), True), (4, 4, dt.date(2025, 5, 15), True)]


def test_proposed_quantities_lift_the_lowest_balance_to_zero(spark, sf001):
    lowest = defaultdict(int)
    for r in inventory.report_frame(spark, sf001).collect():
        lowest[r.part_no] = min(lowest[r.part_no], r.balance)
    bought = defaultdict(int)
    for r in planning.purchase_proposals(spark, sf001).collect():
        bought[r.part_no] += r.qty
    assert bought == {p: -b for p, b in lowest.items() if b < 0}


def test_promise_dates(spark, sf001):
    """Served in order of ship day, each line gets the first day that covers it."""
    feeds = {r.part_no: r.reported_part for r in inventory.part_resolution(spark, sf001).collect() if r.reported_part}
    first, last = dt.date(2025, 6, 1), dt.date(2025, 11, 28)
    supply = defaultdict(lambda: [0] * 181)
    for r in inventory.opening_balances(spark, sf001).collect():
        if r.part_no in feeds:
            supply[feeds[r.part_no]] = [x + r.opening for x in supply[feeds[r.part_no]]]
    for r in loads.shipment_load(spark, sf001).collect():
        if r.part_no in feeds and r.eta and first <= r.eta <= last:
            at = (r.eta - first).days
            supply[feeds[r.part_no]] = [x + r.qty * (k >= at) for k, x in enumerate(supply[feeds[r.part_no]])]
    lines = defaultdict(list)
    for r in loads.order_load(spark, sf001).collect():
        day = r.actual_ship_date or r.estimated_ship_date
        if r.part_no in feeds and r.status not in NON_FIRM_STATUSES and day and first <= day <= last:
            lines[feeds[r.part_no]].append((day, r.order_line_id, r.qty, r.actual_ship_date))
    want = set()
    for part, found in lines.items():
        need = 0
        for day, line, qty, shipped in sorted(found, key=lambda x: x[:2]):
            need += qty or 0
            if shipped is None:
                fits = [k for k in range((day - first).days, 181) if supply[part][k] >= need]
                promise = first + dt.timedelta(fits[0]) if fits else None
                want.add((line, part, day, qty, promise, (promise - day).days if fits else None))
    assert want and set(map(tuple, planning.order_promise_dates(spark, sf001).collect())) == want


def test_outlook_changes(spark, sf001):
    assert planning.outlook_changes(spark, sf001, known_at="2100-01-01 00:00:00").isEmpty()
    after = defaultdict(lambda: [0, 0, None])
    for r in inventory.inventory_projection(spark, sf001).collect():
        a = after[r.part_no]
        a[0], a[1], a[2] = a[0] + r.receipts, a[1] + r.demand, r.balance if a[2] is None else min(a[2], r.balance)
    got = planning.outlook_changes(spark, sf001).collect()
    assert got and all([r.receipts_after, r.demand_after, r.lowest_after] == after[r.part_no] for r in got)


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_supply_allocation(spark, request, tables):
    d = request.getfixturevalue(tables)
    assert_same_rows(planning.supply_allocation(spark, d), duck(d), planning.SUPPLY_ALLOCATION_SQL)


def test_allocation_of_owed_stock_and_much_ordered_parts(spark, monkeypatch):
    """Unit by unit against a plain queue."""
    monkeypatch.setattr(planning, "STRETCH", 3)
    rng, day = random.Random(2), dt.date(2025, 6, 1)
    parts = [("p", -5), ("q", 40), ("r", None), ("s", 0)]
    lines = [(rng.choice("pqrs"), day + dt.timedelta(rng.randrange(20)), k, f"c{k}", rng.choice((None, 0, -2, 1, 2, 30))) for k in range(200)]
    ships = [(rng.choice("pqr"), f"k{k:03}", day + dt.timedelta(rng.randrange(20)), rng.choice((None, 0, 1, 5, 90))) for k in range(40)]
    want = defaultdict(int)
    for part, opening in parts:
        supply = ["stock"] * max(0, opening or 0) + [(key, eta) for eta, key, n in sorted((e, k, n) for p, k, e, n in ships if p == part and (n or 0) > 0) for _ in range(n)]
        supply = supply[max(0, -(opening or 0)):]
        for ship_day, line, n in sorted((d, k, n) for p, d, k, _, n in lines if p == part and (n or 0) > 0):
            for _ in range(n):
                source = supply.pop(0) if supply else "none"
                want[line, part, source if isinstance(source, str) else source[0], None if source == "none" else 0 if source == "stock" else max(0, (source[1] - ship_day).days)] += 1
    got = planning.allocations(
        spark.createDataFrame(lines, "part_no string, ship_day date, order_line_id long, customer_code string, qty int"),
        spark.createDataFrame(ships, "part_no string, shipment_key string, eta date, qty int"),
        spark.createDataFrame([(p, n or 0) for p, n in parts], "part_no string, opening long")).collect()
    assert {(r.order_line_id, r.part_no, r.shipment_key or r.source, r.days_late): r.qty for r in got} == want and len(got) == len(want)

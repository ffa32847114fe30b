"""Plan shape of the projection and the report: vectorised Python only, per-part windows only."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from partstock.operators import inventory as inv
from partstock.operators.loading import ORDER_DATE_COLUMNS
from partstock.plans import inventory, loads, published


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def _windows(plan: str) -> list[str]:
    return [line for line in plan.split("\n") if re.search(r"\bWindow \[", line)]


def test_projection_plan(spark, sf001):
    plan = _plan(inventory.inventory_projection(spark, sf001))
    assert "BatchEvalPython" not in plan
    windows = _windows(plan)
    assert len(windows) == 1 and "windowspecdefinition(part_no" in windows[0]


def test_report_plan(spark, sf001):
    plan = _plan(inventory.report_frame(spark, sf001))
    assert "BatchEvalPython" not in plan
    assert all("windowspecdefinition(part_no" in w for w in _windows(plan))


def test_projection_reads_no_ids(spark, sf001):
    physical = inventory.inventory_projection(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "_block" not in physical


def _wide_shuffles(df) -> int:
    """Executed exchanges that carry most of the order sheet's columns."""
    df.write.format("noop").mode("overwrite").save()
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    ids = {m for line in plan.split("\n") if re.search(r"(?<!Reused)Exchange hashpartitioning\(_src_file", line)
           for m in re.findall(r"plan_id=(\d+)", line)}
    return len(ids)


def test_orders_are_shuffled_only_for_their_ids(spark, sf001):
    assert _wide_shuffles(loads.order_lines(spark, sf001)) == 0
    assert _wide_shuffles(loads.order_load(spark, sf001)) == 1


def test_date_cells_are_parsed_once_in_each_pass(spark, sf001):
    whole = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(whole)
    spark.conf.set(whole, "1000")
    try:
        # One pass counts the accepted lines of each block, the other types the lines.
        parsed = _plan(loads.order_load(spark, sf001)).count("gettimestamp(")
    finally:
        spark.conf.set(whole, before)
    assert parsed == 2 * len(ORDER_DATE_COLUMNS)


def test_matrix_holds_the_report(spark, sf001):
    matrix = inventory.inventory_matrix(spark, sf001)
    assert matrix.columns[:3] == ["model", "part_no", "2025-06-01"] and len(matrix.columns) == 183
    cells = {(r.part_no, day): (r.model, r[day]) for r in matrix.collect() for day in matrix.columns[2:]}
    report = inventory.report_frame(spark, sf001).collect()
    assert cells == {(r.part_no, str(r.day)): (r.model, r.balance) for r in report} and len(cells) == len(report)


def test_days_without_movements_are_left_out_until_the_end(spark):
    first = dt.date(2025, 6, 1)
    parts = spark.createDataFrame([("p", 5), ("q", 0)], "part_no string, opening long")
    moves = spark.createDataFrame(
        [("p", first, 1, 0), ("p", first + dt.timedelta(9), 0, 8), ("unknown", first, 1, 1), ("q", first - dt.timedelta(1), 1, 0)],
        "part_no string, day date, receipts long, demand long")
    changes = inv.project(parts, moves, "2025-06-16", daily=False)
    assert sorted((r.part_no, r.day.day, (r.until - r.day).days, r.balance) for r in changes.collect()) == [
        ("p", 1, 9, 6), ("p", 10, 172, -2), ("q", 1, 181, 0)]
    days = inv.every_day(changes).filter("part_no = 'p'").orderBy("day").collect()
    assert [(r.receipts, r.demand, r.balance) for r in days] == [(1, 0, 6), *[(0, 0, 6)] * 8, (0, 8, -2), *[(0, 0, -2)] * 171]


@pytest.mark.parametrize("query", [
    inventory.month_end_positions,
    inventory.stock_value_month_end,
    inventory.report_display_text,
    published.loaded_projection,
])
def test_rows_of_every_day_are_not_held_in_memory(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    after, found, _ = plan.partition("Generate explode(sequence(0")
    assert found and "Window" not in after and "Aggregate" not in after

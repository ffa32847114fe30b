"""The backtest against forecasts that are really made at each date, and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partstock.plans import backtest as B
from partstock.plans.inventory import daily_demand, demand_forecast
from partstock.plans.loads import order_lines, product_load

D = dt.date


def test_backtest_equals_forecasts_made_at_each_date(spark, sf001):
    dates, today = (D(2025, 2, 1), D(2025, 4, 17)), D(2025, 6, 16)
    got = {(r.as_of, r.part_no): r for r in B.forecast_backtest(spark, sf001, dates, today).collect()}
    assert len(got) == len(dates) * product_load(spark, sf001).count()
    for date in dates:
        scored = (F.col("day") > F.lit(date)) & (F.col("day") < F.lit(today))
        made = demand_forecast(spark, sf001, date).filter(scored).groupBy("part_no").agg(F.sum("known_demand").alias("known"), F.sum("forecast").alias("expected"))
        actual = dict(daily_demand(spark, sf001, date).filter(scored).groupBy("part_no").agg(F.sum("qty")).collect())
        for r in made.collect():
            row = got[date, r.part_no]
            assert (row.known, row.actual) == (r.known, actual.get(r.part_no, 0))
            assert row.expected == pytest.approx(r.expected)
    assert any(r.actual > r.known for r in got.values()) and any(r.expected for r in got.values())


def test_later_orders_change_only_what_was_actual(spark, odd):
    products, orders = product_load(spark, odd), order_lines(spark, odd)
    forecast = lambda lines: {(r.as_of, r.part_no): (r.known, round(r.expected, 6)) for r in B.backtest(products, lines, ("2025-04-01",)).collect()}
    assert forecast(orders) == forecast(orders.filter("order_date IS NULL OR order_date <= DATE'2025-04-01'"))


def test_empty_orders_and_dates_without_scored_days(spark):
    products = spark.createDataFrame([("P",), ("Q",)], "part_no string")
    orders = spark.createDataFrame([("P", D(2025, 6, 20), None, 4, None, None)],
                                   "part_no string, actual_ship_date date, estimated_ship_date date, qty int, status string, order_date date")
    for lines, dates in ((orders.limit(0), B.DATES), (orders, ("2025-06-16", "2025-07-01"))):
        rows = B.backtest(products, lines, dates).collect()
        assert len(rows) == 2 * len(dates) and all((r.known, r.expected, r.actual) == (0, 0.0, 0) for r in rows)

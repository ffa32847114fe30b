"""Reports, exports and redefinitions of published tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from partstock.plans import exports, inventory, loads, published, redefinition, refresh
from partstock.sources import sheets as S
from partstock.sources.store import TableSet
from support import assert_same_rows, duck


@pytest.fixture(scope="module")
def out(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.refresh_all(spark, sf001, folder)
    return folder


def test_reports_from_tables_equal_those_from_sheets(spark, sf001, out):
    tables = published.loaded(spark, out)
    projected = published.projection(tables)
    assert sorted(map(tuple, projected.collect())) == sorted(map(tuple, inventory.inventory_projection(spark, sf001).collect()))
    report = published.report(tables, S.read_aliases(spark, sf001), S.read_excluded(spark, sf001)).drop("_pos")
    key = lambda r: (r.part_no, r.day)
    assert sorted(report.collect(), key=key) == sorted(inventory.report_frame(spark, sf001).collect(), key=key)
    for df in (projected, report):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan
        orders = next(line for line in plan.split("\n") if "ReadSchema" in line and "actual_ship_date" in line)
        assert "contact_notes" not in orders.split("ReadSchema")[1]


def test_a_report_keeps_to_its_snapshot(spark, sf001, out):
    tables = published.loaded(spark, out)
    before = published.projection(tables).count()
    other = TableSet(spark, refresh.tables_root(spark, out))
    empty = other.new_run()
    loads.product_load(spark, sf001).limit(0).write.parquet(empty)
    kept = other.current()["products"]
    other.publish({"products": empty})
    assert published.projection(tables).count() == before and published.projection(published.loaded(spark, out)).count() == 0
    other.publish({"products": kept})


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_loaded_view_export(spark, request, tables):
    folder, d = tempfile.mkdtemp(prefix="run-", dir="/tmp"), request.getfixturevalue(tables)
    got = exports.loaded_view_export(spark, d, output_dir=folder)
    assert_same_rows(got, duck(d), exports.LOADED_VIEW_EXPORT_SQL)
    name, = os.listdir(f"{folder}/exports")
    assert name.startswith("order_summary_20") and spark.read.csv(f"{folder}/exports/{name}", header=True, multiLine=True).columns == got.columns


def test_stored_views_outlast_a_refresh(spark, sf001, out):
    tables = TableSet(spark, refresh.tables_root(spark, out))
    tables.publish({}, views={"open_parts": "SELECT DISTINCT part_no, '2025-03-04' AS order_date FROM {orders}"})
    refresh.refresh_selected(spark, sf001, ("orders",), out)
    rows = exports.export_view(spark, "open_parts", out).collect()
    assert {r.part_no for r in rows} == {r.part_no for r in loads.order_lines(spark, sf001).select("part_no").collect()}
    assert {str(r.order_date) for r in rows} == {"2025-03-04"}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_table_redefinition(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = redefinition.table_redefinition(spark, d, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert got.columns == ["run", *redefinition.WIDE.names]
    assert_same_rows(got, duck(d), redefinition.TABLE_REDEFINITION_SQL)


def test_fractions_round_away_from_zero(spark):
    from partstock.operators.loading import product_units

    prices = {"1.005": "1.01", "-1.005": "-1.01", "24": "24.00", "1.0049999999999999": "1.00", "9999999999999.994": "9999999999999.99", "9999999999999.995": None, "1,0": None}
    rows = [("f", k, None, f"p{k}", price) for k, price in enumerate(prices)]
    sheet = spark.createDataFrame(rows, "_src_file string, _src_row long, _src_time timestamp_ntz, part_no string, unit_price string")
    for c in S.PRODUCT_SHEET.columns:
        sheet = sheet if c in sheet.columns else sheet.selectExpr("*", f"CAST(NULL AS STRING) AS {c}")
    units = {r._src_row: r for r in product_units(sheet, decimals=redefinition.DECIMALS).collect()}
    assert [units[k].unit_price and str(units[k].unit_price) for k in range(len(prices))] == list(prices.values())
    assert [units[k].reason for k in range(len(prices))] == [None] * 5 + ["bad_type"] * 2

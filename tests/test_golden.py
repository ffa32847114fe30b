"""Hand-worked cases built from small rows, odd rows included.

A quantity of 999 marks a row that must have no effect.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partstock.functions import calendar as cal
from partstock.functions import parse
from partstock.operators import inventory as inv
from partstock.operators import loading as L
from partstock.operators import reporting as rep
from partstock.operators import rows as R
from partstock.sources.sheets import INSTALLER_SHEET, ORDER_SHEET, PRODUCT_SHEET, SHIPMENT_SHEET

D = dt.date
T0 = dt.datetime(2025, 1, 1, 9, 0, 0)


def sheet(spark, spec, rows):
    """Sheet rows given as dicts of cells; unnamed cells are NULL."""
    data = [
        (r.get("_src_file", "book.xlsx"), r["_src_row"], T0, *[r.get(c) for c in spec.columns]) for r in rows
    ]
    return spark.createDataFrame(data, spec.schema)


# ------------------------------------------------------------- report case


@pytest.fixture(scope="module")
def report_case(spark):
    products = spark.createDataFrame(
        [
            ("A", 100, "MA", "m.xlsx", 2),
            ("A(free)", 5, "MAF", "m.xlsx", 3),
            ("B", None, "MB", "m.xlsx", 4),
            ("C(free)", 7, "MC", "m.xlsx", 5),
            ("D", 3, "MD", "m.xlsx", 6),
            ("X", 50, "MX", "m.xlsx", 7),
        ],
        "part_no string, opening_stock int, model string, _src_file string, _src_row long",
    )
    aliases = spark.createDataFrame([("A(free)", "A"), ("C(free)", "C"), ("E(free)", "A")], "alias string, part_no string")
    excluded = spark.createDataFrame([("X",)], "part_no string")
    shipments = spark.createDataFrame(
        [
            ("A", D(2024, 12, 31), 999, None),
            ("A", D(2025, 1, 1), 10, None),
            ("A", D(2025, 1, 3), 20, "cancel"),
            ("B", D(2025, 6, 30), 4, None),
            ("B", D(2025, 7, 1), 999, None),
            ("B", None, 999, None),
            ("Z", D(2025, 1, 2), 999, None),
            ("E(free)", D(2025, 1, 2), 999, None),
        ],
        "part_no string, eta date, qty int, status string",
    )
    orders = spark.createDataFrame(
        [
            ("A", D(2025, 1, 2), D(2025, 1, 10), 30, "ordered"),
            ("A(free)", None, D(2025, 1, 2), 8, None),
            ("A", None, D(2025, 1, 2), 999, "cancel"),
            ("B", None, D(2025, 1, 31), 6, "Cancel"),
            ("A", D(2024, 12, 30), D(2025, 1, 5), 999, "ordered"),
            ("A", None, None, 999, "ordered"),
            ("C(free)", None, D(2025, 1, 3), None, "ordered"),
        ],
        "part_no string, actual_ship_date date, estimated_ship_date date, qty int, status string",
    )
    return products, shipments, orders, aliases, excluded


def test_inventory_report_golden(report_case):
    out = rep.report(*report_case, as_of="2025-01-15")
    rows = {(r.part_no, r.day): r for r in out.collect()}
    assert len(rows) == 4 * 181 and out.count() == 724
    want = {
        "A": ("MA", [115, 77, 97, 97, 97, 97, 97]),
        "B": ("MB", [0, 0, 0, 0, -6, -6, -2]),
        "C": (None, [7] * 7),
        "D": ("MD", [3] * 7),
    }
    days = [D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 30), D(2025, 1, 31), D(2025, 6, 29), D(2025, 6, 30)]
    for part, (model, balances) in want.items():
        for day, bal in zip(days, balances):
            r = rows[(part, day)]
            assert (r.model, r.balance) == (model, bal), (part, day)
    assert rows[("B", D(2025, 1, 31))].flag == "negative_month_end"
    assert rows[("B", D(2025, 2, 1))].flag == "negative"
    assert rows[("D", D(2025, 1, 31))].flag == "month_end"
    assert rows[("D", D(2025, 1, 30))].flag == "plain"


def test_projection_laws(report_case):
    products, shipments, orders, _, _ = report_case
    p = inv.projection(products, shipments, orders, as_of="2025-01-15")
    assert p.count() == 6 * 181
    last = {r.part_no: r.balance for r in p.filter(F.col("day") == D(2025, 6, 30)).collect()}
    sums = {
        r.part_no: (r.r, r.d)
        for r in p.groupBy("part_no").agg(F.sum("receipts").alias("r"), F.sum("demand").alias("d")).collect()
    }
    opening = {r.part_no: r.opening_stock or 0 for r in products.collect()}
    for part, bal in last.items():
        assert bal == opening[part] + sums[part][0] - sums[part][1]
    assert last["A"] == 100 + 10 + 20 - 30 and last["A(free)"] == 5 - 8


def test_projection_independent_of_partitioning(report_case):
    products, shipments, orders, _, _ = report_case
    base = sorted(inv.projection(products, shipments, orders, "2025-01-15").collect())
    spread = sorted(
        inv.projection(products.repartition(5), shipments.repartition(7), orders.repartition(3), "2025-01-15").collect()
    )
    assert base == spread


def test_aliasing_preserves_totals(report_case):
    products, shipments, orders, aliases, excluded = report_case
    p = inv.projection(products, shipments, orders, as_of="2025-01-15")
    r = rep.report(products, shipments, orders, aliases, excluded, as_of="2025-01-15")
    total_p = p.filter(F.col("part_no") != "X").agg(F.sum("balance")).first()[0]
    assert r.agg(F.sum("balance")).first()[0] == total_p


def test_positions_follow_master_order(spark, report_case):
    products, _, _, aliases, excluded = report_case
    pos = dict(rep.positions(rep.resolve_parts(products, aliases, excluded)).collect())
    assert pos == {"A": 1, "B": 2, "C": 3, "D": 4}


def test_excluded_main_part_keeps_its_variants(spark):
    products = spark.createDataFrame(
        [("M", 10, "x", "f", 1), ("M(free)", 4, "y", "f", 2)],
        "part_no string, opening_stock int, model string, _src_file string, _src_row long",
    )
    aliases = spark.createDataFrame([("M(free)", "M")], "alias string, part_no string")
    excluded = spark.createDataFrame([("M",)], "part_no string")
    empty_s = spark.createDataFrame([], "part_no string, eta date, qty int, status string")
    empty_o = spark.createDataFrame(
        [], "part_no string, actual_ship_date date, estimated_ship_date date, qty int, status string"
    )
    r = rep.report(products, empty_s, empty_o, aliases, excluded, as_of="2025-01-15")
    assert {(x.part_no, x.balance, x.model) for x in r.collect()} == {("M", 4, "x")}


# ------------------------------------------------------------ shipments


def test_shipment_merge_golden(spark):
    rows = [
        {"_src_row": 1, "part_no": "A-1 ", "eta": "2025-01-03", "qty": "10"},
        {"_src_row": 2, "part_no": "A-1", "eta": "2025/1/3", "qty": "5", "po_no": "PO2"},
        {"_src_row": 3, "part_no": "Ａ－１", "eta": "2025-01-03 00:00:00", "qty": "2", "po_no": "PO3"},
        {"_src_row": 4, "part_no": "B", "eta": "2025-02-01", "qty": "abc", "po_no": "PO4", "eta_year": "FY24"},
        {"_src_row": 5, "part_no": "B", "eta": "TBD", "qty": "7", "po_no": "PO5"},
    ]
    units = L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows))
    got = {r.shipment_key: (r.qty, r.po_no, r.eta_year, r.reason, r._src_row) for r in units.collect()}
    assert got == {
        "A-12025-01-03": (17, "PO2", "2025", None, 1),
        "B2025-02-01": (0, "PO4", "FY24", None, 4),
        "BNaT": (7, "PO5", None, None, 5),
    }


def test_shipment_copies_count_twice_and_fractions_truncate(spark):
    rows = [
        {"_src_row": 1, "part_no": "P", "eta": "2025-03-01", "qty": "1.6"},
        {"_src_row": 1, "part_no": "P", "eta": "2025-03-01", "qty": "1.6"},
        {"_src_row": 2, "part_no": "P", "eta": "2025-03-01", "qty": "-0.1", "status": "cancel"},
        {"_src_row": 3, "part_no": "Q", "eta": "2025-03-01", "qty": "-2.5"},
    ]
    got = {r.shipment_key: r.qty for r in L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows)).collect()}
    assert got == {"P2025-03-01": 3, "Q2025-03-01": -2}


def test_shipment_group_with_long_text_is_rejected(spark):
    rows = [
        {"_src_row": 1, "part_no": "P", "eta": "2025-03-01", "qty": "1"},
        {"_src_row": 2, "part_no": "P", "eta": "2025-03-01", "qty": "1", "item": "x" * 256},
    ]
    units = L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows)).collect()
    assert [(u.shipment_key, u.reason, u._src_row) for u in units] == [("P2025-03-01", "too_long", 1)]


def test_only_kept_shipment_texts_count(spark):
    rows = [
        {"_src_row": 1, "part_no": "P", "eta": "2025-03-01", "qty": "1", "item": "short"},
        {"_src_row": 2, "part_no": "P", "eta": "2025-03-01", "qty": "1", "item": "x" * 256},
    ]
    units = L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows)).collect()
    assert [(u.item, u.qty, u.reason) for u in units] == [("short", 2, None)]


def test_no_quantity_stops_a_load_or_is_lost(spark):
    given = {"A": ["9" * 30], "B": ["9" * 28] * 2, "C": ["0.99999999999"], "D": ["2147483648"], "E": ["2147483647.9"], "F": ["1" + "0" * 19] * 30, "G": ["junk"],
             "H": ["0.5000000000000000000", "0.4999999999999999999"]}
    rows = [{"_src_row": k, "part_no": p, "qty": q} for p, qs in given.items() for k, q in enumerate(qs)]
    units = {u.part_no: (u.qty, u.reason) for u in L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows)).collect()}
    bad = (None, "bad_type")
    assert units == {"A": bad, "B": bad, "C": (0, None), "D": bad, "E": (2147483647, None), "F": bad, "G": (0, None), "H": (0, None)}


def test_model_of_a_part_that_is_an_alias_itself(spark):
    products = spark.createDataFrame([("A", 1, "MA", "m", 2), ("B", 2, "MB", "m", 3), ("C", 4, "MC", "m", 4)],
                                     "part_no string, opening_stock int, model string, _src_file string, _src_row long")
    aliases = spark.createDataFrame([("A", "B"), ("B", "C")], "alias string, part_no string")
    parts = rep.reported_parts(rep.resolve_parts(products, aliases, spark.createDataFrame([], "part_no string")))
    assert {(r.part_no, r.opening, r.model) for r in parts.collect()} == {("B", 1, "MB"), ("C", 6, "MC")}


def test_first_non_null_mixes_rows(spark):
    rows = [
        {"_src_file": "b.xlsx", "_src_row": 1, "part_no": "P", "eta": "2025-03-01", "item": "late file"},
        {"_src_file": "a.xlsx", "_src_row": 9, "part_no": "P", "eta": "2025-03-01", "status": "Arrived"},
        {"_src_file": "a.xlsx", "_src_row": 10, "part_no": "P", "eta": "2025-03-01", "item": "early file"},
    ]
    u = L.shipment_units(sheet(spark, SHIPMENT_SHEET, rows)).first()
    assert (u.item, u.status, u._src_file, u._src_row) == ("early file", "Arrived", "a.xlsx", 9)


# ------------------------------------------------------------- keys


def test_product_key_case(spark):
    rows = [
        {"_src_row": 2, "part_no": "N1", "unit_price": "abc"},
        {"_src_row": 3, "part_no": "N1", "unit_price": "10"},
        {"_src_row": 4, "part_no": "Ｎ１", "unit_price": "20"},
        {"_src_row": 5, "part_no": None, "unit_price": "30"},
        {"_src_row": 6, "part_no": "x" * 256, "unit_price": "40"},
        {"_src_row": 7, "part_no": "  ", "unit_price": "50"},
    ]
    units = L.product_units(sheet(spark, PRODUCT_SHEET, rows))
    got = sorted((r._src_row, r.reason, r.unit_price) for r in units.collect())
    assert got == [
        (2, "bad_type", None),
        (3, None, 10),
        (4, "duplicate_key", 20),
        (5, "null_key", 30),
        (6, "too_long", 40),
        (7, "null_key", 50),
    ]


def test_product_copies_second_is_duplicate(spark):
    rows = [{"_src_row": 2, "part_no": "K", "opening_stock": "5"}] * 3
    units = L.product_units(sheet(spark, PRODUCT_SHEET, rows)).collect()
    assert sorted(str(u.reason) for u in units) == ["None", "duplicate_key", "duplicate_key"]


def test_installer_keys(spark):
    rows = [
        {"_src_row": 2, "installer": "東電設", "customer_code": "0001"},
        {"_src_row": 3, "installer": "東電設　", "customer_code": "0002"},
        {"_src_row": 4, "installer": None, "customer_code": "0003"},
    ]
    got = sorted((r._src_row, r.reason) for r in L.installer_units(sheet(spark, INSTALLER_SHEET, rows)).collect())
    assert got == [(2, None), (3, "duplicate_key"), (4, "null_key")]


def test_order_ids_dense_in_source_order_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_ROWS", 2)
    rows = []
    for f, n in (("b.xlsx", 5), ("a.xlsx", 6)):
        for i in range(2, 2 + n):
            rows.append({"_src_file": f, "_src_row": i, "part_no": f"{f}{i}", "qty": "1"})
    rows.append({"_src_file": "a.xlsx", "_src_row": 3, "part_no": "a.xlsx3", "qty": "1"})  # a copy
    rows.append({"_src_file": "a.xlsx", "_src_row": 5, "part_no": "bad", "qty": "1.5"})  # replaces row 5
    rows = [r for r in rows if not (r["_src_file"] == "a.xlsx" and r["_src_row"] == 5 and r["part_no"] != "bad")]
    units = L.order_units(sheet(spark, ORDER_SHEET, rows).repartition(4))
    got = sorted((r._src_file, r._src_row, r.order_line_id, r.reason) for r in units.collect())
    accepted = [g for g in got if g[3] is None]
    assert [g[2] for g in accepted] == list(range(1, len(accepted) + 1))
    assert ("a.xlsx", 5, None, "bad_type") in got
    assert [g[2] for g in got if g[:2] == ("a.xlsx", 3)] == [2, 3]


def test_order_reason_precedence(spark):
    rows = [
        {"_src_row": 2, "qty": "x", "site_name": "s" * 300},
        {"_src_row": 3, "qty": "x"},
        {"_src_row": 4, "order_date": "2025-02-30"},
        {"_src_row": 5, "order_date": "２０２５／３／４", "qty": "+7"},
    ]
    got = sorted((r._src_row, r.reason, r.order_date, r.qty) for r in L.order_units(sheet(spark, ORDER_SHEET, rows)).collect())
    assert got == [(2, "too_long", None, None), (3, "bad_type", None, None), (4, "bad_type", None, None),
                   (5, None, D(2025, 3, 4), 7)]


# ------------------------------------------------------------- scalars


@pytest.mark.parametrize(
    "raw,want",
    [
        ("2025/1/2", D(2025, 1, 2)),
        ("2025-02-30", None),
        ("TBD", None),
        ("2025-03-04 14:05:09", D(2025, 3, 4)),
        ("2025年3月4日", None),
        ("2025-3/4", None),
        ("2024/2/29", D(2024, 2, 29)),
        (None, None),
    ],
)
def test_date_rule(spark, raw, want):
    assert spark.createDataFrame([(raw,)], "v string").select(parse.parse_date("v")).first()[0] == want


@pytest.mark.parametrize(
    "raw,number,integer",
    [("12", 12.0, 12), ("3.7", 3.7, None), ("1,000", None, None), ("NaN", None, None), ("-4", -4.0, -4),
     ("99999999999", 99999999999.0, None), ("10個", None, None)],
)
def test_number_rules(spark, raw, number, integer):
    df = spark.createDataFrame([(raw,)], "v string")
    assert df.select(parse.parse_number("v"), parse.parse_int("v")).first() == (number, integer)


@pytest.mark.parametrize("raw,want", [("12800", 12800), ("12,800", 12800), ("¥12,800", 12800), ("¥¥1", None), ("1.5", None)])
def test_price_rule(spark, raw, want):
    assert spark.createDataFrame([(raw,)], "v string").select(parse.parse_price("v")).first()[0] == want


@pytest.mark.parametrize(
    "as_of,end,month_ends",
    [("2025-01-15", D(2025, 6, 30), 6), ("2024-01-15", D(2024, 6, 29), 5), ("2025-03-09", D(2025, 8, 28), 5)],
)
def test_horizon(as_of, end, month_ends):
    start, last = cal.horizon(as_of)
    assert start.day == 1 and last == end and (last - start).days == 180
    assert len(cal.month_ends(as_of)) == month_ends


def test_product_key_collation(spark):
    rows = [
        {"_src_row": 2, "part_no": "ab-1"},
        {"_src_row": 3, "part_no": "AB-1"},
        {"_src_row": 4, "part_no": "AB-2"},
    ]
    exact = sorted((r._src_row, r.reason) for r in L.product_units(sheet(spark, PRODUCT_SHEET, rows)).collect())
    assert exact == [(2, None), (3, None), (4, None)]
    folded = L.product_units(sheet(spark, PRODUCT_SHEET, rows), collation="UTF8_LCASE_RTRIM")
    assert sorted((r._src_row, r.reason) for r in folded.collect()) == [(2, None), (3, "duplicate_key"), (4, None)]

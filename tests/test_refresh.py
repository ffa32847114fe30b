"""Refresh jobs: published tables equal the loads, partial refreshes leave others alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from partstock.plans import loads, refresh
from partstock.sources import workbook
from partstock.sources.store import TableSet
from support import data_root


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_refresh_publishes_all_or_keeps_previous(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    audit = refresh.refresh_all(spark, d, out)
    assert rows(audit) == rows(loads.load_audit(spark, d))
    assert rows(refresh.published_table(spark, "installers", out)) == rows(loads.installer_load(spark, d))
    assert rows(refresh.published_table(spark, "products", out)) == rows(loads.product_load(spark, d))
    assert rows(refresh.published_table(spark, "orders", out)) == rows(loads.order_load(spark, d))
    assert rows(refresh.published_table(spark, "shipments", out)) == rows(loads.shipment_load(spark, d))
    assert rows(refresh.published_rejects(spark, out)) == rows(loads.load_rejects(spark, d))

    ts = TableSet(spark, refresh.tables_root(spark, out))
    before = ts.current()
    refresh.refresh_selected(spark, d, ("products",), out)
    after = ts.current()
    assert after["orders"] == before["orders"] and after["shipments"] == before["shipments"]
    assert after["products"] != before["products"]
    assert rows(refresh.published_table(spark, "products", out)) == rows(loads.product_load(spark, d))

    with pytest.raises(Exception):
        refresh.refresh_all(spark, os.path.join(out, "no-such-folder"), out)
    assert ts.current() == after


def test_rerun_gives_same_tables(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    refresh.refresh_all(spark, d, out)
    first = rows(refresh.published_table(spark, "orders", out))
    refresh.refresh_all(spark, d, out)
    assert rows(refresh.published_table(spark, "orders", out)) == first


def test_workbooks_load_like_extracts(spark):
    d = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    books = spark.read.parquet(f"{d}/workbooks.parquet").select("path", "content")
    audit = {(r.path, r.source_table): r for r in refresh.workbook_refresh(spark, d, out).collect()}

    extracts = {t: [] for t in loads.TABLES}
    for path, content in books.collect():
        headers = {}
        for sheet, n, cells in workbook.decode_sheets(bytes(content), lambda names: [x for x in names if x in refresh.FEEDS], workbook.DAY):
            table = refresh.FEEDS[sheet]
            if n == 1:
                headers[table] = {c: h.strip() for c, h in cells}
                continue
            row, names = {}, list(headers[table].values())
            for col, text in cells:
                name = headers[table].get(col)
                # Of equal headers only the leftmost has a say, be its cell blank or not.
                if name is not None and list(headers[table])[names.index(name)] == col:
                    row[name] = text
            extracts[table].append((path, n, dt.datetime(2025, 1, 1), *[row.get(c) for c in loads.SHEET_OF[table].columns]))
        for table, names in headers.items():
            used = len(set(names.values()) & set(loads.SHEET_OF[table].columns))
            assert audit[path, table].unmapped == len(names) - used
    for t, found in extracts.items():
        spec = loads.SHEET_OF[t]
        order = ["_src_file", "_src_row", "_src_time", *spec.columns]
        assert sum(r.rows for (_, table), r in audit.items() if table == t) == len(found)
        spark.createDataFrame(found, T.StructType([spec.schema[c] for c in order])).write.parquet(f"{out}/{spec.name}.parquet")
        want = loads.table_from_units(loads.units_for(spark, out, t), t)
        assert rows(refresh.published_table(spark, t, out)) == rows(want)
    assert rows(refresh.published_table(spark, "audit", out)) == rows(loads.load_audit(spark, out))
    assert all(r.accepted + r.rejected == r.rows for (_, t), r in audit.items() if t != "shipments")

    before = TableSet(spark, refresh.tables_root(spark, out)).current()
    # A workbook made up for this test, that can't be read.
    books.union(spark.createDataFrame([("bad.xlsx", bytearray(b"PK"))], books.schema)).write.parquet(f"{out}/workbooks.parquet")
    with pytest.raises(Exception):
        refresh.workbook_refresh(spark, out, out)
    assert TableSet(spark, refresh.tables_root(spark, out)).current() == before


def test_selected_tables_must_be_known(spark):
    with pytest.raises(ValueError):
        refresh.refresh_selected(spark, "unused", ("customers",))

"""Streaming ingestion: results equal the batch loads, restarts neither lose nor double."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from partstock.sources.sheets import ORDER_SHEET, PRODUCT_SHEET, SHIPMENT_SHEET

T = dt.datetime(2025, 6, 1, 8, 0, 0)


def land(folder: str, spec, workbooks: list[tuple[str, dt.datetime, list[dict]]], first_index: int = 0) -> None:
    """Write each workbook as one Parquet file, in arrival order, with rising file times."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, arrived, rows) in enumerate(workbooks, start=first_index):
        cols = {"_src_file": [name] * len(rows), "_src_row": [r["_src_row"] for r in rows],
                "_src_time": [arrived] * len(rows)}
        for c in spec.columns:
            cols[c] = [r.get(c) for r in rows]
        schema = pa.schema(
            [("_src_file", pa.string()), ("_src_row", pa.int64()), ("_src_time", pa.timestamp("us"))]
            + [(c, pa.string()) for c in spec.columns]
        )
        path = os.path.join(folder, f"{i:06d}.parquet")
        pq.write_table(pa.table(cols, schema=schema), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


def as_sheet(spark, spec, workbooks):
    rows = [
        (name, r["_src_row"], arrived, *[r.get(c) for c in spec.columns])
        for name, arrived, rs in workbooks
        for r in rs
    ]
    return spark.createDataFrame(rows, spec.schema)


ORDER_BOOKS = [
    ("orders/b.xlsx", T, [
        {"_src_row": 2, "part_no": "P1", "qty": "3", "status": "ordered", "estimated_ship_date": "2025-06-05"},
        {"_src_row": 2, "part_no": "P1", "qty": "3", "status": "ordered", "estimated_ship_date": "2025-06-05"},
        {"_src_row": 3, "part_no": "Ｐ２", "qty": "x", "status": "ordered"},
    ]),
    ("orders/c.xlsx", T + dt.timedelta(days=30), [
        {"_src_row": 2, "part_no": "P2", "qty": "4", "status": "cancel", "estimated_ship_date": "2025-06-07"},
        {"_src_row": 3, "part_no": "P2", "qty": "5", "status": None, "actual_ship_date": "2025/6/8"},
    ]),
    # A late workbook: older rows arriving after newer ones (made up for the test).
    ("orders/a.xlsx", T + dt.timedelta(days=60), [
        {"_src_row": 2, "part_no": "P1", "qty": "1", "status": "Cancel", "estimated_ship_date": "2025-06-02"},
        {"_src_row": 3, "part_no": "P9", "qty": "2", "order_date": "2025-02-30"},
    ]),
]


def _without_ids(df):
    return sorted(tuple(r) for r in df.drop("order_line_id").collect())


SHIP_BOOKS = [
    ("inbound/b.xlsx", T, [
        {"_src_row": 2, "part_no": "P1", "eta": "2025-06-10", "qty": "5", "item": "from b"},
        {"_src_row": 2, "part_no": "P1", "eta": "2025-06-10", "qty": "5", "item": "from b"},
        {"_src_row": 3, "part_no": "P2", "eta": "2025-06-11", "qty": "1.5"},
    ]),
    ("inbound/c.xlsx", T + dt.timedelta(days=10), [
        {"_src_row": 2, "part_no": "P2", "eta": "2025/6/11", "qty": "2.6", "status": "cancel", "po_no": "PO9"},
        {"_src_row": 3, "part_no": "P3", "eta": "2025-06-12", "qty": "1", "item": "y" * 300},
        {"_src_row": 4, "part_no": "nan", "eta": "2025-06-12", "qty": "3"},
        {"_src_row": 5, "eta": "2025-06-12", "qty": "4"},
        {"_src_row": 6, "part_no": "P2", "eta": "2025-06-20", "qty": "9" * 25},
    ]),
    # A late workbook whose rows come first in source order (made up for the test).
    ("inbound/a.xlsx", T + dt.timedelta(days=20), [
        {"_src_row": 5, "part_no": "P1", "eta": "2025-06-10", "qty": "1", "item": "from a", "status": "Arrived"},
    ]),
]


def test_product_sheet_schema_is_text():
    assert all(f.dataType.simpleString() == "string" for f in PRODUCT_SHEET.schema.fields[3:])

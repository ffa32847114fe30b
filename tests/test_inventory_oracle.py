"""Inventory queries compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from partstock.plans import inventory as I

CASES = [
    ("inventory_projection", I.INVENTORY_PROJECTION_SQL),
    ("part_resolution", I.PART_RESOLUTION_SQL),
    ("report_positions", I.REPORT_POSITIONS_SQL),
    ("report_frame", I.INVENTORY_REPORT_SQL),
    ("daily_receipts", I.DAILY_RECEIPTS_SQL),
    ("daily_demand", I.DAILY_DEMAND_SQL),
    ("opening_balances", I.OPENING_BALANCES_SQL),
    ("parts_in_stock", I.PARTS_IN_STOCK_SQL),
    ("shortage_list", I.SHORTAGE_LIST_SQL),
    ("month_end_positions", I.MONTH_END_POSITIONS_SQL),
    ("report_display_text", I.REPORT_DISPLAY_TEXT_SQL),
    ("monthly_flow", I.MONTHLY_FLOW_SQL),
    ("stock_value_month_end", I.STOCK_VALUE_MONTH_END_SQL),
    ("parts_never_moving", I.PARTS_NEVER_MOVING_SQL),
    ("open_order_backlog", I.OPEN_ORDER_BACKLOG_SQL),
    ("receipt_status_summary", I.RECEIPT_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_inventory_matches_sql(spark, name, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(I, name)(spark, d), duck(d), sql)

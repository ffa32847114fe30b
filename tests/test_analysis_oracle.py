"""Analysis queries compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from partstock.plans import analysis as A

CASES = [
    ("shipment_delays", A.SHIPMENT_DELAYS_SQL),
    ("delay_by_method", A.DELAY_BY_METHOD_SQL),
    ("installer_demand", A.INSTALLER_DEMAND_SQL),
    ("order_lead_times", A.ORDER_LEAD_TIMES_SQL),
    ("price_mismatch", A.PRICE_MISMATCH_SQL),
    ("quotation_totals", A.QUOTATION_TOTALS_SQL),
    ("order_ship_slip", A.ORDER_SHIP_SLIP_SQL),
    ("unknown_part_movements", A.UNKNOWN_PART_MOVEMENTS_SQL),
    ("alias_coverage", A.ALIAS_COVERAGE_SQL),
    ("exclusion_coverage", A.EXCLUSION_COVERAGE_SQL),
    ("duplicate_shipment_groups", A.DUPLICATE_SHIPMENT_GROUPS_SQL),
    ("unmatched_customer_codes", A.UNMATCHED_CUSTOMER_CODES_SQL),
    ("status_summary", A.STATUS_SUMMARY_SQL),
    ("order_key_dedupe", A.ORDER_KEY_DEDUPE_SQL),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_analysis_matches_sql(spark, name, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(A, name)(spark, d), duck(d), sql)

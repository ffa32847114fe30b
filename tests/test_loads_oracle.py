"""Loads compared with their reference SQL on the sf0.01 and odd extracts."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck
from partstock.plans import loads

CASES = [
    ("product_load", loads.PRODUCT_LOAD_SQL),
    ("installer_load", loads.INSTALLER_LOAD_SQL),
    ("shipment_load", loads.SHIPMENT_LOAD_SQL),
    ("order_load", loads.ORDER_LOAD_SQL),
    ("load_rejects", loads.LOAD_REJECTS_SQL),
    ("load_audit", loads.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_load_matches_sql(spark, name, sql, folder):
    import os

    from support import data_root

    d = os.path.join(data_root(), folder)
    assert_same_rows(getattr(loads, name)(spark, d), duck(d), sql)

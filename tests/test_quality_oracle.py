"""Cleaning, typing, data-quality and export queries compared with their reference SQL."""

from __future__ import annotations

import os

import pytest

from support import assert_same_rows, data_root, duck
from partstock.plans import cleaning as C
from partstock.plans import exports as X
from partstock.plans import quality as QL

CASES = [
    (C.normalize_text, C.NORMALIZE_TEXT_SQL),
    (C.coerce_dates, C.COERCE_DATES_SQL),
    (C.coerce_number, C.COERCE_NUMBER_SQL),
    (C.coerce_dates_by_name, C.COERCE_DATES_BY_NAME_SQL),
    (QL.fullwidth_collisions, QL.FULLWIDTH_COLLISIONS_SQL),
    (QL.duplicate_row_report, QL.DUPLICATE_ROW_REPORT_SQL),
    (QL.file_arrival_lag, QL.FILE_ARRIVAL_LAG_SQL),
    (QL.column_length_profile, QL.COLUMN_LENGTH_PROFILE_SQL),
    (QL.null_profile, QL.NULL_PROFILE_SQL),
    (QL.installer_code_conflicts, QL.INSTALLER_CODE_CONFLICTS_SQL),
    (QL.master_conflicts, QL.MASTER_CONFLICTS_SQL),
    (X.summary_export, X.SUMMARY_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_matches_sql(spark, fn, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(fn(spark, d), duck(d), sql)

"""Late workbooks: merging them equals loading all, however often and in whatever order."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from partstock.plans import merging, refresh
from partstock.sources.store import TableSet
from support import data_root


@pytest.fixture(scope="module")
def books(spark):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", "workbooks.parquet")).persist()


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def state(spark, out):
    """All published rows, but for the ids of order lines."""
    tables = {t: refresh.published_table(spark, t, out) for t in refresh.TABLES}
    ids = [r[0] for r in tables["orders"].select("order_line_id").collect()]
    assert len(set(ids)) == len(ids) and all(i > 0 for i in ids)
    tables["orders"], tables["rejects"] = tables["orders"].drop("order_line_id"), refresh.published_rejects(spark, out)
    return {t: sorted(map(str, df.collect())) for t, df in tables.items()}


def test_merging_equals_loading_all(spark, books):
    whole, together, apart = folder(), folder(), folder()
    refresh.load_workbooks(spark, books, whole)
    want = state(spark, whole)
    paths = [r.path for r in books.select("path").orderBy(F.desc("path")).collect()]
    late = F.col("path").isin(paths[::2])
    for out in (together, apart):
        refresh.load_workbooks(spark, books.filter(~late), out)
    before = {r.order_line_id: r for r in refresh.published_table(spark, "orders", together).collect()}
    report = {r.source_table: r for r in merging.merge_workbooks(spark, books.filter(late), together).collect()}
    assert state(spark, together) == want
    assert all(r.after == r.before + r.added - r.removed == len(want[t]) for t, r in report.items())
    assert report["orders"].added > 0 and report["orders"].changed == report["orders"].removed == 0
    after = {r.order_line_id: r for r in refresh.published_table(spark, "orders", together).collect()}
    assert before.items() <= after.items()
    for path in paths[:4:2]:
        merging.merge_workbooks(spark, books.filter(F.col("path") == path), apart)
    merging.merge_workbooks(spark, books.filter(F.col("path").isin(paths[4::2])), apart)
    assert state(spark, apart) == want
    # Merging again changes nothing, ids included, and touches no other workbook's folder.
    again = merging.merge_workbooks(spark, books.filter(F.col("path") == paths[0]), apart).collect()
    assert state(spark, apart) == want and all(r.added == r.changed == r.removed == 0 for r in again)


def test_a_workbook_sent_again_replaces_its_rows(spark, books):
    out, want = folder(), folder()
    first, second = (r.path for r in books.select("path").orderBy("path").limit(2).collect())
    refresh.load_workbooks(spark, books.filter(F.col("path") != second), out)
    renamed = books.filter(F.col("path") == second).withColumn("path", F.lit(first))
    merging.merge_workbooks(spark, renamed, out)
    refresh.load_workbooks(spark, books.filter(~F.col("path").isin(first, second)).unionByName(renamed), want)
    assert state(spark, out) == state(spark, want)


def test_a_stop_or_another_run_leaves_the_tables_whole(spark, books, monkeypatch):
    out = folder()
    refresh.load_workbooks(spark, books.limit(2), out)
    tables = TableSet(spark, refresh.tables_root(spark, out))
    before = tables.current()
    with monkeypatch.context() as m:
        m.setattr(TableSet, "publish", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merging.merge_workbooks(spark, books, out)
    assert tables.current() == before
    merging.merge_workbooks(spark, books, out)
    merged = state(spark, out)
    refresh.load_workbooks(spark, books, out)
    assert state(spark, out) == merged
    refresh.refresh_selected(spark, os.path.join(data_root(), "sf0.001"), ("products",), out)
    with pytest.raises(ValueError):
        merging.merge_workbooks(spark, books, out)


def test_a_load_and_its_late_workbooks_outlast_other_loads_in_between(spark, monkeypatch):
    out, alone, sf = folder(), folder(), os.path.join(data_root(), "sf0.001")
    want = sorted(merging.late_workbook_merge(spark, sf, output_dir=alone).collect())
    merge = merging.merge_workbooks

    def interrupted(*args):
        refresh.refresh_selected(spark, sf, ("products",), out)
        return merge(*args)

    monkeypatch.setattr(merging, "merge_workbooks", interrupted)
    publish = TableSet.publish

    def late(self, tables, *args, **kwargs):
        if "merge" in tables:
            publish(self, {"orders": f"{self.root}/elsewhere"})
        return publish(self, tables, *args, **kwargs)

    monkeypatch.setattr(TableSet, "publish", late)
    assert sorted(merging.late_workbook_merge(spark, sf, output_dir=out).collect()) == want
    assert state(spark, out) == state(spark, alone)

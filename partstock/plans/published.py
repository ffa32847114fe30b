"""Inventory reports on the tables that a load has published.

Each report resolves one snapshot, so all of its tables are of one load even if
another is published meanwhile.  It reads typed columns, only those it needs, and
cleans nothing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from partstock.operators import inventory as inv
from partstock.operators import reporting as rep
from partstock.plans.refresh import refresh, tables_root
from partstock.sources import sheets as S
from partstock.sources.store import Snapshot, TableSet, write_stamped

USED = ("products", "shipments", "orders")


def loaded(spark: SparkSession, output_dir: str | None = None) -> Snapshot:
    """The tables as they are published now."""
    return TableSet(spark, tables_root(spark, output_dir)).snapshot()


def projection(tables: Snapshot, as_of: dt.date | str | None = None) -> DataFrame:
    """Daily receipts, firm demand and balance of every loaded master part."""
    return inv.projection(*map(tables.read, USED), as_of)


def report(tables: Snapshot, aliases: DataFrame, excluded: DataFrame, as_of: dt.date | str | None = None, daily: bool = True) -> DataFrame:
    """The inventory report of the loaded tables, with each row's place as ``_pos``."""
    return rep.report(*map(tables.read, USED), aliases, excluded, as_of, daily)


def loaded_projection(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, output_dir: str | None = None) -> DataFrame:
    """Load the tables that the projection needs, then project from them."""
    refresh(spark, tables_dir, USED, output_dir)
    return projection(loaded(spark, output_dir), as_of)


def loaded_report(spark: SparkSession, tables_dir: str, as_of: dt.date | str | None = None, output_dir: str | None = None) -> DataFrame:
    """Load the tables once, then write the inventory report from them, in report
    order, as a run-stamped dataset."""
    refresh(spark, tables_dir, USED, output_dir)
    rows = report(loaded(spark, output_dir), S.read_aliases(spark, tables_dir), S.read_excluded(spark, tables_dir), as_of, daily=False)
    path = write_stamped(rep.in_order(rows), "inventory_report", (output_dir + "/reports") if output_dir else None)
    return spark.read.parquet(path)

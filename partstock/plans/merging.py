"""Merging late workbooks into the published tables.

A load keeps, next to each table, what every workbook gave to it: typed rows of
products and installers, and partial sums of shipments.  To merge workbooks,
only they are read; what they give is added, and replaces what a workbook of the
same path gave before.  The keyed tables are then settled again from these
typed rows.  Order lines have no key, so the new ones only add a folder to their
table; folders are rewritten only where a workbook came again.

A workbook replaces itself, so merging it twice, or again after a stop,
changes nothing.  All tables are published together, and only if nobody else
published them meanwhile; a job that loads and then merges replaces them as any load does.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.operators import loading as L
from partstock.plans.loads import TABLE_COLUMNS, TABLES, table_from_units, units_of
from partstock.plans.refresh import AUDIT, WORKBOOK_AUDIT, given, loaded_workbooks, reject_table, tables_root, workbook_rows
from partstock.sources.sheets import table_path
from partstock.sources.store import Snapshot, TableSet

KEYS = {"products": "part_no", "shipments": "shipment_key", "orders": "order_line_id", "installers": "installer"}
CHANGES = ("before", "added", "changed", "removed", "after")


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """How many keys two states of a table have, and how many differ."""
    side = lambda df, name: df.select(F.col(key).alias("_key"), F.struct(*sorted(df.columns)).alias(name))
    both = side(before, "old").join(side(after, "new"), "_key", "full")
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    return both.agg(F.count_if(had).alias("before"), F.count_if(~had).alias("added"), F.count_if(had & has & ~F.col("old").eqNullSafe(F.col("new"))).alias("changed"),
                    F.count_if(~has).alias("removed"), F.count_if(has).alias("after"))


def kept_folders(snapshot: Snapshot, name: str, paths: DataFrame, run: str) -> list[str]:
    """The folders of a table without the rows of workbooks in ``paths``; only
    folders that hold such rows are written anew."""
    kept = []
    for n, folder in enumerate(snapshot.folders(name)):
        rows = snapshot.spark.read.parquet(folder)
        if rows.join(paths, "_src_file", "left_semi").isEmpty():
            kept.append(folder)
        else:
            rows.join(paths, "_src_file", "left_anti").write.parquet(f"{run}/{name}_kept_{n}")
            kept.append(f"{run}/{name}_kept_{n}")
    return kept


def merged_orders(snapshot: Snapshot, sheet: DataFrame, paths: DataFrame, run: str) -> tuple[dict[str, list[str]], DataFrame]:
    """Add order lines.  Lines of a workbook that came again keep their ids,
    row by row; others get ids above all that are in use."""
    spark, old = snapshot.spark, snapshot.read("orders")
    units_of(sheet, "orders").write.parquet(f"{run}/_units/orders")
    units = spark.read.parquet(f"{run}/_units/orders")
    replaced = old.join(paths, "_src_file", "left_semi")
    known = replaced.select("_src_file", "_src_row", F.col("order_line_id").alias("_known"))
    highest = old.agg(F.coalesce(F.max("order_line_id"), F.lit(0))).first()[0]
    line_id = F.coalesce("_known", F.col("order_line_id") + highest)
    table_from_units(units, "orders").join(known, ["_src_file", "_src_row"], "left").withColumn("order_line_id", line_id).select(
        *TABLE_COLUMNS["orders"]).write.parquet(f"{run}/orders")
    L.rejects(units, "orders").write.parquet(f"{run}/{reject_table('orders')}")
    # All other lines stay as they are.
    found = changes(replaced, spark.read.parquet(f"{run}/orders"), KEYS["orders"])
    others = old.count() - replaced.count()
    folders = {name: [*kept_folders(snapshot, name, paths, run), f"{run}/{name}"] for name in ("orders", reject_table("orders"))}
    return folders, found.withColumns({c: F.col(c) + others for c in ("before", "after")})


def merged_keys(snapshot: Snapshot, table: str, sheet: DataFrame, paths: DataFrame, run: str) -> tuple[dict[str, str | list[str]], DataFrame]:
    """Settle a keyed table again from what all workbooks gave to it."""
    spark, name = snapshot.spark, given(table)
    new = L.shipment_partials(L.shipment_rows(sheet), ["_src_file", "part_no", "eta"]) if table == "shipments" else units_of(sheet, table)
    new.write.parquet(f"{run}/{name}")
    folders = [*kept_folders(snapshot, name, paths, run), f"{run}/{name}"]
    whole = spark.read.parquet(*folders)
    units = L.shipments_of(whole) if table == "shipments" else L.rekeyed_units(whole, KEYS[table])
    units.write.parquet(f"{run}/_units/{table}")
    units = spark.read.parquet(f"{run}/_units/{table}")
    table_from_units(units, table).write.parquet(f"{run}/{table}")
    L.rejects(units, table).write.parquet(f"{run}/{reject_table(table)}")
    published = {name: folders, **{t: f"{run}/{t}" for t in (table, reject_table(table))}}
    return published, changes(snapshot.read(table), spark.read.parquet(f"{run}/{table}"), KEYS[table])


def merge_workbooks(spark: SparkSession, books: DataFrame, output_dir: str | None = None, load: Snapshot | None = None) -> DataFrame:
    """Merge ``books`` (``path``, ``content``) into the published tables.

    Returns, per table, its rows before and after, and the keys that were added,
    changed and removed.  With the ``load`` of the caller's own, they are merged into
    that one, and the result replaces all tables as a load does, also those that
    others published since.
    """
    ts = TableSet(spark, tables_root(spark, output_dir))
    snapshot, run = load or ts.snapshot(), ts.new_run()
    if given("products") not in snapshot.state["tables"]:
        raise ValueError("the published tables weren't loaded from workbooks; load those first")
    _, sheets = workbook_rows(books, run)
    paths = books.select(F.col("path").alias("_src_file")).distinct()

    def merged(table: str) -> tuple[dict[str, str | list[str]], DataFrame]:
        return merged_orders(snapshot, sheets[table], paths, run) if table == "orders" else merged_keys(snapshot, table, sheets[table], paths, run)

    with ThreadPoolExecutor(len(TABLES)) as pool:
        done = dict(zip(TABLES, pool.map(inheritable_thread_target(spark)(merged), TABLES)))
    report = None
    for t, (_, found) in done.items():
        rows = found.select(F.lit(t).alias("source_table"), *[F.col(c).cast("long").alias(c) for c in CHANGES])
        report = rows if report is None else report.unionByName(rows)
    report.coalesce(1).write.parquet(f"{run}/merge")
    published = {name: folders for tables, _ in done.values() for name, folders in tables.items()}
    # The audits told of the load before.
    ts.publish(published | {AUDIT: None, WORKBOOK_AUDIT: None, "merge": f"{run}/merge"}, built_on=None if load else snapshot)
    return spark.read.parquet(f"{run}/merge")


def late_workbook_merge(spark: SparkSession, tables_dir: str, known_at: str = "2025-06-01 00:00:00", output_dir: str | None = None) -> DataFrame:
    """Load the workbooks that had arrived by ``known_at``, then merge the later ones."""
    books = spark.read.parquet(table_path(tables_dir, "workbooks"))
    early = F.col("modified") <= F.lit(known_at).cast("timestamp_ntz")
    load = loaded_workbooks(spark, books.filter(early), output_dir)
    return merge_workbooks(spark, books.filter(~early), output_dir, load)

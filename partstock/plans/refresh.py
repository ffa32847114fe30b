"""Refresh jobs: load the sheet extracts and publish the four tables together.

A refresh stages each table's load units (accepted and rejected alike) as a
written dataset in a new run folder, derives the table, its rejects and the
audit from the staged units, and only then publishes the run through the
table set's pointer.  Staging cuts the lineage: if an executor is lost
while tables are written, Spark re-reads the staged units instead of
re-running the cleaning.  Until the pointer moves, readers keep seeing the
previous run, and a failed run is never referenced.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.operators import loading as L
from partstock.plans.loads import SHEET_OF, TABLES, table_from_units, units_for, units_of
from partstock.sources.sheets import table_path
from partstock.sources.store import Snapshot, TableSet, output_root
from partstock.sources.workbook import read_feeds

AUDIT, WORKBOOK_AUDIT = "audit", "audit_workbooks"
#: The sheets of a workbook that feed the tables.
FEEDS = {"Productinfo": "products", "FactoryShipment": "shipments", "Orderinfo": "orders", "CustomerCode": "installers"}


def tables_root(spark: SparkSession, output_dir: str | None = None) -> str:
    return (output_dir or output_root(spark)) + "/tables"


def reject_table(table: str) -> str:
    return f"rejects_{table}"


def given(table: str) -> str:
    """The published name of what each workbook gave to a table."""
    return f"given_{table}"


def write_tables(spark: SparkSession, units: dict[str, DataFrame], run: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the units, table and rejects of each load into a run folder, all
    loads at the same time; returns the staged units and the paths to publish."""

    def write(table: str) -> DataFrame:
        units[table].write.mode("errorifexists").parquet(f"{run}/_units/{table}")
        staged = spark.read.parquet(f"{run}/_units/{table}")
        table_from_units(staged, table).write.mode("errorifexists").parquet(f"{run}/{table}")
        L.rejects(staged, table).write.mode("errorifexists").parquet(f"{run}/{reject_table(table)}")
        return staged

    with ThreadPoolExecutor(len(units)) as pool:
        staged = dict(zip(units, pool.map(inheritable_thread_target(spark)(write), units)))
    return staged, {name: f"{run}/{name}" for t in units for name in (t, reject_table(t))}


def refresh(
    spark: SparkSession,
    tables_dir: str,
    tables: tuple[str, ...] = TABLES,
    output_dir: str | None = None,
) -> tuple[DataFrame, dict[str, str]]:
    """Load the chosen tables and publish them; returns the audit and the paths."""
    chosen = tuple(dict.fromkeys(tables))
    if not chosen or any(t not in TABLES for t in chosen):
        raise ValueError(f"choose a non-empty subset of {TABLES}, got {tables!r}")
    ts = TableSet(spark, tables_root(spark, output_dir))
    run = ts.new_run()
    staged, published = write_tables(spark, {t: units_for(spark, tables_dir, t) for t in chosen}, run)
    audit_path = f"{run}/{AUDIT}"
    L.audit(staged).coalesce(1).write.mode("errorifexists").parquet(audit_path)
    published[AUDIT] = audit_path
    # Tables loaded from extracts can't be merged with workbooks.
    published.update({given(t): None for t in chosen})
    ts.publish(published)
    return spark.read.parquet(audit_path), {name: path for name, path in published.items() if path}


def refresh_all(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replace products, shipments, orders and installers together; returns the audit."""
    return refresh(spark, tables_dir, TABLES, output_dir)[0]


def refresh_selected(
    spark: SparkSession,
    tables_dir: str,
    tables: tuple[str, ...] = TABLES,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace only the chosen tables; the others keep their published files."""
    return refresh(spark, tables_dir, tables, output_dir)[0]


def workbook_rows(books: DataFrame, run: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Decode workbooks (``path``, ``content``) into a run folder, once; returns
    all their rows, headers included, and each table's sheet rows."""
    columns = {sheet: SHEET_OF[t].columns for sheet, t in FEEDS.items()}
    read_feeds(books, columns).write.parquet(f"{run}/_sheets")
    rows = books.sparkSession.read.parquet(f"{run}/_sheets")

    def sheet_rows(sheet: str) -> DataFrame:
        return rows.filter((F.col("sheet") == sheet) & F.col("unmapped").isNull()).select(
            F.col("path").alias("_src_file"), "_src_row", F.lit(None).cast("timestamp_ntz").alias("_src_time"),
            *[F.col("cells")[c].alias(c) for c in columns[sheet]])

    return rows, {t: sheet_rows(sheet) for sheet, t in FEEDS.items()}


def load_workbooks(spark: SparkSession, books: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Replace all four tables with what ``books`` (``path``, ``content``) hold.

    Returns, per file and feeding sheet, its rows, unused columns, and the units
    that were accepted and rejected; a merged shipment counts where its first row
    lies.  A workbook that can't be read fails the run before anything is
    published.  What each workbook gave is kept, so that others can be merged in.
    """
    return loaded_workbooks(spark, books, output_dir).read(WORKBOOK_AUDIT)


def loaded_workbooks(spark: SparkSession, books: DataFrame, output_dir: str | None = None) -> Snapshot:
    """Load workbooks as :func:`load_workbooks` does; returns the tables as this load
    published them, whatever others publish later."""
    ts = TableSet(spark, tables_root(spark, output_dir))
    run = ts.new_run()
    rows, sheets = workbook_rows(books, run)
    L.shipment_partials(L.shipment_rows(sheets["shipments"]), ["_src_file", "part_no", "eta"]).write.parquet(f"{run}/_parts")
    units = {t: L.shipments_of(spark.read.parquet(f"{run}/_parts")) if t == "shipments" else units_of(sheet, t) for t, sheet in sheets.items()}
    staged, published = write_tables(spark, units, run)
    none = F.lit(0)
    counts = rows.select(
        "path", F.element_at(F.create_map(*[F.lit(x) for pair in FEEDS.items() for x in pair]), F.col("sheet")).alias("source_table"),
        F.col("unmapped").isNull().cast("long").alias("rows"), F.coalesce("unmapped", none).alias("unmapped"),
        none.alias("accepted"), none.alias("rejected"))
    for t, units in staged.items():
        accepted = F.col(L.REASON).isNull().cast("long")
        counts = counts.unionByName(units.select(
            F.col("_src_file").alias("path"), F.lit(t).alias("source_table"), none.alias("rows"), none.alias("unmapped"),
            accepted.alias("accepted"), (1 - accepted).alias("rejected")))
    counted = counts.groupBy("path", "source_table").agg(*[F.sum(c).alias(c) for c in ("rows", "unmapped", "accepted", "rejected")])
    counted.write.parquet(f"{run}/{WORKBOOK_AUDIT}")
    L.audit(staged).coalesce(1).write.parquet(f"{run}/{AUDIT}")
    version = ts.publish(published | {name: f"{run}/{name}" for name in (AUDIT, WORKBOOK_AUDIT)} | {
        given("shipments"): f"{run}/_parts", **{given(t): f"{run}/_units/{t}" for t in ("products", "installers")}})
    return ts.snapshot(version)


def workbook_refresh(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the folder's ``workbooks``, one file a row, as :func:`load_workbooks` does."""
    return load_workbooks(spark, spark.read.parquet(table_path(tables_dir, "workbooks")), output_dir)


def published_table(spark: SparkSession, name: str, output_dir: str | None = None) -> DataFrame:
    """Read a published table (``products``, ``rejects_orders``, ``audit``, ...)."""
    return TableSet(spark, tables_root(spark, output_dir)).read(name)


def published_rejects(spark: SparkSession, output_dir: str | None = None) -> DataFrame:
    """All published rejects as one quarantine table."""
    snapshot = TableSet(spark, tables_root(spark, output_dir)).snapshot()
    out = None
    for t in TABLES:
        if reject_table(t) in snapshot.state["tables"]:
            r = snapshot.read(reject_table(t))
            out = r if out is None else out.unionByName(r)
    return out

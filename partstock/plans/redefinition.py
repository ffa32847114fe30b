"""Recreating a published table under a changed definition.

Runs that were published before are not rewritten: they are read under the new
definition, which widens their types and gives NULL for columns they lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partstock.operators import loading as L
from partstock.plans.loads import PRODUCT_LOAD_SQL, product_load, product_units_sql
from partstock.plans.refresh import given, reject_table, tables_root
from partstock.sources import sheets as S
from partstock.sources.store import TableSet, conformed

TEXTS = ("part_no", "category", "customer_model", "model")
#: The product master without notes and stock, with whole prices.
NARROW = T.StructType([*(T.StructField(c, T.StringType()) for c in TEXTS), *(T.StructField(c, T.IntegerType()) for c in ("unit_price", "lead_time"))])
#: The same with all columns, and prices and lead times that may have fractions.
WIDE = T.StructType([
    *(T.StructField(c, T.StringType()) for c in ("part_no", "remark", "category", "set_of_ten", "customer_model", "model")),
    *(T.StructField(c, T.DecimalType(15, 2)) for c in ("unit_price", "lead_time")), T.StructField("opening_stock", T.IntegerType())])
DECIMALS = {f.name: f.dataType.simpleString() for f in WIDE.fields if isinstance(f.dataType, T.DecimalType)}


def recreate(tables: TableSet, name: str, rows: DataFrame, definition: T.StructType, rejects: DataFrame | None = None) -> int:
    """Publish a table under a new definition; returns the version."""
    run = tables.new_run()
    published = {name: f"{run}/{name}", given(name): None}
    conformed(rows, definition).write.parquet(published[name])
    if rejects is not None:
        published[reject_table(name)] = f"{run}/{reject_table(name)}"
        rejects.write.parquet(published[reject_table(name)])
    return tables.publish(published, {name: definition})


def table_redefinition(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the product master under a narrow definition, recreate it under a
    wider one, and read both runs under the latter.

    The tables are a set of their own, so that other jobs' master stays as it is.
    """
    tables = TableSet(spark, tables_root(spark, output_dir) + "_redefined")
    before = recreate(tables, "products", product_load(spark, tables_dir), NARROW)
    run = tables.new_run()
    L.product_units(S.read_products(spark, tables_dir), decimals=DECIMALS).write.parquet(f"{run}/_units")
    units = spark.read.parquet(f"{run}/_units")
    after = recreate(tables, "products", L.accepted(units, L.PRODUCT_COLUMNS), WIDE, L.rejects(units, "products"))
    first, second = (tables.snapshot(v).read("products", WIDE).select(F.lit(run).alias("run"), "*") for v, run in ((before, "before"), (after, "after")))
    return first.unionByName(second)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).

TABLE_REDEFINITION_SQL = f"""
SELECT 'before' AS run, {", ".join(f"CAST({f.name if f.name in NARROW.names else 'NULL'} AS {f.dataType.simpleString()}) AS {f.name}" for f in WIDE.fields)}
FROM ({PRODUCT_LOAD_SQL}) b
UNION ALL
SELECT 'after', {", ".join(WIDE.names)} FROM ({product_units_sql(DECIMALS)}) a WHERE reason IS NULL
"""

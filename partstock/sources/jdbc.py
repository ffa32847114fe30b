"""Relational databases over JDBC: read source tables and views, publish loaded tables.

Reads split a table over ``num_partitions`` range queries on a numeric or
date column, so a large table is fetched in parallel; writes go out in
batches from each partition, and the number of partitions bounds the
number of concurrent connections.

Publishing modes:

* ``create``: create the table from the DataFrame if it is absent, leave it
  untouched otherwise;
* ``replace``: clear and refill an existing table, keeping its definition
  (``TRUNCATE`` instead of ``DROP``), or create it when absent;
* ``recreate``: drop and recreate the table, so its definition follows the
  DataFrame (the legacy behaviour; column types can change);
* ``append``: add rows in batches.

Each table is written separately: plain JDBC gives no transaction across
tables, so a multi-table publish is not all-or-nothing here (the Parquet
table set in :mod:`partstock.sources.store` is).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MODES = ("create", "replace", "recreate", "append")


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: str | int | None = None,
    upper_bound: str | int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table, a view or a ``(SELECT ...) alias`` subquery."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def publish_table(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "replace",
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
    column_types: dict[str, str] | None = None,
) -> None:
    """Write one DataFrame to a database table in one of :data:`MODES`."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    out = df.coalesce(max_connections) if max_connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    if column_types:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items()))
    if mode == "create":
        writer.mode("ignore").save()
    elif mode == "replace":
        writer.mode("overwrite").option("truncate", "true").save()
    elif mode == "recreate":
        writer.mode("overwrite").option("truncate", "false").save()
    else:
        writer.mode("append").save()


def publish_tables(tables: dict[str, DataFrame], url: str, mode: str = "replace", **options) -> None:
    """Publish several tables, one after the other (not atomic across tables)."""
    for name, df in tables.items():
        publish_table(df, url, name, mode, **options)

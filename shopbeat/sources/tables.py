"""Reading the shop's tables and storing the action table.

Tables are Parquet datasets named after the table under one root folder
(``<root>/user_visit_action.parquet`` and so on), or tables of a catalog
database. Reads bind each table to its fixed schema by name, so a column that
changed type upstream fails loudly instead of being silently re-typed.

Partitioned tables keep the partitioning column in their files and partition
by a copy of it, because a folder name cannot tell an empty text from null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar_date, wall_clock_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table and bind it to its schema, in schema column order."""
    schema = schemas.TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read a table of the session catalog and bind it to its schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    qualified = f"{database}.{name}" if database else name
    df = spark.table(qualified)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class ShopTables:
    """The shop's five tables, read lazily from one root folder or from one catalog database."""

    spark: SparkSession
    root: str | None = None
    database: str | None = None

    def read(self, name: str) -> DataFrame:
        if self.database is not None:
            return read_catalog_table(self.spark, name, self.database)
        return read_table(self.spark, self.root, name)

    @property
    def actions(self) -> DataFrame:
        return self.read("user_visit_action")

    @property
    def users(self) -> DataFrame:
        return self.read("user_info")

    @property
    def products(self) -> DataFrame:
        return self.read("product_info")

    @property
    def cities(self) -> DataFrame:
        return self.read("city_info")

    @property
    def ads_log(self) -> DataFrame:
        return self.read("ads_log")


def typed_actions(actions: DataFrame) -> DataFrame:
    """Bind actions to the typed schema the jobs use.

    ``date`` becomes a date when it is a valid ``yyyy-MM-dd`` and
    ``action_time`` a timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss``,
    read as UTC wall-clock time; malformed values become null. Every other
    column keeps its value and type.
    """
    cols = []
    for name in schemas.ACTION_COLUMNS:
        if name == "date":
            cols.append(calendar_date("date").alias("date"))
        elif name == "action_time":
            cols.append(wall_clock_utc("action_time").alias("action_time"))
        else:
            cols.append(F.col(name))
    return actions.select(*cols)


@dataclass(frozen=True)
class ReportTables:
    """Where runs append their report rows: a folder of Parquet tables, or the tables of a catalog database."""

    spark: SparkSession
    root: str | None = None
    database: str | None = None

    def append(self, rows: DataFrame, name: str) -> None:
        writer = rows.write.mode("append").format("parquet")
        if self.database is not None:
            writer.saveAsTable(f"{self.database}.{name}")
        else:
            writer.save(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        if self.database is not None:
            return self.spark.table(f"{self.database}.{name}")
        return self.spark.read.parquet(f"{self.root}/{name}")


def _partition(column: str) -> str:
    return f"{column}_partition"


def _by_partition(df: DataFrame, column: str) -> DataFrame:
    """``df`` with the partitioning copy of ``column``, its rows gathered by it.

    The gathering gives a small partition one file; adaptive execution splits a large one over several tasks.
    The copy is made after it, so that it is not sent along.
    """
    return df.hint("rebalance", F.col(column)).withColumn(_partition(column), F.col(column))


def save_table(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Replace a managed table with ``df`` and return the table as stored.

    The old table is dropped first, so running twice leaves one copy. The
    returned frame reads the table back, with columns in ``df``'s order.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if partition_by:
        writer = _by_partition(df, partition_by).write.partitionBy(_partition(partition_by))
    else:
        writer = df.write
    writer.mode("overwrite").format("parquet").saveAsTable(name)
    return spark.table(name).select(*df.columns)


def store_tables(tables: ShopTables, database: str, names: list[str], location: str) -> ShopTables:
    """Store the named tables unchanged in a catalog database, replacing earlier copies; returns its tables.

    A database the catalog does not know yet is created at ``location``. The
    action table is partitioned by load date.
    """
    ensure_database(tables.spark, database, location)
    for name in names:
        save_table(tables.read(name), f"{database}.{name}", "date" if name == "user_visit_action" else None)
    return ShopTables(tables.spark, database=database)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` at ``location`` unless the catalog already has it."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def store_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Write ``df`` to a new Parquet folder partitioned by one column (fails if it exists)."""
    _by_partition(df, partition_by).write.partitionBy(_partition(partition_by)).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned Parquet folder with a fixed schema (no type inference)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def reload_dates(stored_path: str, actions: DataFrame, dates: list[str]) -> DataFrame:
    """Replace the chosen date partitions of a stored action table.

    The new content of each chosen date (``yyyy-MM-dd``) is the repeat-free set of ``actions`` rows loaded on
    that date; a date without such rows ends empty. Partitions of other dates are not touched. Running it
    twice gives the same table. Returns the stored table.
    """
    chosen = actions.where(F.col("date").isin(list(dates)))
    replace_partitions(_by_partition(chosen.distinct(), "date"), stored_path, _partition("date"))
    # a partition without new rows is not part of the write above
    loaded = {row[0] for row in chosen.select("date").distinct().collect()}
    for date in set(dates) - loaded:
        chosen.limit(0).write.mode("overwrite").parquet(f"{stored_path}/{_partition('date')}={date}")
    return read_partitioned(actions.sparkSession, stored_path, schemas.ACTIONS)

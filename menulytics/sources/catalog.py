"""Catalog tables over the landed Parquet folders, and ad-hoc SQL.

The tables are external: dropping a definition leaves the files in place.
The declared columns come from the table schemas, whose names match the
stored column names (``user_agent``, not the wire name ``User-Agent``), so
every column maps to the stored data. A table over a folder that a stream
appends to caches its file listing, so it is refreshed before reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from menulytics import schemas

LANDED_TABLES: dict[str, StructType] = {
    "app_events": schemas.APP_EVENTS,
    "app_orders": schemas.APP_ORDERS,
}


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table definition if present; an external table's files stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_external_table(spark: SparkSession, name: str, schema: StructType | None, path: str) -> None:
    """Register a Parquet location (folder or file) as a table unless the
    name already exists. Without a schema the files tell the columns."""
    columns = f"({schemas.ddl(schema)}) " if schema is not None else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {columns}"
        f"USING parquet LOCATION '{_quote_path(path)}'"
    )


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table after refreshing its file listing, so files
    appended since it was registered are seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_landed_tables(spark: SparkSession, locations: dict[str, str], declared: bool = True) -> None:
    """Replace the definitions of the landed tables: drop each name if
    present (files untouched), then register its location, with the declared
    columns or those of the files."""
    for name, path in locations.items():
        drop_table(spark, name)
        create_external_table(spark, name, LANDED_TABLES[name] if declared else None, path)


def use_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` if absent and make it the session's current one."""
    where = f" LOCATION '{_quote_path(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    spark.catalog.setCurrentDatabase(database)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """The columns of a table in stored order: table_name, ordinal
    (1-based), col_name, data_type (the catalog's SQL type name)."""
    fields = spark.table(name).schema.fields
    rows = [(name, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, col_name string, data_type string")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables and views of a database (the current one by default)."""
    db = database or spark.catalog.currentDatabase()
    shown = spark.sql(f"SHOW TABLES IN {db}")
    return shown.where(~F.col("isTemporary")).select(F.col("tableName").alias("table_name"))


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view and run ``sql`` over them."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# DuckDB reference: rows and filled user agents of the stored tables, which
# reads through the catalog must equal.
REGISTER_LANDED_TABLES_SQL = """
SELECT 'app_events' AS table_name, count(*) AS row_count, count(user_agent) AS user_agent_filled FROM app_events
UNION ALL
SELECT 'app_orders', count(*), count(user_agent) FROM app_orders
"""

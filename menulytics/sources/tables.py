"""Reading the app's stored tables.

Tables live under one root folder as ``<root>/<name>.parquet`` (a file or a
folder of part files). Reads go through ``spark.read.parquet`` so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from menulytics import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "topic_records": schemas.TOPIC_RECORDS,
    "http_requests": schemas.HTTP_REQUESTS,
    "route_map": schemas.ROUTE_MAP,
    "app_events": schemas.APP_EVENTS,
    "app_orders": schemas.APP_ORDERS,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table. Known tables are read with their declared schema,
    so a missing column is an error rather than silent inference."""
    df = spark.read.parquet(table_path(root, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        missing = [f.name for f in schema.fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"table {name} lacks columns {missing}")
        df = df.select([f.name for f in schema.fields])
    return df


def app_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_events")


def app_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "app_orders")


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def http_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "http_requests")


def route_map(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_map")

"""CSV export for analysts.

Written by the executors as a folder of part files, each with a header
line. A quote inside a value is written as two quotes, values holding a
comma, quote or newline are quoted, a null is an empty unquoted field and an
empty string is ``""``, and timestamps are ISO-8601 UTC text with
microseconds. Leading and trailing spaces are kept. Reading the folder back
with ``read_csv_export`` gives the rows exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# When reading, the CSV parser hands an unquoted empty field over as the
# null marker and a quoted empty field as the empty value; Spark then turns
# values equal to the null marker into null. A marker that cannot be typed
# into a field keeps the two apart.
_READ_NULL_MARKER = "\u0000"

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV part files under ``path``."""
    df.write.mode(mode).options(**_COMMON, nullValue="", emptyValue='""').csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export back with the given schema."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON, nullValue=_READ_NULL_MARKER, emptyValue="", multiLine="true")
        .csv(path)
    )


# DuckDB reference: the export read back equals the orders table.
EXPORT_ORDERS_CSV_SQL = "SELECT * FROM app_orders"

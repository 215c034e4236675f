"""Numpy views of the vectors in Arrow batches, as whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(rows: DataFrame, vector: str) -> int:
    """How many components most vectors have; 0 if there are none. Of equally common lengths
    the longest counts."""
    lengths = rows.where(F.col(vector).isNotNull()).groupBy(F.size(vector).alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def whole_numbers(column: pa.Array, length: int, scale: int, largest: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows whose vector has ``length`` components, all of them finite numbers, and for each of
    these rows its components x as floor(scale * x).

    Components beyond ``largest`` count as that, so that later sums stay exact.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), length), False))
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False)
    values = values.astype(np.float64).reshape(len(rows), length)
    finite = np.isfinite(values).all(axis=1)
    return rows[finite], np.floor(values[finite] * scale).clip(-largest, largest).astype(np.int64)

"""Contiguous shards of nearly equal byte size.

Documents are dealt by id into ordered ranges. Each range's total gives the bytes before
it, a running sum within the range gives the bytes before each document, and the global
offsets are cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.llm.storage import stored


def byte_balanced_shards(
    docs: DataFrame, shards: int = 16, id: str = "doc_id", text: str = "text", ranges: int | None = None
) -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    * ``size`` is the UTF-8 length of the text plus 1; a null text has no bytes, so its size
      is 1 and its checksum 0.
    * ``shard`` follows the order of ids: a document belongs to the shard that its middle
      byte falls into, so a shard's size is off its target by at most the size of the
      documents at its two ends. One text longer than a target may leave a shard empty.
    * ``slot`` numbers a shard's documents from 0 without gaps, in order of id. Rows that
      repeat an id keep one slot each. Rows without an id come first.
    * Other columns of ``docs`` are not read. An empty table gives an empty result.

    ``ranges`` is the number of id ranges; by default the session's shuffle partitions.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    content = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    sizes = docs.select(
        F.col(id).alias("doc_id"),
        (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    # The range of a row must not change between the uses below, so it is written down.
    ranged = stored(
        sizes.repartitionByRange(ranges, "doc_id", "text_crc32").withColumn("range", F.spark_partition_id()),
        "shard-sizes",
    )
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    starts = totals.select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before_range"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before_range"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    within = Window.partitionBy("range").orderBy("doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    # One row for each range: its size is bounded by the number of partitions.
    placed = (
        ranged.withColumn("bytes_to_end", F.sum("size").over(within))
        .withColumn("row", F.row_number().over(Window.partitionBy("range").orderBy("doc_id", "text_crc32")))
        .join(F.broadcast(starts), "range")
        .withColumn("twice_middle", 2 * (F.col("bytes_before_range") + F.col("bytes_to_end")) - F.col("size"))
        .withColumn("shard", F.expr(f"cast(twice_middle * {shards} div (2 * all_bytes) as int)"))
        .withColumn("position", F.col("rows_before_range") + F.col("row") - 1)
        .select("doc_id", "size", "text_crc32", "shard", "position")
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first_position"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first_position")).alias("slot")
    )

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.storage import stored

_CHUNK = 1 << 20


def _stars(node: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest links that connect what the given ones connect: each node with its smallest."""
    names, places = np.unique(np.concatenate([node, low]), return_inverse=True)
    a, b = places[: len(node)], places[len(node) :]
    root = np.arange(len(names))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    tied = np.flatnonzero(root != np.arange(len(names)))
    return names[tied], names[root[tied]]


def _contracted(links: DataFrame) -> DataFrame:
    """Links that connect the same nodes, as few as a task can tell from each million that it reads."""
    schema = links.schema

    def contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def rows() -> pa.RecordBatch:
            table = pa.Table.from_batches(waiting)
            node, low = _stars(table.column("node").to_numpy(), table.column("low").to_numpy())
            return pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], ["node", "low"])

        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= _CHUNK:
                yield rows()
                waiting, n = [], 0
        if n:
            yield rows()

    return links.mapInArrow(contract, schema)


def _only_stars(links: DataFrame) -> bool:
    """Whether each node is tied to a single one, and that one to no smaller node."""
    ends = F.array(F.struct(F.col("node").alias("node"), "low"), F.struct(F.col("low").alias("node"), "low"))
    lows = links.select(F.inline(ends)).groupBy("node").agg((F.min("low") < F.max("low")).alias("open"))
    return not lows.agg(F.max("open")).first()[0]


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return node and root (the smallest node reachable) for every node that has a link to
    another one.

    links: pairs of integers; repeated pairs and links of a node to itself are allowed. Tasks
    first thin out the links they hold, once where these are made and once where the written
    files are read. Then each round ties every node's neighbours to the smallest of them, first
    the larger neighbours and then the others, until only stars are left. Rounds grow with the
    logarithm of the longest path.
    """
    ends = [F.col(a), F.col(b)]
    links = links.select(F.greatest(*ends).alias("node"), F.least(*ends).alias("low")).where("node <> low")
    links = stored(_contracted(stored(_contracted(links), "links")), "links")
    while not _only_stars(links):
        both = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        lowest = both.groupBy("node").agg(F.min("low").alias("root")).withColumn("root", F.least("node", "root"))
        large = (
            both.join(lowest, "node").where("low > node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        )
        # A node without larger neighbours keeps its own link to its smallest one.
        large = large.union(lowest.where("root < node").select("node", F.col("root").alias("low"))).distinct()
        lowest = large.groupBy("node").agg(F.min("low").alias("root"))
        small = large.join(lowest, "node").select(F.col("low").alias("node"), F.col("root").alias("low"))
        small = small.union(lowest.select("node", F.col("root").alias("low")))
        links = stored(small.where("node <> low").distinct(), "links")
    return links.groupBy("node").agg(F.min("low").alias("root"))

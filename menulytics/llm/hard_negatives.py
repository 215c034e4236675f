"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Scores are exact inner products of whole numbers, found by table lookups. For every eight
dimensions of an anchor a table holds the sums of all 256 subsets of its components. A candidate's
components are split into bits, and the same bit of eight dimensions makes one byte, which is
the subset to look up. Doubling the running sum from one bit to the next gives the full product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.llm.storage import stored
from menulytics.llm.vectors import usual_length, whole_numbers

_ROWS = 2048  # candidates that are scored at a time
_ANCHORS = 64  # and anchors: a block of scores fits the processor's cache
_NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight dimensions: groups x 256 subsets x anchors."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((groups * 8, len(anchors)), np.int64)
    padded[: anchors.shape[1]] = anchors.T
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        half = 1 << bit
        tables[:, half : 2 * half] = tables[:, :half] + padded[bit::8][:, None]
    return tables


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The bytes of candidates: bits (highest first) x groups of eight dimensions x candidates.

    Negative numbers are in two's complement, so the first bit counts negatively.
    """
    largest = max(int(candidates.max(initial=0)), -int(candidates.min(initial=0)) - 1, 0)
    shifts = np.arange(largest.bit_length(), -1, -1)
    bits = (candidates.T[None] >> shifts[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")


def inner_products(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Exact inner products: candidates x anchors."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    found = np.empty_like(total)
    for i, plane in enumerate(planes):
        total *= 2
        for table, subsets in zip(tables, plane):
            np.take(table, subsets, axis=0, out=found, mode="clip")
            if i:
                total += found
            else:
                total -= found
    return total


class _Best:
    """The best few candidates of each slot, by falling score and then by rising id."""

    def __init__(self, slots: int, k: int):
        self.scores = np.full((slots, k), _NONE)
        self.ids = np.zeros((slots, k), np.int64)

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """scores: slots x candidates, with _NONE for those that don't count; ids ascend."""
        k, last = self.scores.shape[1], len(ids) - 1
        # A key orders by score and, where these are equal, by place.
        keys = np.where(scores == _NONE, _NONE, scores * _ROWS + np.arange(last, -1, -1))
        if last >= k:
            keys = np.partition(keys, last + 1 - k, axis=1)[:, -k:]
        scores = np.concatenate([self.scores[slots], np.where(keys == _NONE, _NONE, keys // _ROWS)], axis=1)
        ids = np.concatenate([self.ids[slots], ids[last - keys % _ROWS]], axis=1)
        order = np.lexsort((ids, ~scores), axis=1)[:, :k]
        self.scores[slots] = np.take_along_axis(scores, order, 1)
        self.ids[slots] = np.take_along_axis(ids, order, 1)

    def rows(self) -> Iterator[pa.RecordBatch]:
        slot, place = np.nonzero(self.scores != _NONE)
        columns = [slot, self.ids[slot, place], self.scores[slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slot", "id", "score"])


def _best_of_all(found: DataFrame, k: int) -> DataFrame:
    """The best ``k`` of each slot among those that the tasks found, with their rank from 1."""
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    id: str,
    vector: str,
    label: str,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    scale: int = 256,
    block_anchors: int = 8192,
) -> DataFrame:
    """Return anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows where ``anchor`` is true. The score of a row is its inner product with the
    anchor, each component x taken as floor(scale * x). An anchor's positives are the best
    ``positives`` other rows with its label. Each positive gets the best ``negatives`` rows with
    another label whose score is within ``percent`` of the positive's. Equal scores go by id.

    All anchors are scored against all rows, about ``block_anchors`` of them in one pass over the
    table; only these travel to the tasks, and a task keeps no more than the best few of each.

    Rows without id or label take no part, nor do null vectors, those with a null or non-finite
    component and those whose length isn't the usual one. Ids are whole numbers. Rows that repeat
    an id are candidates each, but one anchor. An empty table gives an empty result.
    """
    length = usual_length(rows, vector)
    largest = int(((1 << 51) // max(length, 1)) ** 0.5)
    names = {"id": F.col(id).cast("long"), "label": F.col(label).cast("long"), "vector": F.col(vector)}
    source = rows.select(*[c.alias(n) for n, c in names.items()], anchor.alias("anchor"))
    source = source.where("id is not null and label is not null")
    n_blocks = -(-source.where("anchor").count() // block_anchors)
    block = F.pmod(F.xxhash64("id"), F.lit(max(n_blocks, 1)))
    anchors = stored(source.where("anchor").select("id", "label", "vector", block.alias("block")), "anchors")

    def read(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """ids, labels and numbers of the rows that take part, by rising id."""
        kept, numbers = whole_numbers(batch["vector"], length, scale, largest)
        ids, labels = (batch[c].to_numpy(zero_copy_only=False)[kept] for c in ("id", "label"))
        order = np.lexsort((labels, ids))
        return ids[order], labels[order], numbers[order]

    def mined(table: pa.Table) -> DataFrame:
        ids, labels, numbers = read(table.combine_chunks().to_batches()[0])
        one = np.unique(ids, return_index=True)[1]
        ids, labels, numbers = ids[one], labels[one], numbers[one]

        def blocks(candidates: np.ndarray, chosen: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
            """Scores of candidates with the chosen anchors: anchors, candidates and their scores."""
            for start in range(0, len(candidates), _ROWS):
                planes = bit_planes(candidates[start : start + _ROWS])
                for at in range(0, len(chosen), _ANCHORS):
                    some = chosen[at : at + _ANCHORS]
                    scores = inner_products(planes, subset_sums(numbers[some]))
                    yield some, slice(start, start + _ROWS), np.ascontiguousarray(scores.T)

        def same_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _Best(len(ids), positives)
            for batch in batches:
                other_ids, other_labels, others = read(batch)
                for name in np.intersect1d(other_labels, labels):
                    rows = np.flatnonzero(other_labels == name)
                    for some, part, scores in blocks(others[rows], np.flatnonzero(labels == name)):
                        near = other_ids[rows[part]]
                        best.add(some, np.where(near == ids[some, None], _NONE, scores), near)
            yield from best.rows()

        schema = "slot long, id long, score long"
        partners = source.select("id", "label", "vector").mapInArrow(same_label, schema)
        partners = _best_of_all(partners, positives).toArrow()
        slot, partner, target = (partners[c].to_numpy() for c in ("slot", "id", "score"))
        place = slot * positives + partners["rank"].to_numpy() - 1
        targets = np.full(len(ids) * positives, _NONE)
        targets[place] = target

        def other_label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = _Best(len(targets), negatives)
            for batch in batches:
                other_ids, other_labels, others = read(batch)
                for some, part, scores in blocks(others, np.arange(len(ids))):
                    differs = other_labels[part] != labels[some, None]
                    for i in range(positives):
                        slots = some * positives + i
                        slots, of = slots[targets[slots] != _NONE], targets[slots] != _NONE
                        goal = targets[slots, None]
                        fits = (percent[0] * goal <= 100 * scores[of]) & (100 * scores[of] <= percent[1] * goal)
                        best.add(slots, np.where(differs[of] & fits, scores[of], _NONE), other_ids[part])
            yield from best.rows()

        found = _best_of_all(source.select("id", "label", "vector").mapInArrow(other_label, schema), negatives)
        pairs = pa.table({"slot": place, "anchor_id": ids[slot], "positive_id": partner, "positive_score": target})
        pairs = rows.sparkSession.createDataFrame(pairs)
        return found.join(F.broadcast(pairs), "slot").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )

    types = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = rows.sparkSession.createDataFrame([], types)
    for number in range(n_blocks):
        table = anchors.where(F.col("block") == number).toArrow()
        if table.num_rows:
            out = out.union(stored(mined(table), "hard-negatives"))
    return out

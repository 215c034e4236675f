"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are trained on all vectors, and all arithmetic is in whole numbers, so the result
doesn't depend on how the rows are spread. Nearest entries are found in the order of their
component sums: a part and an entry of d components whose sums differ by g are at least g * g / d
apart (squared), so most entries are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulytics.llm.storage import stored
from menulytics.llm.vectors import usual_length, whole_numbers

_TOGETHER = 256
_STEP = 16


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (of several the first) and the squared distance to it.

    The search starts where the part's sum falls among the entries' sorted sums and goes outward
    on both sides, until the squared gap of the sums over the dimension exceeds the best distance.
    Parts with similar sums are searched together, a few entries at a time.
    """
    dimension = parts.shape[1]
    order = np.argsort(entries.sum(axis=1), kind="stable")
    sums = entries.sum(axis=1)[order]
    ranked = entries[order].astype(np.float64)  # exact: distances stay below 2^53
    squares = (ranked**2).sum(axis=1)
    own = parts.sum(axis=1)
    best = np.empty(len(parts), np.int64)  # a distance and, for ties, the entry's number
    by_sum = np.argsort(own, kind="stable")
    for start in range(0, len(parts), _TOGETHER):
        rows = by_sum[start : start + _TOGETHER]
        some, mine = parts[rows].astype(np.float64), own[rows]
        length = (some**2).sum(axis=1)[:, None]
        found = np.full(len(rows), np.iinfo(np.int64).max)
        left = right = int(np.searchsorted(sums, mine[len(rows) // 2]))

        def within(gap: np.ndarray, found=found) -> bool:
            return bool((np.maximum(gap, 0) ** 2 <= found // len(entries) * dimension).any())

        def compare(low: int, high: int, found=found, some=some, length=length) -> None:
            distance = length - 2 * (some @ ranked[low:high].T) + squares[low:high]
            np.minimum(found, (distance.astype(np.int64) * len(entries) + order[low:high]).min(axis=1), out=found)

        compare(max(left - _STEP, 0), min(right + _STEP, len(entries)))
        left, right = left - _STEP, right + _STEP
        while left > 0 and within(mine - sums[left - 1]):
            compare(max(left - _STEP, 0), left)
            left -= _STEP
        while right < len(entries) and within(sums[right] - mine):
            compare(right, min(right + _STEP, len(entries)))
            right += _STEP
        best[rows] = found
    return best % len(entries), best // len(entries)


def _digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(
    rows: DataFrame,
    id: str,
    vector: str,
    label: str,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: int = 1024,
) -> DataFrame:
    """Return id, code, error, label_error and codebooks_sha256 for every vector.

    A component x counts as floor(scale * x), and a vector is cut into ``parts`` equal parts. A
    codebook for each part starts as that part of the vectors with the smallest ids. In each round
    every part goes to its nearest entry, and every entry becomes its parts' mean, rounded down.

    code: the entries' numbers, two hex digits each. error: the squared distance between the vector
    and its code. label_error: the sum of all errors with the same label, nulls together.
    codebooks_sha256: a digest of all entries.

    Null vectors, those with a null or non-finite component and those whose length isn't the usual
    one are left out. Rows that repeat an id each get a code. With fewer than ``entries`` vectors
    the codebooks are shorter, and an empty table gives an empty result.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, so at most 256 entries")
    length = usual_length(rows, vector)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    size = length // parts
    largest = int(((1 << 51) // max(size, 1)) ** 0.5)
    source = rows.select(F.col(id).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))

    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = source.where((F.size("vector") == length) & whole)
    first = kept.orderBy("id", "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    _, numbers = whole_numbers(first, length, scale, largest)
    codebooks = numbers.reshape(len(numbers), parts, size).transpose(1, 0, 2).copy()

    def assigned(batch: pa.RecordBatch, codebooks: np.ndarray):
        """The kept rows of a batch, their numbers by part, and each part's entry and distance."""
        kept, numbers = whole_numbers(batch.column("vector"), length, scale, largest)
        numbers = numbers.reshape(len(numbers), parts, size)
        found = [nearest_entries(numbers[:, p], codebooks[p]) for p in range(parts)]
        return kept, numbers, np.stack([f[0] for f in found], 1), np.stack([f[1] for f in found], 1)

    def totals(codebooks: np.ndarray):
        """For each component of each entry, how many parts chose the entry, and their sum."""

        def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n = np.zeros(codebooks.shape[:2], np.int64)
            total = np.zeros(codebooks.shape, np.int64)
            for batch in batches:
                _, numbers, code, _ = assigned(batch, codebooks)
                cell = code + np.arange(parts) * n.shape[1]
                np.add.at(n.ravel(), cell.ravel(), 1)
                np.add.at(total.ravel(), (cell[:, :, None] * size + np.arange(size)).ravel(), numbers.ravel())
            cells = np.flatnonzero(np.repeat(n.ravel(), size))
            columns = [cells, np.repeat(n.ravel(), size)[cells], total.ravel()[cells]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "n", "total"])

        return add

    for _ in range(rounds if codebooks.size else 0):
        sums = source.select("vector").mapInArrow(totals(codebooks), "cell long, n long, total long")
        sums = sums.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow()
        cell, n, total = (sums[c].to_numpy() for c in ("cell", "n", "total"))
        codebooks = codebooks.copy()
        codebooks.ravel()[cell] = total // n

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, _, code, distance = assigned(batch, codebooks)
            digits = code.astype(np.uint8).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            kept = pa.array(kept)
            columns = [
                batch.column("id").take(kept),
                batch.column("label").take(kept),
                pa.array(codes, pa.string()),
                pa.array(distance.sum(axis=1)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    schema = source.select("id", "label").schema.add("code", "string").add("error", "long")
    coded = source.limit(0).select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    if codebooks.size:
        coded = stored(source.mapInArrow(encode, schema), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id), "code", "error", "label_error", F.lit(_digest(codebooks)).alias("codebooks_sha256")
    )

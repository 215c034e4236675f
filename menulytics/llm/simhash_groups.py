"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Each text gets a 64-bit fingerprint of its word shingles. Fingerprints are cut into two
segments; if two differ in few bits, they differ in at most half as many within one of the
segments. So each fingerprint is filed under its own segment values and under those in a
small Hamming ball around them, and only fingerprints filed together are compared in full.
Places that too many fingerprints share are split by parts of the other segment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from menulytics.llm.components import connected_components
from menulytics.llm.storage import stored

_SEED = 42
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxh64_intdigest(s, _SEED) for s in shingles), np.uint64, len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every row."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"]
            )

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(compute, rows.select("doc_id").schema.add("fingerprint", "long"))


def _ball(radius: int) -> list[int]:
    """Every way to flip up to ``radius`` of a segment's 32 bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(32), r)]


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= max_bits


def _tree(members: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all members which a chain of near members connects, one for each
    member at most: a search that compares each member found with those not yet found."""
    left = members
    while len(left):
        found, left = [left[:1]], left[1:]
        while found and len(left):
            near = found.pop()
            for one in near:
                hit = _linked(left, one, max_bits)
                if hit.any():
                    yield np.full(hit.sum(), one), left[hit]
                    found.append(left[hit])
                    left = left[~hit]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys that holds a fingerprint with exactly this key."""
    segment = np.where(keys >> 32 & 1, prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(starts, append=len(keys))
    home = np.logical_or.reduceat(segment == (keys & 0xFFFFFFFF), starts)
    pairs = starts[home & (sizes == 2)]
    near = pairs[_linked(prints[pairs], prints[pairs + 1], max_bits)]
    found = [(prints[near], prints[near + 1])]
    for k in np.flatnonzero(home & (sizes > 2)):
        found.extend(_tree(prints[starts[k] : starts[k] + sizes[k]], max_bits))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _parts(key: Column, max_bits: int) -> Column:
    """``key`` joined with each of max_bits + 1 parts of the fingerprint's other segment.

    Fingerprints that differ in at most ``max_bits`` bits have at least one of the parts in common.
    """
    other = F.when(F.shiftright(key, 32) == 0, F.shiftrightunsigned("fingerprint", 32)).otherwise(
        F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    )
    n = min(max(max_bits + 1, 2), 32)
    edges = [32 * i // n for i in range(n + 1)]
    values = [
        F.shiftrightunsigned(other, low).bitwiseAND(F.lit((1 << high - low) - 1)) for low, high in zip(edges, edges[1:])
    ]
    # Bits of the result: 33 for the key, 16 for the part's value and those above for its number.
    return F.array(*[key + F.shiftleft(v + F.lit(i + 1 << 16), 33) for i, v in enumerate(values)])


def near_links(distinct: DataFrame, max_bits: int, crowd: int = 4000) -> DataFrame:
    """Links a, b that connect all fingerprints which a chain of steps of at most ``max_bits``
    bits connects. distinct: a column ``fingerprint`` without repeats.

    A pair whose segments differ is filed together twice, so only the fingerprint with the
    higher differing bit set visits the other's place. If more than ``crowd`` fingerprints have
    the same segment, the places that they are filed under are split.
    """
    flips = F.explode(F.array(*[F.lit(x) for x in _ball(max_bits // 2)]))
    low = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("fingerprint", 32)
    segments = distinct.select("fingerprint", F.explode(F.array(low, high.bitwiseOR(F.lit(1 << 32)))).alias("segment"))
    crowded = stored(segments.groupBy("segment").count().where(F.col("count") > crowd).select("segment"), "crowded")
    filed = (
        segments.select("fingerprint", "segment", flips.alias("flip"))
        .where("flip = 0 or (segment & cast(pow(2, floor(log2(flip))) as bigint)) <> 0")
        .select(F.col("segment").bitwiseXOR(F.col("flip")).alias("key"), "fingerprint")
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        waiting, n = [], 0

        def rows(keys, prints):
            a, b = _links(keys, prints, max_bits) if len(keys) else (prints, prints)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            waiting.append([batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)])
            n += batch.num_rows
            if n >= _CHUNK:
                keys, prints = (np.concatenate(x) for x in zip((keys, prints), *waiting))
                whole = np.searchsorted(keys, keys[-1])  # the last key may go on
                yield rows(keys[:whole], prints[:whole])
                keys, prints, waiting, n = keys[whole:], prints[whole:], [], 0
        keys, prints = (np.concatenate(x) for x in zip((keys, prints), *waiting))
        yield rows(keys, prints)

    if not crowded.isEmpty():
        around = crowded.select("segment", flips.alias("flip"))
        places = around.select(F.col("segment").bitwiseXOR(F.col("flip")).alias("place")).distinct()
        filed = filed.join(places, F.col("key") == F.col("place"), "left")
        key = F.when(F.col("place").isNull(), F.array("key")).otherwise(_parts(F.col("key"), max_bits))
        filed = filed.select(F.explode(key).alias("key"), "fingerprint")
    together = filed.repartition("key").sortWithinPartitions("key")
    return together.mapInArrow(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id: str, text: str) -> DataFrame:
    """The result of ``near_duplicate_groups`` with a fingerprint that names the group (root), for ids
    may be repeated in other groups."""
    prints = stored(fingerprints(docs, shingle_words, id, text), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    # Stored, as a task that also thinned out the links would need a second Python worker.
    links = stored(near_links(first, max_bits), "near-links")
    roots = connected_components(links)
    linked = first.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that a chain of links reaches. A null text counts as
    empty. Texts without words have fingerprint 0 and are linked like others. Rows that repeat
    an id are one document each; other columns are not read.
    """
    return _grouped(docs, shingle_words, max_bits, id, text).drop("root")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, one with the smallest id.

    Rows that repeat an id are judged one by one: each group keeps a row, the first by its text and
    other columns if several have the group's smallest id. Rows without an id all stay.
    """
    groups = stored(_grouped(docs, shingle_words, max_bits, id, text), "near-duplicate-groups")
    is_first = F.col("doc_id") == F.col("component_id")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or(is_first).alias("kept"))
    ids = stored(ids.where("not kept or rows > 1"), "repeated-documents")
    plain = docs.join(ids, docs[id] == ids["doc_id"], "left_anti")

    # Few rows repeat an id. Their fingerprints tell to which group each of them belongs.
    repeated = ids.where("kept").select("doc_id")
    rows = docs.join(repeated, docs[id] == repeated["doc_id"], "left_semi")
    rows = fingerprints(rows.select(F.struct("*").alias("row"), F.col(text).alias("text")), shingle_words, "row", "text")
    rows = rows.select(F.col("doc_id").alias("row"), F.col("fingerprint").alias("print"), F.col(f"doc_id.`{id}`").alias("id"))
    roots = groups.where(is_first).select("doc_id", "fingerprint", "root").distinct()
    rows = rows.join(roots, (F.col("id") == F.col("doc_id")) & (F.col("print") == F.col("fingerprint")))
    in_order = Window.partitionBy("root").orderBy("print", F.to_json("row"))
    one = rows.withColumn("nth", F.row_number().over(in_order)).where("nth = 1")
    return plain.unionAll(one.select("row.*"))

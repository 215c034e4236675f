"""Verbatim passages of test items in training documents, found with suffix arrays.

The documents of a partition are taken in shards of a few megabytes. Each shard's word
positions are sorted by the words that follow, which gives its suffix array; every suffix of
every test item is then searched in it by bisection, one more word at a time, which gives its
longest verbatim match and all places where its first words occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from menulytics.llm.storage import stored
from menulytics.llm.texts import ALPHANUMERIC, blocks, utf8, words


@dataclass(frozen=True)
class ItemWords:
    """The words of all items in one row, a gap after each item.

    names: the items' ids, sorted; vocabulary: sorted hashes of the words; tokens: a word's
    place in the vocabulary plus 1, or 0 for a gap; name: the place in names of each token's
    item; left: how many words the item still has from here; whole: how many it has in all.
    """

    names: list[str]
    vocabulary: np.ndarray
    tokens: np.ndarray
    name: np.ndarray
    left: np.ndarray
    whole: np.ndarray


def prepare_items(names: list[str], texts: list[str | None]) -> ItemWords:
    hashes, first = words(*utf8(pa.array(texts, pa.string())), ALPHANUMERIC)
    sizes = np.diff(first)
    vocabulary, ranks = np.unique(hashes, return_inverse=True)
    different, name = np.unique(np.array(names, object).astype(str), return_inverse=True)
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.zeros(int(np.sum(sizes + 1)), np.int32)
    real = np.ones(len(tokens), bool)
    real[ends] = False
    tokens[real] = ranks + 1
    left = np.repeat(ends, sizes + 1) - np.arange(len(tokens))
    return ItemWords(
        different.tolist(), vocabulary, tokens, np.repeat(name, sizes + 1), left, np.repeat(sizes, sizes + 1)
    )


def suffix_array(tokens: np.ndarray, depth: int) -> np.ndarray:
    """The positions of all tokens but 0, ordered by the ``depth`` tokens that start there.

    tokens: must end with ``depth`` zeros. The ranks of the first 1, 2, 4, ... tokens are
    combined in pairs.
    """
    at = np.flatnonzero(tokens)
    rank, known = tokens.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        pair = rank[at] * (int(rank.max()) + 1) + rank[at + step]
        known += step
        if known == depth:
            return at[np.argsort(pair, kind="stable")]
        rank[at] = np.unique(pair, return_inverse=True)[1] + 1
    return at[np.argsort(rank[at], kind="stable")]


def _bound(tokens, suffixes, low, high, depth, word, after):
    """Bisect the suffixes low..high for where the token at ``depth`` reaches ``word``
    (or, with ``after``, exceeds it)."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = tokens[suffixes[np.where(open_, middle, 0)] + depth]
        less = open_ & ((found <= word) if after else (found < word))
        low = np.where(less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


def search(tokens: np.ndarray, suffixes: np.ndarray, items: ItemWords, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every suffix of every item, the range of suffixes (from, to) that begin with its
    first ``window`` words, or with the whole of an item that is shorter. An empty range: none."""
    low, high = np.zeros(len(items.tokens), np.int64), np.zeros(len(items.tokens), np.int64)
    wanted = np.minimum(items.whole, window)
    active = np.flatnonzero((items.left >= wanted) & (wanted > 0))
    start, end = np.zeros(len(active), np.int64), np.full(len(active), len(suffixes), np.int64)
    depth = 0
    while len(active):
        word = items.tokens[active + depth]
        start = _bound(tokens, suffixes, start, end, depth, word, after=False)
        end = _bound(tokens, suffixes, start, end, depth, word, after=True)
        depth += 1
        done = (wanted[active] == depth) & (start < end)
        low[active[done]], high[active[done]] = start[done], end[done]
        going = (wanted[active] > depth) & (start < end)
        active, start, end = active[going], start[going], end[going]
    return low, high


def _matches(block: pa.RecordBatch, items: ItemWords, window: int) -> tuple[np.ndarray, pa.Array]:
    """The number of words of each text, and its longest verbatim matches."""
    hashes, first = words(*utf8(block.column("text")), ALPHANUMERIC)
    texts = len(first) - 1
    sizes = np.diff(first)
    owner = np.repeat(np.arange(texts), sizes)
    place = np.arange(len(hashes)) + owner  # a gap after each text
    tokens = np.zeros(len(hashes) + texts + window, np.int32)
    if len(items.vocabulary):
        spot = np.minimum(np.searchsorted(items.vocabulary, hashes), len(items.vocabulary) - 1)
        tokens[place] = np.where(items.vocabulary[spot] == hashes, spot + 1, 0)
    suffixes = suffix_array(tokens, window)
    low, high = search(tokens, suffixes, items, window)
    found = np.flatnonzero(low < high)
    wanted = np.minimum(items.whole[found], window)
    # Equal windows of an item occur at the same places, so one of them stands for all.
    one = np.unique(np.stack([items.name[found], low[found], wanted]), axis=1, return_index=True)[1]
    found, wanted = found[one], wanted[one]
    times = high[found] - low[found]
    name, size = np.repeat(items.name[found], times), np.repeat(wanted, times)
    at = suffixes[np.repeat(low[found] - np.cumsum(times) + times, times) + np.arange(times.sum())]
    # Windows of an item that follow one another in the text are one longer match.
    order = np.lexsort((at, size, name))
    name, at, size = name[order], at[order], size[order]
    starts = np.ones(len(at), bool)
    starts[1:] = (np.diff(at) != 1) | (np.diff(name) != 0) | (np.diff(size) != 0) | (size[1:] < window)
    ends = np.append(starts[1:], True)[: len(at)]
    name, at, size = name[starts], at[starts], at[ends] + size[ends] - at[starts]
    order = np.lexsort((name, at))
    name, at, size = name[order], at[order], size[order]
    text_starts = first + np.arange(texts + 1)
    text = np.searchsorted(text_starts, at, side="right") - 1
    values = pa.StructArray.from_arrays(
        [
            pa.array(at - text_starts[text]),
            pa.array(size),
            pa.array(items.names, pa.string()).take(pa.array(name)),
        ],
        ["start", "words", "item_id"],
    )
    return sizes, pa.ListArray.from_arrays(np.searchsorted(text, np.arange(texts + 1)).astype(np.int32), values)


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    keep: list[str],
    window: int = 10,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    items_bytes: int = 32 << 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return row (a struct of the columns ``keep``), n_words and matches for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A match
    is a longest passage that a text shares with an item, of at least ``window`` words or the whole
    of a shorter item; it has the item's id as a string, the first word's place in the text, and the
    number of words. Every ``window`` words in a row of a passage stand in the item, so it is a word
    for word copy unless the item repeats itself. A null text has no words; a null item and one without words
    match nothing, and an item without an id is named ''. Repeated documents each get their row.

    Items are searched in blocks of about ``items_bytes``, one after the other, so the executors
    never hold more than one block; the usual set of items is a single block.
    """
    spark = docs.sparkSession
    items = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(item_text).alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // items_bytes
    match = "array<struct<start: bigint, words: bigint, item_id: string>>"
    rows = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"), F.col(text).alias("text"), F.array().cast(match).alias("matches")
    )
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(prepare_items([r["name"] for r in own], [r["text"] for r in own]))
        last = part == parts - 1
        passed = ["row", "matches"] if last else ["row", "matches", "text"]

        def match_block(batches: Iterable[pa.RecordBatch], shared=shared, passed=passed) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, "text", shard_bytes):
                sizes, found = _matches(block, shared.value, window)
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c) for c in passed), pa.array(sizes.astype(np.int64)), found],
                    [*passed, "n_words", "found"],
                )

        schema = T.StructType([rows.schema[c] for c in passed]).add("n_words", "long").add("found", rows.schema["matches"].dataType)
        rows = rows.mapInArrow(match_block, schema).withColumn("matches", F.sort_array(F.concat("matches", "found")))
        if not last:
            rows = stored(rows.drop("found", "n_words"), "item-matches")
    return rows.select("row", "n_words", "matches")


def hit_words(matches: Column | str = "matches") -> Column:
    """How many words of a text lie inside any of its matches, which are in order of start."""
    zero = F.lit(0).cast("long")

    def add(seen: Column, match: Column) -> Column:
        end = match["start"] + match["words"]
        new = F.greatest(zero, end - F.greatest(match["start"], seen["end"]))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["hit"] + new).alias("hit"))

    return F.aggregate(matches, F.struct(zero.alias("end"), zero.alias("hit")), add, lambda seen: seen["hit"])

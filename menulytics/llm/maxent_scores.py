"""A hashed maximum-entropy language model with a class-factored softmax.

A word's probability is that of its class, given the words before it, times that of the word
within its class. The most frequent words have classes of their own. Other words share a class
with those that stand near the same frequent words, which brings together words of one language or
subject; within it their corpus counts decide. Words too rare to tell have the last class.

The classes' softmax has three features for each token: the last word, the word before it (a skip),
and the classes of the last three words. Its weights lie in one hashed table and are trained by
gradient steps that all partitions compute together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.llm.storage import stored
from menulytics.llm.texts import NOT_SPACE, blocks, mixed, utf8, words

_END = np.uint64(0xE0F)  # stands for the end of a text
_SALTS = (np.uint64(0x51ED270B), np.uint64(0xA24BAED5), np.uint64(0x9FB21C65))


@dataclass(frozen=True)
class Vocabulary:
    """What is known of the corpus's words.

    tokens, distinct: how many there are in the training texts. frequent: sorted hashes of the
    words that make up at least a fixed share of all tokens, with their training counts in
    times and their classes in group. own: how many classes hold one word only. class_size: for
    every class, training tokens plus distinct words, plus 1 in the last; 1 for those of one word.
    """

    tokens: int
    distinct: int
    frequent: np.ndarray
    times: np.ndarray
    group: np.ndarray
    own: int
    class_size: np.ndarray

    @property
    def classes(self) -> int:
        return len(self.class_size)


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of its end, and where each text starts."""
    hashes, first = words(*utf8(text), NOT_SPACE)
    texts = len(first) - 1
    out = np.full(len(hashes) + texts, _END, np.uint64)
    out[np.arange(len(hashes)) + np.repeat(np.arange(texts), np.diff(first))] = hashes
    return out, first + np.arange(texts + 1)


def _lookup(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return place, table[place] == values


def _classes(tokens: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    place, known = _lookup(tokens, vocabulary.frequent)
    if not len(vocabulary.group):
        return np.full(len(tokens), vocabulary.classes - 1)
    return np.where(known, vocabulary.group[place], vocabulary.classes - 1)


def _before(values: np.ndarray, starts: np.ndarray, start: int) -> np.ndarray:
    """Each token's value moved one place on; ``start`` at the start of a text."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[starts] = start
    return out


def _features(tokens: np.ndarray, classes: np.ndarray, starts: np.ndarray, buckets: int) -> list[np.ndarray]:
    """The weight rows of each token: for the last word, the one before it, and the last three classes."""
    last = _before(tokens, starts, 0)
    skip = _before(last, starts, 0)
    near = _before(classes.astype(np.uint64) + np.uint64(1), starts, 0)
    further = _before(near, starts, 0)
    group = (near << np.uint64(32)) ^ (further << np.uint64(16)) ^ _before(further, starts, 0)
    return [(mixed(x ^ salt) % np.uint64(buckets)).astype(np.int64) for x, salt in zip((last, skip, group), _SALTS)]


def _log_softmax(features: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    # Trained weights are small enough for exp().
    scores = np.take(weights, features[0], axis=0)
    for rows in features[1:]:
        scores += np.take(weights, rows, axis=0)
    scores += weights[-1]
    scores -= np.log(np.exp(scores) @ np.ones(weights.shape[1], np.float32))[:, None]
    return scores


def count_words(docs: DataFrame, text: str, training: Column, block_bytes: int) -> DataFrame:
    """word (its hash), n (tokens in all texts) and n_training of every word, and of the end."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", block_bytes):
            tokens, starts = _tokens(block.column("text"))
            learned = np.repeat(block.column("training").to_numpy(zero_copy_only=False).astype(bool), np.diff(starts))
            word, place, n = np.unique(tokens, return_inverse=True, return_counts=True)
            own = np.bincount(place[learned], minlength=len(word))
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(n), pa.array(own)], ["word", "n", "n_training"]
            )

    rows = docs.select(F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = rows.mapInArrow(count, "word long, n long, n_training long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_training").alias("n_training"))


def neighbours(docs: DataFrame, text: str, frequent: np.ndarray, anchors: np.ndarray, block_bytes: int, reach: int = 4) -> DataFrame:
    """How often each frequent word (by its place) stands within ``reach`` words of each anchor: word,
    anchor, n."""
    shared = docs.sparkSession.sparkContext.broadcast((frequent, np.sort(anchors), np.argsort(anchors)))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, sorted_anchors, order = shared.value
        for block in blocks(batches, "text", block_bytes):
            tokens, starts = _tokens(block.column("text"))
            text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            word, known = _lookup(tokens, frequent)
            anchor, is_anchor = _lookup(tokens, sorted_anchors)
            at = np.flatnonzero(is_anchor)
            found = []
            for step in (*range(-reach, 0), *range(1, reach + 1)):
                from_ = at[(at + step >= 0) & (at + step < len(tokens))]
                from_ = from_[(text[from_] == text[from_ + step]) & known[from_ + step]]
                found.append(word[from_ + step] * len(order) + order[anchor[from_]])
            pair, n = np.unique(np.concatenate(found), return_counts=True)
            columns = [pair // max(len(order), 1), pair % max(len(order), 1), n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "anchor", "n"])

    near = docs.select(F.col(text).alias("text")).mapInArrow(count, "word long, anchor long, n long")
    return near.groupBy("word", "anchor").agg(F.sum("n").alias("n"))


def build_vocabulary(
    docs: DataFrame, counts: DataFrame, text: str, own_classes: int, shared_classes: int, least_share: int, block_bytes: int
) -> Vocabulary:
    known = F.count_if(F.col("n_training") > 0)
    total, tokens, distinct = counts.agg(F.sum("n"), F.sum("n_training"), known).first()
    tokens, distinct = tokens or 0, distinct or 0
    # At most least_share words can each make up this share of all tokens.
    rows = counts.where(F.col("n") * least_share >= (total or 0)).select("word", "n_training").toArrow()
    frequent, times = rows["word"].to_numpy().view(np.uint64), rows["n_training"].to_numpy()
    order = np.argsort(frequent)
    frequent, times = frequent[order], times[order]
    own = np.lexsort((frequent, -times))[:own_classes]

    # A word belongs to the anchor that it stands near more often than the anchor's frequency explains.
    anchors = own[: shared_classes - 1]
    near = neighbours(docs, text, frequent, frequent[anchors], block_bytes)
    size = near.groupBy("anchor").agg(F.sum("n").alias("size"))
    share = F.struct((F.col("n") / F.col("size")).alias("share"), (-F.col("anchor")).alias("first"))
    best = near.join(F.broadcast(size), "anchor").groupBy("word").agg(F.max(share).alias("best"))
    best = best.select("word", (-F.col("best.first")).alias("anchor")).toArrow()
    group = np.full(len(frequent), own_classes + shared_classes - 1)
    group[best["word"].to_numpy()] = own_classes + best["anchor"].to_numpy()
    group[times == 0] = own_classes + shared_classes - 1
    group[own] = np.arange(len(own))

    class_size = np.bincount(group, times + (times > 0), minlength=own_classes + shared_classes)
    class_size[-1] = tokens + distinct - class_size[:-1].sum() + 1
    class_size[:own_classes] = 1
    return Vocabulary(tokens, distinct, frequent, times, group, own_classes, np.maximum(class_size, 1))


_PARTS = 128


def _added(sums: DataFrame, size: int) -> np.ndarray:
    """The total of arrays that came in parts: part, sums (float32). Each part is added up by one task,
    so the driver gets a single array, however many tasks there were."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("sums")):
                values = np.frombuffer(values.as_buffer(), np.float32)
                totals[part] = totals[part] + values if part in totals else values.astype(np.float64)
        columns = [pa.array(totals, pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in totals.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "sums"])

    out = np.zeros(size, np.float32)
    width = -(-size // _PARTS)
    for row in sums.repartition("part").mapInArrow(add, sums.schema).collect():
        values = np.frombuffer(row["sums"], np.float32)
        out[row["part"] * width : row["part"] * width + len(values)] = values
    return out


def train_weights(docs: DataFrame, vocabulary: Vocabulary, text: str, id: str, buckets: int, steps: int, block_bytes: int):
    """Weights of all features (the last row is the bias). Each step's gradient comes from another
    part of the documents, so together the steps see every document once."""
    shape = (buckets + 1, vocabulary.classes)
    weights = np.zeros(shape, np.float32)
    context = docs.sparkSession.sparkContext
    parts = docs.select(F.col(text).alias("text"), F.pmod(F.xxhash64(F.col(id)), F.lit(steps)).alias("step"))
    for step in range(steps):
        shared = context.broadcast((vocabulary, weights))

        def gradient(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            vocabulary, weights = shared.value
            seen, expected = np.zeros(weights.size), np.zeros(weights.shape[::-1])
            for block in blocks(batches, "text", block_bytes):
                tokens, starts = _tokens(block.column("text"))
                actual = _classes(tokens, vocabulary)
                features = _features(tokens, actual, starts[:-1], buckets)
                chances = np.exp(_log_softmax(features, weights)).T.astype(np.float64, order="C")
                for rows in features:
                    seen += np.bincount(rows * vocabulary.classes + actual, minlength=weights.size)
                    for total, chance in zip(expected, chances):
                        total += np.bincount(rows, chance, minlength=len(total))
                expected[:, -1] += chances.sum(axis=1)
                seen[-vocabulary.classes :] += np.bincount(actual, minlength=vocabulary.classes)
            both = np.concatenate([seen, expected.T.ravel()]).astype(np.float32)
            width = -(-len(both) // _PARTS)
            sums = [both[i * width : (i + 1) * width].tobytes() for i in range(_PARTS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_PARTS), pa.int32()), pa.array(sums, pa.binary())], ["part", "sums"])

        sums = parts.where(F.col("step") == step).select("text").mapInArrow(gradient, "part int, sums binary")
        seen, expected = _added(sums, 2 * weights.size).reshape(2, *shape)
        # A weight's curvature is about its expected count; four weights act on each token.
        weights = weights + np.clip((seen - expected) / (expected + 5), -4, 8) / 4
    return weights.astype(np.float32)


def score_texts(
    docs: DataFrame,
    training: Column,
    id: str = "doc_id",
    text: str = "text",
    buckets: int = 1 << 14,
    own_classes: int = 32,
    shared_classes: int = 16,
    steps: int = 4,
    least_share: int = 500_000,
) -> DataFrame:
    """Return doc_id, n_tokens, n_known, train_tokens, base_score and score for every row.

    Tokens are a text's words (runs without white space, A-Z in lower case) and one end.
    ``n_known`` counts those that occur in the texts where ``training`` is true; a null there
    counts as false. ``base_score`` is the log10 probability under word counts with one added to
    each, ``score`` the one under the model. A null text counts as empty and has only its end.
    Repeated rows each get their scores.

    Words with at least 1 / ``least_share`` of all tokens are scored where the text is; only the
    rarer ones are joined with their counts, so no key of that join is frequent.
    """
    counts = stored(count_words(docs, text, training, 4 << 20), "word-counts")
    vocabulary = build_vocabulary(
        docs.where(training), counts, text, own_classes, shared_classes, least_share, 4 << 20
    )
    weights = train_weights(docs.where(training), vocabulary, text, id, buckets, steps, 1 << 19)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = shared.value
        logs = np.log10(vocabulary.times + 1.0)
        sizes = np.log10(vocabulary.class_size)
        for block in blocks(batches, "text", 1 << 19):
            tokens, starts = _tokens(block.column("text"))
            actual = _classes(tokens, vocabulary)
            chance = _log_softmax(_features(tokens, actual, starts[:-1], buckets), weights)
            model = chance[np.arange(len(tokens)), actual] / np.log(10) - sizes[actual]
            place, near = _lookup(tokens, vocabulary.frequent)
            log = np.where(near, logs[place] if len(logs) else 0.0, 0.0)
            model += np.where(actual < vocabulary.own, 0.0, log)
            known = near & (vocabulary.times[place] > 0) if len(logs) else near
            rare = np.concatenate([[0], np.cumsum(~near)])[starts].astype(np.int32)
            columns = [
                block.column("row"),
                block.column("doc_id"),
                pa.array(np.diff(starts)),
                pa.array(np.add.reduceat(known.astype(np.int64), starts[:-1])),
                pa.array(np.add.reduceat(log, starts[:-1])),
                pa.array(np.add.reduceat(model, starts[:-1])),
                pa.ListArray.from_arrays(rare, pa.array(tokens[~near].view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "known", "log", "model", "rare"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("row", "doc_id").schema.add("n_tokens", "long").add("known", "long")
    schema = schema.add("log", "double").add("model", "double")
    schema = schema.add("rare", rows.select(F.array(F.lit(0).cast("long"))).schema[0].dataType)
    partial = stored(rows.mapInArrow(score, schema), "partial-scores")
    log = F.log10(F.col("n_training") + 1)
    rare = (
        partial.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n_training"), "word")
        .groupBy("row")
        .agg(F.sum(log).alias("rare_log"), F.count_if(F.col("n_training") > 0).alias("rare_known"))
    )
    none = F.lit(0)
    base = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return partial.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log") + F.coalesce("rare_log", none) - F.col("n_tokens") * base).alias("base_score"),
        (F.col("model") + F.coalesce("rare_log", none)).alias("score"),
    )

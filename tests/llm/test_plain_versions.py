"""Parts of the corpus operators against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from menulytics.llm import maxent_scores as lm
from menulytics.llm.byte_shards import byte_balanced_shards
from menulytics.llm.histogram_divergence import _distance
from menulytics.llm.length_histogram import SPLIT, encoded_lengths
from menulytics.llm.piece_viterbi import PieceCodec
from menulytics.llm.texts import mixed

SETTINGS = {"buckets": 1 << 10, "own_classes": 4, "shared_classes": 3, "steps": 2}


@pytest.fixture(scope="module")
def two_languages(spark):
    """Made-up texts, each first in one language and then in another, with words of their own."""
    rng = random.Random(4)
    words = {k: [k + "".join(rng.choices("xyz", k=3)) for _ in range(12)] for k in "ab"}
    texts = [" ".join([*rng.choices(words["a"], k=30), *rng.choices(words["b"], k=30)]) for _ in range(150)]
    return spark.createDataFrame([(i, t) for i, t in enumerate([*texts, "", None])], "doc_id long, text string")


def test_model_scores_equal_a_plain_softmax(two_languages):
    docs = two_languages
    counts = lm.count_words(docs, "text", F.lit(True), 1 << 20)
    vocabulary = lm.build_vocabulary(docs, counts, "text", 4, 3, 500_000, 1 << 20)
    weights = lm.train_weights(docs, vocabulary, "text", "doc_id", SETTINGS["buckets"], SETTINGS["steps"], 1 << 19)
    times = dict(zip(vocabulary.frequent.tolist(), vocabulary.times.tolist()))
    group = dict(zip(vocabulary.frequent.tolist(), vocabulary.group.tolist()))
    last_class = vocabulary.classes - 1

    def row(value: int, salt: np.uint64) -> int:
        return int(mixed(np.array([value], np.uint64) ^ salt)[0] % np.uint64(SETTINGS["buckets"]))

    def plain(text: str | None) -> float:
        tokens = lm._tokens(pa.array([text], pa.string()))[0].tolist()
        classes = [group.get(t, last_class) for t in tokens]
        total = 0.0
        for i, token in enumerate(tokens):
            one, two = ([*reversed(tokens[:i])] + [0, 0])[:2]
            near = ([c + 1 for c in reversed(classes[:i])] + [0, 0, 0])[:3]
            rows = [one, two, near[0] << 32 ^ near[1] << 16 ^ near[2]]
            rows = [row(x, salt) for x, salt in zip(rows, lm._SALTS)]
            scores = [sum(float(weights[r, c]) for r in [*rows, -1]) for c in range(vocabulary.classes)]
            total += scores[classes[i]] - math.log(sum(map(math.exp, scores)))
            if classes[i] >= vocabulary.own:
                total += math.log((times.get(token, 0) + 1) / vocabulary.class_size[classes[i]])
        return total / math.log(10)

    scores = {r["doc_id"]: r["score"] for r in lm.score_texts(docs, F.lit(True), **SETTINGS).collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for i in (0, 1, 2, 150, 151):
        assert scores[i] == pytest.approx(plain(texts[i]), abs=1e-3)
    # The chances of a class's words, and of an unseen word in the last class, add up to one.
    for c in range(vocabulary.own, vocabulary.classes):
        sizes = [times[w] + 1 for w in group if group[w] == c]
        assert sum(sizes) + (c == last_class) == vocabulary.class_size[c] or not sizes


def test_order_and_context_count(spark, two_languages):
    rng = random.Random(7)
    rows = [(r["doc_id"], r["text"], True) for r in two_languages.where("text <> ''").collect()]
    for i, text, _ in rows[:50]:
        words = text.split()
        rng.shuffle(words)
        rows.append((1000 + i, " ".join(words), False))
    docs = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    scores = {r["doc_id"]: r for r in lm.score_texts(docs, F.col("learn"), **SETTINGS).collect()}
    assert all(scores[i]["score"] > scores[1000 + i]["score"] + 1 for i in range(50))
    assert all(scores[i]["score"] > scores[i]["base_score"] + 5 for i in range(50))


def test_distances_equal_the_formula(spark):
    rng = random.Random(1)
    rows = [([rng.choice([0.0, 1.0, 5.0]) for _ in range(4)], [rng.random() for _ in range(4)]) for _ in range(50)]
    rows += [([1.0, 0.0], [0.0, 2.0]), ([1.0, 3.0], [2.0, 6.0])]

    def plain(a: list[float], b: list[float]) -> float:
        p, q = ([x / (sum(v) or 1) for x in v] for v in (a, b))
        middle = [(x + y) / 2 for x, y in zip(p, q)]
        divergence = sum(x * math.log2(x / m) / 2 for v in (p, q) for x, m in zip(v, middle) if x)
        return math.sqrt(max(0.0, divergence))

    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    found = df.select("a", "b", _distance(F.col("a"), F.col("b")).alias("d")).collect()
    assert all(r["d"] == pytest.approx(plain(r["a"], r["b"]), abs=1e-7) for r in found)


def test_encoded_lengths_equal_merging_pairs_by_rank(spark):
    rng = random.Random(2)
    ranks = {bytes([b]): b for b in range(256)}
    while len(ranks) < 400:
        pair = rng.choice([*ranks][97:123] + [*ranks][256:]) + rng.choice([b"a", b"b", b"c", b"\xc3", b"\xa9"])
        ranks.setdefault(pair, len(ranks))

    def plain(text: str) -> int:
        total = 0
        for part in regex.findall(SPLIT, text):
            tokens = [bytes([b]) for b in part.encode()]
            while True:
                pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if a + b in ranks]
                if not pairs:
                    break
                i = min(pairs)[1]
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            total += len(tokens)
        return total

    texts = ["".join(rng.choices("aabbccdé 1\n", k=rng.randrange(60))) for _ in range(200)]
    encoding = tiktoken.Encoding("small", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").coalesce(1)
    assert [r["tokens"] for r in encoded_lengths(docs, encoding).collect()] == [*map(plain, texts), 0]


def test_sizes_and_checksums_are_those_of_the_bytes(spark):
    texts = ["", "é", "a" * 1000, "日本 text", None]
    rows = byte_balanced_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(b) + 1, zlib.crc32(b)) for i, b in data.items()}


def test_pieces_have_the_best_score_of_all_segmentations():
    rng = random.Random(3)
    text = sorted({"".join(rng.choices("abcé", k=rng.randrange(1, 5))) for _ in range(40)} - {"c"})
    pieces = [*text, *(f"<{b}>" for b in range(256))]
    scores = [-rng.uniform(1, 9) * len(t) ** 0.5 for t in text] + [0.0] * 256
    codec = PieceCodec(pieces, scores, range(len(text), len(pieces)), [])
    score = dict(zip(text, scores))
    unknown = min(scores) - 10

    def best(word: str) -> float:
        @cache
        def upto(end: int) -> float:
            if not end:
                return 0.0
            found = [upto(end - len(p)) + s for p, s in score.items() if word.endswith(p, 0, end) and len(p) <= end]
            return max([x for x in found if x > -math.inf], default=upto(end - 1) + unknown)

        return upto(len(word))

    def worth(ids: tuple[int, ...]) -> float:
        spelled = [i - len(text) for i in ids if i >= len(text)]
        characters = sum(b & 0xC0 != 0x80 for b in spelled)
        return sum(scores[i] for i in ids if i < len(text)) + characters * unknown

    words = ["".join(rng.choices("abcé", k=rng.randrange(1, 12))) for _ in range(400)]
    short = codec._encode_short([w.encode() for w in words])
    for word, ids in zip(words, short):
        assert worth(ids) == pytest.approx(best(word))
        assert worth(codec._encode_long(word.encode())) == pytest.approx(best(word))


@pytest.mark.parametrize("extra", [[], ["a▁b", "▁b▁"], ["a\n", "\n\n"]])
def test_texts_are_cut_where_no_piece_is(extra):
    """Parts of a text that are encoded by themselves give what the whole text gives."""
    rng = random.Random(5)
    text = sorted({*extra, "a", "b", "▁", "▁▁", "▁a", "ab", "é", "\n"})
    pieces = [*text, *(f"<{b}>" for b in range(256))]
    codec = PieceCodec(pieces, [-rng.uniform(1, 9) for _ in text] + [0.0] * 256, range(len(text), len(pieces)), [])
    texts = ["".join(rng.choices("aabbé \n\x00x", k=rng.randrange(90))) for _ in range(500)]
    whole = [list(codec._encode_long(f" {t}".replace(" ", "▁").encode())) for t in texts]
    assert codec.encode(texts) == whole
    assert [codec.decode(ids) for ids in whole] == texts


def test_encoding_keeps_no_words():
    """A worker's memory stays the same however many different words it has encoded."""
    pieces = [*"0123456789▁", *(f"<{b}>" for b in range(256))]
    codec = PieceCodec(pieces, [-1.0] * 11 + [0.0] * 256, range(11, len(pieces)), [])
    codec.encode(["1"])
    tracemalloc.start()
    codec.encode([" ".join(map(str, range(20_000)))])
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 100_000

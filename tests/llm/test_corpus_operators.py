"""Each corpus operator against a plain version on small rows that the tests make up."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from corpus_pipeline import identify_language
from menulytics.llm import language_ppm
from menulytics.llm.byte_shards import byte_balanced_shards
from menulytics.llm.components import connected_components
from menulytics.llm.histogram_divergence import judge_documents
from menulytics.llm.language_ppm import fit_language_model, predict_language
from menulytics.llm.length_histogram import length_histogram
from menulytics.llm.license_alignment import TEXTS, LicenseScanner, align, scan_licenses, usual_notices
from menulytics.llm.maxent_scores import score_texts
from menulytics.llm.personal_data import KINDS, find_personal_data, fit_span_model, redact
from menulytics.llm.piece_viterbi import PieceCodec, encode_pieces
from menulytics.llm.simhash_groups import near_duplicate_groups, near_links, without_near_duplicates
from menulytics.llm.suffix_matches import benchmark_matches, hit_words
from menulytics.llm.texts import utf8

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, shard string"
WORDS = "the cat sat on a mat and then it ran off to find some food near old barns by rivers".split()


def _texts() -> list[str | None]:
    rng = random.Random(5)
    plain = [" ".join(rng.choices(WORDS, k=rng.choice([1, 5, 60, 200]))) for _ in range(40)]
    return [*plain, plain[3], plain[3], None, "", "  \n\t ", "é" * 3000, "word " * 5000, plain[2].upper()]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents: nulls, empty, very long, repeated and clashing column names."""
    rows = [(i, t, "en" if i % 5 else None, None, len(t or ""), "x", "y") for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.limit(0)
    results = [
        byte_balanced_shards(none),
        near_duplicate_groups(none),
        without_near_duplicates(none),
        predict_language(none, fit_language_model(none), keep=["doc_id"]),
        judge_documents(none),
        score_texts(none, F.lit(True)),
        benchmark_matches(none, none, keep=["doc_id"], item_id="doc_id"),
        scan_licenses(none, keep=["doc_id"]),
        length_histogram(none.select(F.length("text").cast("long").alias("tokens"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(byte_balanced_shards(docs, shards=4).collect(), key=lambda r: (r["shard"], r["slot"]))
    assert len(rows) == docs.count()
    assert [r["doc_id"] for r in rows] == sorted(r["doc_id"] for r in rows)
    for shard in {r["shard"] for r in rows}:
        own = [r["slot"] for r in rows if r["shard"] == shard]
        assert own == list(range(len(own)))
    total, longest = sum(r["size"] for r in rows), max(r["size"] for r in rows)
    assert all(abs(sum(r["size"] for r in rows if r["shard"] == s) - total / 4) <= longest for s in range(4))


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    roots = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in roots} == {i: 0 for i in range(1, 61)} | {101: 100}


def test_components_of_links_spread_over_many_tasks(spark):
    """No task holds a whole component, and negative and repeated nodes occur."""
    rng = random.Random(5)
    links = [(rng.randint(-400, 400), rng.randint(-400, 400)) for _ in range(450)]
    links += [(n, 1000) for n in range(1001, 1100)] + links[:20] + [(None, 3), (5, None)]
    root = {n: n for link in links[:-2] for n in link}
    while any(root[a] != root[b] for a, b in links[:-2]):
        for a, b in links[:-2]:
            root[a] = root[b] = min(root[a], root[b])
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(40)).collect()
    assert len(rows) == len({r["node"] for r in rows})
    assert {r["node"]: r["root"] for r in rows} == {n: r for n, r in root.items() if n != r}


@pytest.mark.parametrize("crowd", [4000, 20])
def test_near_links_connect_what_brute_force_connects(spark, crowd):
    """With a low limit, the places of the segments that many fingerprints share are split."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    centres += [centres[0] ^ rng.getrandbits(32) for _ in range(10)] + [centres[0] ^ rng.getrandbits(32) << 32 for _ in range(10)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(12)}
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    roots = connected_components(near_links(spark.createDataFrame(signed, "fingerprint long"), 3, crowd)).collect()
    found = {r["node"]: r["root"] for r in roots}
    left, expected = {p for p, in signed}, set()
    while left:
        group = todo = {left.pop()}
        while todo:
            todo = {p for p in left if any(((p ^ q) & (2**64 - 1)).bit_count() <= 3 for q in todo)}
            left -= todo
            group = group | todo
        expected.add(frozenset(group))
    got: dict[int, set[int]] = {}
    for p, in signed:
        got.setdefault(found.get(p, p), set()).add(p)
    assert {frozenset(g) for g in got.values()} == expected


def test_near_duplicate_removal_keeps_one_of_each(docs):
    kept = [r["doc_id"] for r in without_near_duplicates(docs).collect()]
    texts = _texts()
    assert len(kept) == len(set(kept)) and not {40, 41} & set(kept)
    assert {texts[i] for i in kept} >= set(texts[:2])


def test_each_group_keeps_a_row_though_ids_repeat(spark):
    texts = ["one text of some words about cats", "another one on boats and the sea", "a third that speaks of old trains"]
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (6, texts[1]), (7, texts[2]), (5, texts[2]), (5, texts[2]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, without_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(3, texts[0]), (5, texts[1]), (5, texts[2]), (None, texts[0])], key=str)


def test_languages_of_unseen_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": "ba na ta ra".split(), "bb": "sch ung ker zwi".split()}
    make = lambda k: " ".join("".join(rng.choices(sounds[k], k=3)) for _ in range(30))
    learned = spark.createDataFrame([(i, make(k), k) for i in range(40) for k in sounds], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([("aa", make("aa")), ("bb", make("bb")), ("und", None), ("und", "12 34")], "want string, text string")
    rows = predict_language(asked, fit_language_model(learned), keep=["want"]).collect()
    assert all(r["row"]["want"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows)


def test_languages_of_long_texts_are_learned(spark):
    long = {"aa": "ba na ta ra " * 3000, "bb": "sch ung ker zwi " * 3000}
    learned = spark.createDataFrame([(t, k) for k, t in long.items()] + [("short words", "cc")], "text string, lang string")
    rows = predict_language(learned, fit_language_model(learned), keep=["lang"]).collect()
    assert all(r["row"]["lang"] == r["lang_pred"] for r in rows)


def test_texts_without_any_label_stay_in_the_corpus(spark):
    docs = spark.createDataFrame([("some words", None), ("日本", None), ("12 34", None), (None, None)], "text string, lang string")
    assert {r["text"] for r in identify_language(spark, docs, "").collect()} == {"some words", "日本"}


def test_language_sample_is_bounded_and_without_copies(spark):
    # No row has an id, and most share one text.
    rows = [(None, f"text {max(0, i - 5000)}", "aa") for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = [r["text"] for r in language_ppm.training_sample(docs, "lang", "text", 20, 16_384).collect()]
    assert 5 < len(learned) == len(set(learned)) <= 20


def _plain_code_length(text: str, learned: list[str], width: int) -> float:
    """Bits of a text by the same rules, one byte at a time, with counts kept in dictionaries."""
    follows: dict[bytes, Counter] = {}
    for t in learned:
        data = b"   " + t.encode()
        for i in range(3, len(data)):
            for order in range(4):
                follows.setdefault(data[i - order : i], Counter())[data[i]] += 1

    def chance(context: bytes | None, byte: int, taken: frozenset = frozenset()) -> float:
        if context is None:
            return 1 / width
        seen, shorter = follows.get(context), context[1:] if context else None
        if not seen:
            return chance(shorter, byte)
        total = sum(seen.values()) + len(seen)
        if byte in seen:
            return seen[byte] / total
        rest = 1 - sum(chance(shorter, b) for b in seen)
        return len(seen) / total * chance(shorter, byte) / rest

    data = b"   " + text.encode()
    return -sum(math.log2(chance(data[i - 3 : i], data[i])) for i in range(3, len(data)))


def test_code_lengths_equal_a_plain_version(spark):
    learned = {"aa": ["ba na ta", "na ba ra é"], "bb": ["sch ung ker", "zwi ung"]}
    docs = spark.createDataFrame([(t, k) for k, texts in learned.items() for t in texts], "text string, lang string")
    models = fit_language_model(docs)
    width = models[0].width
    texts = ["ba ta", "ung nah", "é"]
    found = language_ppm.code_lengths(*utf8(pa.array(texts)), models[0])
    expected = [[_plain_code_length(t, learned[k], width) for k in ("aa", "bb")] for t in texts]
    assert np.allclose(found, expected, rtol=1e-3)


@pytest.mark.parametrize("max_cells", [1 << 20, 1 << 27])
def test_every_one_of_many_languages_is_learned(spark, max_cells):
    rng = random.Random(9)
    words = {f"l{i:03d}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(4)] for i in range(230)}
    docs = spark.createDataFrame([(" ".join(w * 3), k) for k, w in words.items()], "text string, lang string")
    models = fit_language_model(docs, max_cells=max_cells)
    assert sum(len(m.languages) for m in models) == 230 and (len(models) > 1) == (max_cells < 1 << 27)
    rows = predict_language(docs, models[:4], keep=["lang"]).collect()
    known = {x for m in models[:4] for x in m.languages}
    assert all((r["row"]["lang"] == r["lang_pred"]) == (r["row"]["lang"] in known) and 0 < r["score"] <= 1 for r in rows)


def test_quality_counts(docs):
    rows = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    texts = _texts()
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        twice = {k + j for k, w in enumerate(windows) if len(words) < 300 and windows.count(w) > 1 for j in range(3)}
        assert rows[i]["n_words"] == len(words)
        assert len(words) >= 300 or rows[i]["n_repeat_words"] == len(twice)
    assert rows[texts.index("word " * 5000)]["base_failed"] and not rows[42]["kept"]


def test_quality_of_many_languages_and_of_texts_without_common_words(spark):
    # Made-up languages: a few common words among many rare ones. The last has no lower case.
    rng = random.Random(9)
    rows = []
    for k in range(61):
        letters = "กขคงจฉชซ" if k == 60 else "abcdefghijklmnop"
        word = lambda n: "".join(rng.choices(letters, k=n))
        common = [word(3) for _ in range(8)]
        text = lambda share: " ".join(rng.choice(common) if rng.random() < share else word(7) for _ in range(300))
        rows += [(f"{k}", text(0.4), f"l{k}") for _ in range(4 if k == 60 else 8)]
        rows += [("junk", text(0), f"l{k}")] if k < 60 else []
    judged = judge_documents(spark.createDataFrame(rows, "doc_id string, text string, lang string")).collect()
    assert len(judged) == len(rows)
    assert all(r["kept"] == (r["doc_id"] != "junk") for r in judged)


def test_base_scores(docs):
    rows = {r["doc_id"]: r for r in score_texts(docs, F.col("doc_id") % 2 == 0, least_share=20).collect()}
    texts = [(t or "").lower().split() + [None] for t in _texts()]
    learned = [w for i, t in enumerate(texts) if i % 2 == 0 for w in t] + texts[0]  # one row comes twice
    counts = {w: learned.count(w) for w in {w for t in texts for w in t}}
    distinct = sum(c > 0 for c in counts.values())
    for i, words in enumerate(texts):
        score = sum(np.log10((counts[w] + 1) / (len(learned) + distinct + 1)) for w in words)
        assert rows[i]["base_score"] == pytest.approx(score) and rows[i]["score"] < 0
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))


@pytest.mark.parametrize("items_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, items_bytes):
    passage = _texts()[3].split()[:14] if len(_texts()[3].split()) > 14 else WORDS[:14]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, "barns"), (3, None), (None, "absent words")], "item_id long, text string")
    rows = benchmark_matches(docs, items, keep=["doc_id"], items_bytes=items_bytes)
    rows = {r["doc_id"]: r for r in rows.select("row.doc_id", "matches", hit_words().alias("hit")).collect()}
    for i, text in enumerate(_texts()):
        words, hit = (text or "").lower().split(), set()
        for k in range(len(words)):
            hit |= {k} if words[k] == "barns" else set()
            hit |= set(range(k, k + 10)) if any(words[k : k + 10] == passage[j : j + 10] for j in range(5)) else set()
        assert rows[i]["hit"] == len(hit), i


def test_a_repetitive_item_in_a_repetitive_text(spark):
    """All windows of item and text are equal, so pairing them would take hundreds of millions of rows."""
    docs = spark.createDataFrame([(1, "no " * 1_000_000), (2, "yes and " * 8 + "no " * 12)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "no " * 400), ("b", "no no no")], "item_id string, text string")
    found = benchmark_matches(docs, items, keep=["doc_id"]).select("row.doc_id", "n_words", hit_words().alias("hit"))
    assert sorted(map(tuple, found.collect())) == [(1, 1_000_000, 1_000_000), (2, 28, 12)]


def test_length_histogram(spark):
    sizes = [0, 3, 3, 1500, 5000]
    rows = length_histogram(spark.createDataFrame([(n,) for n in sizes], "tokens long")).collect()
    assert {r["context_limit"]: (r["n_docs"], r["n_longer"], r["tokens_fitting"], r["truncated_tokens"]) for r in rows} == {
        limit: (sizes.count(limit), sum(n > limit for n in sizes), sum(n for n in sizes if n <= limit), sum(min(n, limit) for n in sizes))
        for limit in set(sizes)
    }


def test_license_notices():
    scan = LicenseScanner().scan
    text = "some words Licensed under the Apache License, Version 2.0. more words. Released under the MIT License. " * 2
    assert [m.license for m in scan(text)] == ["Apache-2.0", "MIT"] * 2
    assert scan("the license of a driver") == scan(None) == []
    assert align("a b c d".split(), "x a c b d".split())[0] == (0, 1)


@pytest.mark.parametrize(
    "notice, license",
    [
        ("Licensed under the BSD License", "BSD"),
        ("Licensed under the Example License", None),
        ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("Licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"),
        ("Released under the ISC License", "ISC"),
        ("Released under CC0 1.0", "CC0-1.0"),
        ("subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"),
        ("SPDX-License-Identifier: MIT", "MIT"),
        ("SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
        ("Licensed under MIT", "MIT"),
        ("Licensed under GPLv3", "GPL-3.0"),
        ("Licensed under the BSD 2-Clause", "BSD-2-Clause"),
        ("This code is MIT licensed", "MIT"),
        ("an MIT-licensed parser", "MIT"),
        ("MIT has licensed the patent", None),
        ("It is not licensed under the GPL version 3", None),
        ("It isn't released under the MIT License", None),
        ("It may not be distributed under the GNU Lesser General Public License, version 2.1 or later", None),
        ("It is no longer available under Apache 2.0 License", None),
    ],
)
def test_license_notices_are_told_apart(notice, license):
    found = [m.license for m in LicenseScanner().scan(f"Some words. {notice}. More words.")]
    assert found == ([license] if license else [])


def test_tags_may_name_several_licenses():
    found = LicenseScanner().scan("// SPDX-License-Identifier: (MIT OR Apache-2.0) AND ISC\nint or_mit = 1;")
    assert [m.license for m in found] == ["MIT", "Apache-2.0", "ISC"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abcde"), max_size=9), st.permutations("abcdefgh"), st.integers(0, 8))
def test_alignment_against_all_common_subsequences(a, b, cut):
    """Aligned words are a common subsequence, and a longest one if no word is repeated."""

    def longest(x, y):
        sizes = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i, p in enumerate(x):
            for j, q in enumerate(y):
                sizes[i + 1][j + 1] = sizes[i][j] + 1 if p == q else max(sizes[i][j + 1], sizes[i + 1][j])
        return sizes[-1][-1]

    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and len(pairs) <= longest(a, b)
    assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    distinct = sorted("abcdefgh")[cut:]
    assert len(align(distinct, b)) == longest(distinct, b)


def test_affero_terms_differ_from_the_general_ones():
    folder = files("menulytics.llm") / "licenses"
    general = (folder / "GPL-3.0.txt").read_text("utf-8")
    affero = next(text for name, text, key in usual_notices() if name == "AGPL-3.0" and len(text) > 10_000)
    assert "interacting with it remotely" in affero and "interacting with it remotely" not in general
    for text, license in [(general, "GPL-3.0"), (affero, "AGPL-3.0")]:
        assert max(LicenseScanner().scan(text), key=lambda m: m.aligned).license == license


def test_license_texts_are_told_apart():
    scanner = LicenseScanner()
    for license in TEXTS:
        text = (files("menulytics.llm") / "licenses" / f"{license}.txt").read_text("utf-8")
        longest = max(scanner.scan(f"Some words. {text} More words."), key=lambda m: m.aligned)
        assert longest.license == license and longest.coverage > 0.95


def test_near_links_take_one_python_step_at_a_time(docs, monkeypatch):
    """Two steps in a row would keep twice as many Python workers, each with its memory."""
    plans = []

    def noted(links):
        plans.append(links._jdf.queryExecution().toString())
        return connected_components(links)

    monkeypatch.setattr("menulytics.llm.simhash_groups.connected_components", noted)
    near_duplicate_groups(docs)
    assert len(plans) == 1 and "MapInArrow" not in plans[0]


def test_pieces_round_trip(docs):
    codec = PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["", "  a  b ", "▁x ▁", "日本\n\t😀 \x00", "a" * 300, "naïve café"]
    assert [codec.decode(ids) for ids in codec.encode(texts)] == texts
    assert {r["round_trip"] for r in encode_pieces(docs, codec, keep=["doc_id"]).collect()} == {True, None}


def test_personal_data_is_found_and_redacted(spark):
    # Made-up contact data.
    rows = [
        ("mail é a.b@mail.example.com now", ["email"], "mail é <email> now"),
        ("+1 (555) 555-0100", ["phone"], "<phone>"),
        ("4111 1111 1111 1111 and 10.0.0.256 and 10.0.0.7", ["card", "ip"], "<card> and 10.0.0.256 and <ip>"),
        ("nothing here", [], "nothing here"),
        (None, [], None),
    ]
    df = spark.createDataFrame([(t,) for t, *_ in rows], "text string")
    found = find_personal_data(F.col("text"), [0])
    got = df.select(found["exact"]["kind"].alias("kinds"), redact(F.col("text"), found["spans"]).alias("text")).collect()
    assert [([KINDS[k] for k in r["kinds"]], r["text"]) for r in got] == [(k, t) for _, k, t in rows]


def test_trees_add_loose_forms_but_no_look_alikes(spark):
    """Made-up contacts, the ones with cue words in exact form, and order numbers of the same shape."""
    rng = random.Random(12)

    def number(*sizes: int) -> str:
        return " ".join("".join(rng.choices("123456789", k=n)) for n in sizes)

    texts = []
    for i in range(900):
        who = "".join(rng.choices("abcdefg", k=6))
        texts += [
            f"Please call +1 {number(3, 3, 4)} today",
            f"order {number(3, 3, 4)} was sent",
            f"write to {who}@{who}.example.org soon",
            f"{i} pieces @ {i % 90 + 10}.{i % 90 + 10} each",
        ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = fit_span_model(docs)
    asked = {
        "Please call 555 555 0100 today": ["phone"],
        "order 555 555 0100 was sent": [],
        "write to jane [at] mail [dot] example [dot] org soon": ["email"],
        "7 pieces @ 12.50 each": [],
        "call +1 555 555 0100 or 4111 1111 1111 1111": ["phone", "card"],
    }
    df = spark.createDataFrame([(t,) for t in asked], "text string")
    found = find_personal_data(F.col("text"), added)
    rows = df.select("text", found.alias("found"), redact(F.col("text"), found["spans"]).alias("redacted")).collect()
    assert {r["text"]: [KINDS[s["kind"]] for s in r["found"]["spans"]] for r in rows} == asked
    assert {r["text"]: [tuple(s) for s in r["found"]["exact"]] for r in rows} == {t: _plain_spans(t) for t in asked}
    assert "Please call <phone> today" in {r["redacted"] for r in rows}


def test_trees_learn_from_every_document(spark):
    """Made-up phone numbers in so few of many documents that only all of them together suffice."""
    number = F.concat_ws(" ", *[F.lpad((F.col("doc_id") * k % 899 + 100).cast("string"), 3, "1") for k in (7, 31)], F.lit("4821"))
    contact = F.when(F.col("doc_id") % 1600 == 0, F.concat(F.lit("Please call +1 "), number, F.lit(" today")))
    other = F.when(F.col("doc_id") % 1600 == 1, F.concat(F.lit("order "), number, F.lit(" was sent")))
    docs = spark.range(400_000).withColumnRenamed("id", "doc_id").withColumn("text", F.coalesce(contact, other, F.lit("")))
    df = spark.createDataFrame([("Please call 555 555 0100 today",), ("order 555 555 0100 was sent",)], "text string")
    spans = find_personal_data(F.col("text"), fit_span_model(docs))["spans"]
    assert [[KINDS[s["kind"]] for s in r[0]] for r in df.select(spans).collect()] == [["phone"], []]


def _plain_spans(text: str) -> list[tuple[int, int, int]]:
    """What the exact rules find, by the plain patterns."""

    def luhn(digits: str) -> bool:
        twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0

    def digits(found: str) -> str:
        return re.sub("[^0-9]", "", found)

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), k, m.end()) for k, (rule, valid) in enumerate(rules) for m in re.finditer(rule, text) if valid(m[0])]
    return sorted(found)


def test_exact_rules_equal_plain_patterns(spark):
    # Made-up contact data, whole and in random pieces.
    rng = random.Random(11)
    parts = ["a.b", "@", "x-1", ".", "com", "+", "1", "555", "0100", " ", "-", "(", ")", "é", "😀", "\n", "_", "%", "10", "256",
             "4111111111111111", "4111 1111", "+15550100123", "007", "0.0.0.0", "me@host.example", ","]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(3000)]
    texts += ["+15550100123", "call +15550100123", "4111111111111111", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "a@b.c_d@e.f"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    spans = find_personal_data(F.col("text"), [0])["exact"]
    for row in df.select("text", spans.alias("spans")).collect():
        assert [tuple(s) for s in row["spans"]] == _plain_spans(row["text"]), row["text"]


@pytest.fixture(scope="module")
def odd_texts() -> list[str]:
    """Made-up texts of short words, with control characters, other scripts and all kinds of space."""
    rng = random.Random(23)
    parts = ["a", "B", "ab", "É", "日本", "😀", "\x00", "\x1c", "\x85", "\xa0", "\x7f", "_", "#", "|", "1", "'", "-"]
    space = [" ", " ", "\n", "\t", "\r\n", "\x0b", "\x0c", "  ", ""]
    return ["".join(rng.choice(parts[: rng.choice([2, 17])]) + rng.choice(space) for _ in range(rng.randint(0, 60))) for _ in range(1500)]


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _odd_docs(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")


def test_quality_counts_of_odd_texts(spark, odd_texts):
    word = r"[^\x20\x09-\x0D]+"
    for row in judge_documents(_odd_docs(spark, odd_texts)).collect():
        text = odd_texts[row["doc_id"]]
        words, lines = re.findall(word, text), [x for x in text.split("\n") if re.search(word, x)]
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        got = [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        symbols = len(re.findall("[#*$%&|<>]", text))
        assert got == [len(words), len("".join(words)), symbols, len(lines) - len(set(lines)), len(repeated)], text
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_fingerprints_of_odd_texts(spark, odd_texts):
    for row in near_duplicate_groups(_odd_docs(spark, odd_texts)).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(odd_texts[row["doc_id"]]))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row["fingerprint"] % 2**64 == bits


def test_benchmark_passages_in_odd_texts(spark, odd_texts):
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    asked = [t for t in odd_texts if len(t) > 12][:40] + ["a b", "", "#"]
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    windows: dict[tuple, set[str]] = {}
    for i, item in enumerate(asked):
        w = re.findall(word, _lower(item))
        for k in range(max(1, len(w) - 3) if w else 0):
            windows.setdefault(tuple(w[k : k + 4]), set()).add(str(i))
    found = benchmark_matches(_odd_docs(spark, odd_texts), items, keep=["doc_id"], window=4)
    for row in found.select("row.doc_id", "n_words", hit_words().alias("hit"), "matches.item_id").collect():
        words, hit, names = re.findall(word, _lower(odd_texts[row["doc_id"]])), set(), set()
        for k in range(len(words)):
            for n in range(1, 5):
                if k + n <= len(words) and (own := windows.get(tuple(words[k : k + n]))):
                    hit |= set(range(k, k + n))
                    names |= own
        assert (row["n_words"], row["hit"], set(row["item_id"])) == (len(words), len(hit), names)


def test_base_scores_of_odd_texts(spark, odd_texts):
    texts = [re.findall(r"[^\x20\x09-\x0D]+", _lower(t)) + [None] for t in odd_texts]
    counts: dict[str | None, int] = {}
    for w in (w for t in texts[::2] for w in t):
        counts[w] = counts.get(w, 0) + 1
    base = sum(counts.values()) + len(counts) + 1
    for row in score_texts(_odd_docs(spark, odd_texts), F.col("doc_id") % 2 == 0, least_share=50).collect():
        words = texts[row["doc_id"]]
        assert row["base_score"] == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / base) for w in words))
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in counts for w in words))

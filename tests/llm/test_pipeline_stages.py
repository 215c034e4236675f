"""The stages of the corpus pipeline on small documents made up for these tests."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import encode, redact_personal_data, remove_benchmark_passages, remove_near_duplicates

PASSAGE = "which of these seven rivers runs north through four countries before it ends"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 8))) for _ in range(400)]
    plain = {i: " ".join(rng.choices(words, k=60)) for i in range(6)}
    return plain | {
        6: plain[2],
        7: f"{plain[3][:90]} {PASSAGE.upper()} {plain[4][:90]}",
        8: f"{plain[5][:90]} write to a.person@mail.example.com today",
        9: None,
        10: "",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def test_one_of_each_group_stays(spark, docs, texts):
    kept = remove_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(texts) - {6, 10}  # texts without words form a group


def test_only_documents_with_benchmark_passages_go(spark, docs, texts, tmp_path):
    items = spark.createDataFrame([("q1", PASSAGE), ("q2", None)], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = remove_benchmark_passages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in kept.collect()} == {i: t for i, t in texts.items() if i != 7}


def test_only_personal_data_changes(spark, docs, texts):
    redacted = redact_personal_data(spark, docs, "")
    assert redacted.schema == docs.schema
    rows = {r["doc_id"]: r for r in redacted.collect()}
    expected = texts | {8: texts[8].replace("a.person@mail.example.com", "<email>")}
    assert {i: r["text"] for i, r in rows.items()} == expected
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows.values())


def test_every_document_is_encoded(spark, docs, texts):
    rows = {r["doc_id"]: r for r in encode(spark, docs, "").collect()}
    assert set(rows) == set(texts)
    assert {r["round_trip"] for i, r in rows.items() if texts[i] is not None} == {True}
    assert rows[9]["pieces"] is None or not rows[9]["pieces"]

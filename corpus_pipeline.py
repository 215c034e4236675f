"""Prepare a text corpus for language-model training, from raw documents to token ids.

Each stage takes (spark, docs, root), where ``root`` holds the tables as
``<table>.parquet``, and works on all documents that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.llm.language_ppm import UNDETERMINED, fit_language_model, predict_language
from menulytics.llm.personal_data import find_personal_data, fit_span_model, redact
from menulytics.llm.piece_viterbi import encode_pieces
from menulytics.llm.queries import piece_codec
from menulytics.llm.simhash_groups import without_near_duplicates
from menulytics.llm.storage import stored
from menulytics.llm.suffix_matches import benchmark_matches


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose text is in one of the languages learned from the labels, or if no
    text has a label, those with a letter. Null texts and texts without a letter go."""
    models = fit_language_model(docs)
    if not models:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predicted = predict_language(docs, models, keep=docs.columns)
    return predicted.where(F.col("lang_pred") != UNDETERMINED).select("row.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles differ in at
    most three bits. Null texts and texts without words are one group."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that share no ten words in a row with a benchmark item, such as null and
    empty texts. An item of fewer words counts as a whole."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = benchmark_matches(docs, items, keep=docs.columns, window=10)
    return found.where(F.size("matches") == 0).select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind. Null texts stay null."""
    text = F.col("text")
    docs = docs.withColumn("text", redact(text, find_personal_data(text, fit_span_model(docs))["spans"]))
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Turn every document's text into token ids. Null and empty texts have none."""
    encoded = encode_pieces(docs, piece_codec(), keep=["doc_id", "lang", "source"])
    return encoded.select("row.*", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("personal data redaction", redact_personal_data),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents. Each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

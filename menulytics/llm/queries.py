"""The corpus operators applied to the stored tables.

Every function takes (spark, root), where ``root`` holds ``<table>.parquet``, and returns
its operator's result over whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.llm.byte_shards import byte_balanced_shards
from menulytics.llm.histogram_divergence import judge_documents
from menulytics.llm.language_ppm import fit_language_model, predict_language
from menulytics.llm.length_histogram import encoded_lengths, length_histogram, load_ranks
from menulytics.llm.license_alignment import scan_licenses
from menulytics.llm.maxent_scores import score_texts
from menulytics.llm.personal_data import KINDS, find_personal_data, fit_span_model
from menulytics.llm.piece_viterbi import PieceCodec, encode_pieces
from menulytics.llm.secret_owners import KINDS as SECRET_KINDS
from menulytics.llm.secret_owners import find_secrets
from menulytics.llm.simhash_groups import near_duplicate_groups
from menulytics.llm.suffix_matches import benchmark_matches, hit_words
from menulytics.llm.vector_codes import encode_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(modulus: int):
    """A fixed split of the documents: the checksum of the id's digits, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def _listed(spans: str | Column, kinds: tuple[str, ...]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 contiguous shards of nearly equal size in bytes."""
    return byte_balanced_shards(_table(spark, root, "documents"), shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out of training."""
    docs = _table(spark, root, "documents")
    models = fit_language_model(docs.where(_remainder(4) != 2))
    predicted = predict_language(docs, models, keep=["doc_id"]).select("row.doc_id", "lang_pred", "score")
    return predicted.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose 64-bit fingerprints of three-word shingles differ in at most 3 bits."""
    groups = near_duplicate_groups(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Find the passages of ten words or more that documents share with benchmark items."""
    found = benchmark_matches(
        _table(spark, root, "documents"), _table(spark, root, "benchmark"), keep=["doc_id"], window=10
    )
    names = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "row.doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every document."""
    docs = _table(spark, root, "documents")
    found = docs.select("doc_id", find_personal_data(F.col("text"), fit_span_model(docs)).alias("found"))
    found = found.select("doc_id", "found.*")
    counts = [
        F.size(F.filter("exact", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(KINDS)
    ]
    return found.select("doc_id", *counts, F.sha2(_listed("exact", KINDS), 256).alias("base_sha256"), _listed("spans", KINDS).alias("spans"))


def piece_codec() -> PieceCodec:
    """The vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return PieceCodec.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document into pieces and check that they decode to its exact text."""
    encoded = encode_pieces(_table(spark, root, "documents"), piece_codec(), keep=["doc_id"])
    return encoded.select("row.doc_id", F.size("pieces").alias("n_pieces"), "pieces", "round_trip")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a language model; a seventh of the documents is held out of training."""
    scores = score_texts(_table(spark, root, "documents"), training=_remainder(7) != 2)
    return scores.withColumn("held_out", _remainder(7) == 2)


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents and tell, for every length, what fits a context of that many tokens."""
    encoding = load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return length_histogram(encoded_lengths(_table(spark, root, "documents"), encoding))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Find license notices in every document."""
    found = scan_licenses(_table(spark, root, "documents"), keep=["doc_id"])
    licenses = F.array_sort(F.array_distinct("matches.license"))
    return found.select("row.doc_id", F.size("matches").alias("n_notices"), licenses.alias("licenses"), "matches")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its distance from its language's histograms."""
    return judge_documents(_table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Compress every embedding to four bytes and tell how much is lost, also by label."""
    return encode_vectors(_table(spark, root, "embeddings"), id="vec_id", vector="embedding", label="label")


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Find secrets in every document and tell live ones from those that several sources share.

    Documents name no repository, so each counts as one of its source.
    """
    docs = _table(spark, root, "documents")
    found = find_secrets(docs, keep=["doc_id"], repository=F.col("doc_id"), owner=F.col("source"))
    exact = F.filter("spans", lambda s: s["kind"] < SECRET_KINDS.index("other"))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(SECRET_KINDS)
    ]
    return found.select(
        "row.doc_id",
        *counts[:3],
        F.sha2(_listed(exact, SECRET_KINDS), 256).alias("base_sha256"),
        _listed("spans", SECRET_KINDS).alias("spans"),
        _listed(F.filter("spans", lambda s: s["live"]), SECRET_KINDS).alias("live"),
        counts[3],
    )

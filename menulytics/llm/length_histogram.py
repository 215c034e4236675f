"""Token counts of a corpus as an exact histogram of encoded lengths.

Each text is encoded once. From the histogram, sums over all longer texts answer how many
documents and tokens fit any context limit, without another pass over the texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from menulytics.llm.storage import stored

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_RANGE = 1024


def load_ranks(path: str) -> tiktoken.Encoding:
    """The encoding of a file with one base64 token and its rank in each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, encoding: tiktoken.Encoding, text: str = "text") -> DataFrame:
    """One column, ``tokens``: the encoded length of every text. Null texts count as empty."""
    ranks = docs.sparkSession.sparkContext.broadcast(encoding._mergeable_ranks)  # the vocabulary

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("shared", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        for batch in batches:
            sizes = (len(encoding.encode_ordinary(t.as_py() or "")) for t in batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(np.fromiter(sizes, np.int64))], ["tokens"])

    return docs.select(F.col(text).alias("text")).mapInArrow(measure, "tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, as a context limit:

    * context_limit, and n_docs with exactly this many tokens;
    * n_longer: documents that don't fit; share_fitting: those that do, of all (so the first row
      with a share of q or more holds the q-quantile);
    * tokens_fitting: tokens of the documents that fit;
    * truncated_tokens: tokens left if longer documents are cut at the limit.

    Between two rows the counts of documents stay the same. An empty table gives no rows.
    """
    # Written down, as both sums below need it and the texts should be encoded once.
    counts = stored(lengths.groupBy(F.col("tokens").alias("context_limit")).agg(F.count("*").alias("n_docs")), "lengths")
    counts = counts.withColumn("range", F.floor(F.col("context_limit") / _RANGE))
    # Sums over ranges of lengths first, so that no task sorts all of them.
    weight = F.col("context_limit") * F.col("n_docs")
    later = Window.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    ranges = counts.groupBy("range").agg(F.sum("n_docs").alias("docs"), F.sum(weight).alias("tokens"))
    ranges = ranges.select(
        "range",
        F.coalesce(F.sum("docs").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("tokens").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("docs").over(everything).alias("all_docs"),
        F.sum("tokens").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("range").orderBy(F.desc("context_limit")).rowsBetween(Window.unboundedPreceding, -1)
    n_longer = F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    rest = F.col("later_tokens") + F.coalesce(F.sum(weight).over(longer), F.lit(0))
    summed = counts.join(ranges, "range").withColumn("n_longer", n_longer).withColumn("longer_tokens", rest)
    fitting = F.col("all_tokens") - F.col("longer_tokens")
    return summed.select(
        "context_limit",
        "n_docs",
        "n_longer",
        (1 - F.col("n_longer") / F.col("all_docs")).alias("share_fitting"),
        fitting.alias("tokens_fitting"),
        (fitting + F.col("n_longer") * F.col("context_limit")).alias("truncated_tokens"),
    )

"""Language identification by prediction by partial matching.

For each language a tree of byte contexts of up to three bytes is learned from labelled
texts, which Spark counts, and then frozen. The probability of a byte comes from its longest known context;
unseen bytes escape to the next shorter one. A text's code length under a language is the
sum of -log2 of these probabilities, and the language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from menulytics.llm.storage import stored
from menulytics.llm.texts import blocks, byte_set, utf8

UNDETERMINED = "und"
_SPACE = 0x20
_ASCII_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))


@dataclass(frozen=True)
class LanguageModel:
    """Frozen statistics of some languages.

    symbols: a number for each byte, 0 for those never seen; width: how many numbers.
    state: the row of the longest known context for every three symbols.
    bits: the code length of each symbol in each context, by language.
    """

    languages: list[str]
    symbols: np.ndarray
    width: int
    state: np.ndarray
    bits: np.ndarray


def _previous(symbols: np.ndarray, starts: np.ndarray, space: int) -> list[np.ndarray]:
    """The symbols one, two and three places before each; texts begin after spaces."""
    out, last = [], symbols
    for _ in range(3):
        before = np.empty_like(last)
        before[1:] = last[:-1]
        before[starts] = space
        out.append(before)
        last = before
    return out


def _known_before(shorter: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probabilities in longer contexts. shorter: those in the context one byte shorter;
    counts: how often each symbol followed. Both are (contexts, symbols, languages)."""
    seen = counts > 0
    distinct = seen.sum(axis=1, keepdims=True, dtype=np.float32)
    total = counts.sum(axis=1, keepdims=True)
    # The mass of unseen symbols is shared as the shorter context shares it among them.
    left = np.where(seen, 0, shorter)
    escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1.0)
    rest = left.sum(axis=1, keepdims=True)
    known = counts / np.maximum(total + distinct, 1)
    known = np.where(rest > 0, known, counts / np.maximum(total, 1))
    return np.where(seen, known, escape * left / np.where(rest > 0, rest, 1))


def build_model(counts: dict[str, tuple[np.ndarray, np.ndarray]], alphabet: np.ndarray) -> LanguageModel:
    """Learn the context trees. counts: for each language its runs of four bytes, each as one number,
    and how often they occur; alphabet: which of the 256 bytes occur in any language."""
    languages = sorted(counts)
    symbols = np.where(alphabet, np.cumsum(alphabet), 0).astype(np.int32)
    width = int(alphabet.sum()) + 1
    grams, times = [], []
    for language in languages:
        run, n = counts[language]
        gram = np.zeros(len(run), np.int64)
        for place in (24, 16, 8, 0):
            gram = gram * width + symbols[run >> place & 255]
        grams.append(gram)
        times.append(n)
    table = np.full((1, width, len(languages)), 1 / width, np.float32)
    row = np.zeros(1, np.int64)  # the row of table for each context of the last order
    for order in range(4):
        codes = [x % width ** (order + 1) for x in grams]
        contexts = np.unique(np.concatenate([x // width for x in codes]))
        counted = np.zeros((len(contexts), width, len(languages)), np.float32)
        for k, (x, n) in enumerate(zip(codes, times)):
            code, place = np.unique(x, return_inverse=True)
            counted[np.searchsorted(contexts, code // width), code % width, k] = np.bincount(place, n)
        suffix_row = row[contexts % width ** (order - 1)] if order else np.zeros(len(contexts), np.int64)
        slices = [slice(k, k + 2048) for k in range(0, len(contexts), 2048)]
        longer = [_known_before(table[suffix_row[k]], counted[k]) for k in slices]
        row = np.tile(row, width) if order else row
        row[contexts] = len(table) + np.arange(len(contexts))
        table = np.concatenate([table, *longer])
    bits = -np.log2(np.maximum(table, 1e-30)).reshape(-1, len(languages))
    return LanguageModel(languages, symbols, width, row.astype(np.int32), bits)


def code_lengths(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Bits that each language needs for each text."""
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    full = np.diff(offsets) > 0
    if full.any():
        own = model.symbols[data]
        starts = offsets[:-1][full]
        one, two, three = _previous(own, starts, model.symbols[_SPACE])
        context = (three * model.width + two) * model.width + one
        out[full] = np.add.reduceat(model.bits[model.state[context] * model.width + own], starts, dtype=np.float64)
    return out


def _has_letter(column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_ASCII_LETTERS[data])])
    out = letters[offsets[1:]] > letters[offsets[:-1]]
    for i in np.flatnonzero(~out & (np.diff(offsets) > 0)):
        out[i] = any(c.isalpha() for c in column[i].as_py())
    return out


def _excerpts(text: Column, max_bytes: int, pieces: int = 8) -> Column:
    """The text, or if it is longer than ``max_bytes``, pieces from random places that aren't."""
    size = max_bytes // (4 * pieces) - 1  # a character takes four bytes at most, and spaces part the pieces
    places = [F.pmod(F.xxhash64(text, F.lit(i)), F.length(text) - size) + 1 for i in range(pieces)]
    some = F.concat_ws(" ", *[F.substring(text, place.cast("int"), F.lit(size)) for place in places])
    return F.when(F.octet_length(text) <= max_bytes, text).otherwise(some)


def training_sample(docs: DataFrame, lang: str, text: str, texts_per_language: int, max_text_bytes: int) -> DataFrame:
    """lang and text of up to ``texts_per_language`` different texts of each language, picked by a hash of
    the text."""
    named = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text <> ''")
    named = named.withColumn("hash", F.xxhash64("text"))
    # Written down, this small table has a known size, so texts are joined with it where they are.
    texts = stored(named.groupBy("lang").agg(F.approx_count_distinct("hash").alias("texts")), "language-sizes")
    rate = F.least(F.lit(1.0), 2 * texts_per_language / F.col("texts")) * 1_000_003
    sample = named.join(texts, "lang").where(F.pmod("hash", F.lit(1_000_003)) < rate)
    # Copies of a text have the same excerpts, so no more than one of them leaves each partition.
    sample = sample.groupBy("lang", "hash").agg(F.min(_excerpts(F.col("text"), max_text_bytes)).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    return sample.withColumn("place", place).where(F.col("place") <= texts_per_language).select("lang", "text")


def count_runs(sample: DataFrame) -> DataFrame:
    """How often each run of four bytes occurs in each language: lang, run (as one number), n. Texts begin
    after spaces."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", 1 << 22):
            langs = block.column("lang").to_numpy(zero_copy_only=False)
            for name in np.unique(langs):
                data, offsets = utf8(block.column("text").filter(pa.array(langs == name)))
                one, two, three = _previous(data.astype(np.int64), offsets[:-1][np.diff(offsets) > 0], _SPACE)
                run, n = np.unique(three << 24 | two << 16 | one << 8 | data, return_counts=True)
                columns = [pa.array([name] * len(run), pa.string()), pa.array(run), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "run", "n"])

    runs = sample.select(F.col("lang").cast("string").alias("lang"), "text").mapInArrow(count, "lang string, run long, n long")
    return runs.groupBy("lang", "run").agg(F.sum("n").alias("n"))


def fit_language_model(
    docs: DataFrame,
    lang: str = "lang",
    text: str = "text",
    texts_per_language: int = 500,
    max_text_bytes: int = 16_384,
    max_cells: int = 1 << 25,
) -> list[LanguageModel]:
    """Learn from a bounded sample of the rows that have both a language and a text.

    The sample holds up to ``texts_per_language`` different texts of every language. Of a text over
    ``max_text_bytes``, excerpts from random places are learned that together are no longer. Spark
    counts the sample; the driver gets the counts of a few languages at a time.

    Returns models of some languages each, so that none has more than about ``max_cells`` numbers
    unless a single language does; an empty list if there is nothing to learn from.
    """
    runs = stored(count_runs(training_sample(docs, lang, text, texts_per_language, max_text_bytes)), "language-runs")
    last = F.col("run").bitwiseAND(F.lit(255))
    alphabet = np.zeros(256, bool)
    alphabet[[_SPACE, *(r[0] for r in runs.select(last).distinct().collect())]] = True
    contexts = runs.groupBy("lang").agg(F.count_distinct(F.shiftright("run", 8)).alias("n")).orderBy("lang").collect()
    groups, size = [], 0
    for language, n in contexts:
        size += n
        if not groups or size * int(alphabet.sum()) * (len(groups[-1]) + 1) > max_cells:
            groups.append([])
            size = n
        groups[-1].append(language)
    models = []
    for group in groups:
        rows = runs.where(F.col("lang").isin(group)).toArrow()
        langs = rows["lang"].to_numpy()
        run, n = rows["run"].to_numpy(), rows["n"].to_numpy()
        models.append(build_model({x: (run[langs == x], n[langs == x]) for x in group}, alphabet))
    return models


def predict_language(
    docs: DataFrame, models: list[LanguageModel], keep: list[str], text: str = "text", block_bytes: int = 1 << 20
) -> DataFrame:
    """Return row (a struct of the columns ``keep``), lang_pred and score for every row of ``docs``.

    ``lang_pred`` is the language with the shortest code for the whole text, the first by name
    in a tie; ``und`` if the text is null or has no letter, or if there is no model. ``score``
    is the language's share of the likelihood (0 to 1; 0 for ``und``). Repeated rows each get
    their result.

    Texts are compared with one model after the other, so the executors never hold more than one.
    """
    result = "lang_pred string, bits double, total double"
    none = F.lit(None).cast("double")
    rows = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        F.col(text).alias("text"),
        F.lit(UNDETERMINED).alias("lang_pred"),
        none.alias("bits"),
        none.alias("total"),
    )
    for place, model in enumerate(models):
        shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
        passed = ["row"] if place == len(models) - 1 else ["row", "text"]

        def predict(batches: Iterable[pa.RecordBatch], shared=shared, passed=passed) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for block in blocks(batches, "text", block_bytes):
                data, offsets = utf8(block.column("text"))
                best = block.column("lang_pred").to_numpy(zero_copy_only=False).copy()
                # total: the likelihood of all languages so far over that of the best.
                least, total = (
                    block.column(c).to_numpy(zero_copy_only=False).astype(float, copy=True) for c in ("bits", "total")
                )
                least, total = np.where(np.isnan(least), np.inf, least), np.nan_to_num(total)
                known = _has_letter(block.column("text"), data, offsets)
                if known.any():
                    bits = code_lengths(data, offsets, model)[known]
                    now = np.minimum(least[known], bits.min(axis=1))
                    share = np.exp2(now[:, None] - bits).sum(axis=1)
                    total[known] = share + total[known] * np.exp2(now - least[known])
                    closer = np.flatnonzero(known)[now < least[known]]
                    best[closer] = np.array(model.languages, object)[bits.argmin(axis=1)][now < least[known]]
                    least[known] = now
                columns = [*(block.column(c) for c in passed), pa.array(best, pa.string()), pa.array(least), pa.array(total)]
                yield pa.RecordBatch.from_arrays(columns, [*passed, "lang_pred", "bits", "total"])

        schema = rows.select(*passed).schema
        for column in result.split(", "):
            schema = schema.add(*column.split())
        rows = rows.mapInArrow(predict, schema)
        if "text" in passed:
            rows = stored(rows, "language-codes")
    score = F.when(F.col("lang_pred") == UNDETERMINED, 0.0).otherwise(1 / F.col("total"))
    return rows.select("row", "lang_pred", F.coalesce(score, F.lit(0.0)).alias("score"))

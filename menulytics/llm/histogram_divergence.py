"""Text quality by how far a document's histograms lie from its language's.

Each document is counted once: its characters by class, and its words over the most common
words of its language. The median shares over each language's documents are that language's
references, which junk can't move while it is the smaller part. A document is kept if the
Jensen-Shannon distances between both of its histograms and the references are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.llm.columns import let
from menulytics.llm.storage import stored

_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]"

WORD_SHARE = 0.9
LEAST_CONTRAST = 0.2

# Each class is counted among the characters that the classes before it leave.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "space": r"\s+",
    "upper": r"\p{Lu}+",
    "sentence": r"[.,;:'’-]+",
    "digit": r"\p{N}+",
    "letter": r"\p{L}+",
}


def _repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""

    def windows(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - 3)
        return F.transform(
            starts, lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))
        )

    def repeated(s: Column) -> Column:
        # Sorted by hash, equal windows are neighbours.
        def twice(x: Column, k: Column) -> Column:
            return F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(
                x["h"] == F.get(s, k + 1)["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(s, twice), lambda x: x["i"]))

    def covered(starts: Column) -> Column:
        new = F.transform(starts, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - i, F.lit(3))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    some = let(words, lambda w: let(F.sort_array(windows(w)), lambda s: let(repeated(s), covered)))
    return F.when(F.size(words) > 3, some).otherwise(0)


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return let(total, lambda t: F.transform(counts, lambda v: F.when(t > 0, v / t).otherwise(0.0)))


def _distance(counts: Column, reference: Column) -> Column:
    """The Jensen-Shannon distance of two histograms: 0 for equal shares, 1 for no overlap."""

    def half(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(_shares(counts), _shares(reference), lambda p, q: (half(p, q) + half(q, p)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)))


def common_words(docs: DataFrame, text: str, lang: str, words: int) -> DataFrame:
    """lang and common, the most frequent words of each language in lower case. In the row
    without a language are those of all languages."""
    tokens = F.explode(F.split(F.lower(text), f"{_SPACE}+"))
    tokens = docs.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), tokens.alias("word"))
    tops = tokens.where("word <> ''").groupBy("lang").agg(F.expr(f"approx_top_k(word, {words}, 10000).item").alias("common"))
    tops = stored(tops, "common-words")
    every = F.array_distinct(F.flatten(F.collect_list("common")))
    return tops.unionByName(tops.agg(F.lit(None).cast("string").alias("lang"), every.alias("common")))


def _by_language(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of a table with one row for each language, and one for none."""
    table = table.withColumnRenamed("lang", "own_lang")
    return rows.join(table, F.col("lang").eqNullSafe(F.col("own_lang")), "left").drop("own_lang")


def count_text(docs: DataFrame, common: DataFrame, id: str, text: str, lang: str) -> DataFrame:
    """doc_id, lang and the counts of every document. ``common`` in the result counts each common
    word of the document's language, or without a language all common words together, and last
    the other words."""
    rows = docs.select(
        F.col(id).alias("doc_id"), F.col(lang).cast("string").alias("lang"), F.coalesce(text, F.lit("")).alias("text")
    )
    rows = _by_language(rows, common).withColumn("common", F.coalesce("common", F.array().cast("array<string>")))
    rows = rows.withColumn("words", F.array_remove(F.split("text", f"{_SPACE}+"), "")).withColumn("rest", F.col("text"))
    classes = []
    for name, pattern in CHARACTER_CLASSES.items():
        rows = rows.withColumn(f"without_{name}", F.regexp_replace("rest", pattern, ""))
        classes.append(F.length("rest") - F.length(f"without_{name}"))
        rows = rows.withColumn(f"n_{name}", classes[-1]).withColumn("rest", F.col(f"without_{name}")).drop(
            f"without_{name}"
        )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD))
    # Words that aren't common fall out first, so each common word is counted in a short array.
    known = F.filter(F.transform("words", F.lower), lambda w: F.array_contains("common", w))

    def cells(k: Column) -> Column:
        each = F.transform("common", lambda c: F.size(k) - F.size(F.array_remove(k, c)))
        return F.concat(F.when(F.col("lang").isNull(), F.array(F.size(k))).otherwise(each), F.array(F.size("words") - F.size(k)))

    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array(*[F.col(f"n_{c}").cast("double") for c in CHARACTER_CLASSES], F.length("rest").cast("double")).alias(
            "characters"
        ),
        let(known, cells).cast("array<double>").alias("common"),
    )


def judge_documents(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_character_distance: float = 0.3,
    max_word_distance: float = 0.4,
    least_words: int = 50,
    common_per_language: int = 16,
) -> DataFrame:
    """Return the counts, both distances and the verdict for every row of ``docs``.

    ``base_failed``: fewer than 50 words, or more than half of the words in repeated three-word
    windows. ``kept`` is false if that holds or a distance exceeds its limit. Texts with fewer
    than ``least_words`` words are too short for their histograms to mean anything, so no
    distance is held against them. A document is compared with its own language, and those
    without a language with each other. A null text counts as empty, and repeated rows each get
    their verdict.

    A text without any common word is always too far from its language: the limit for words is
    at most ``WORD_SHARE`` of such a text's distance. Where that is under ``LEAST_CONTRAST``, the
    language has no words common enough to miss, and ``max_word_distance`` alone holds.
    """
    common = common_words(docs, text, lang, common_per_language)
    counted = stored(count_text(docs, common, id, text, lang), "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed)
    cells = {"characters": len(CHARACTER_CLASSES) + 1, "common": common_per_language + 1}

    def medians(column: str) -> Column:
        shares = [F.percentile_approx(F.get(column, F.lit(i)), 0.5, 1000) for i in range(cells[column])]
        return F.filter(F.array(*shares), lambda x: x.isNotNull())  # some languages have fewer words

    fair = counted.where(~F.col("base_failed")).withColumns({c: _shares(F.col(c)) for c in cells})
    references = fair.groupBy("lang").agg(*[medians(c).alias(f"usual_{c}") for c in cells])
    usual = F.col("usual_common")
    without = _distance(F.transform(usual, lambda _, i: (i == F.size(usual) - 1).cast("double")), usual)
    limit = F.when(without >= LEAST_CONTRAST, F.least(F.lit(max_word_distance), WORD_SHARE * without))
    references = references.withColumn("word_limit", F.coalesce(limit, F.lit(max_word_distance)))

    long_enough = F.col("n_words") >= least_words
    distances = {c: F.when(long_enough, _distance(F.col(c), F.col(f"usual_{c}"))) for c in cells}
    fits = (F.col("character_distance") <= max_character_distance) & (F.col("word_distance") <= F.col("word_limit"))
    return (
        _by_language(counted, stored(references, "language-references"))
        .withColumn("character_distance", distances["characters"])
        .withColumn("word_distance", distances["common"])
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(fits, F.lit(True)))
        .drop("characters", "common", "lang", "usual_characters", "usual_common", "word_limit")
    )

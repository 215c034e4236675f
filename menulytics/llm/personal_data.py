"""Personal data: exact rules for four kinds, and boosted trees that widen them.

Loose patterns propose spans of text that may hold an e-mail address, an IP address, a card or
a phone number. Spans that pass a kind's exact rule are always reported. Gradient-boosted trees
add proposed spans that the rule misses, such as phone numbers without a country or addresses
spelled out. They learn from what the exact rules find, rewritten into such loose forms where it
stands, and from look-alikes: the same without its cue word or check digit, and other numbers of
the corpus. Added spans score above a threshold calibrated on examples held out of training.

The trees see a span only through a few counted features. So they are evaluated once for every
possible combination, and a span's verdict is looked up in that table: no text leaves its row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from menulytics.llm.columns import let
from menulytics.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")

# What each exact rule looks for, from left to right without overlap. An address can only begin
# where its characters begin or right after the last match; saying so keeps long words cheap.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# What the trees may add: spelled-out addresses, other separators, numbers without a plus sign.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|[\[(]at[\])])\x20?[A-Za-z0-9-]{1,63}+"
    r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{2,63}+){1,4}+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20._/-]?[0-9]{4}){2}[\x20._/-]?[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9]{2,4}\)?[\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,5}(?![0-9])",
}
# A text without its kind's hint has no match of either pattern.
HINTS = {"email": r"@|[\[(]at[\])]", "ip": "[0-9][.,:][0-9]", "card": "[0-9][0-9\\x20._/-]", "phone": r"\+[0-9]|[0-9][().\x20-]"}

_ANY_HINT = r"[0-9@]|[\[(]at[\])]"

# Features of a span, each with the number of values that it takes.
FEATURES = {"kind": 4, "digits": 21, "breaks": 6, "before": 4, "after": 4, "cue": 2, "plausible": 2}
_CUE = r"(?i)(mail|contact|phone|tel|call|fax|mobile|card|visa|account|ip|host|server|address)\W*$"
_BLOCK = 512


def _before(values: Column, total: Callable[[Column], Column]) -> Column:
    """For each place of an array of integers, the total of all values before it.

    Blocks are totalled first, so that an array of n values takes n * sqrt(n) steps at most
    for the lengths that texts have, instead of n * n.
    """

    def blocks(x: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(x) - 1) / _BLOCK).cast("int"))
        return F.transform(starts, lambda b: total(F.slice(x, b * _BLOCK + 1, _BLOCK)))

    def each(x: Column, whole: Column) -> Column:
        def at(_: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            own = F.slice(x, block * _BLOCK + 1, i - block * _BLOCK)
            return total(F.concat(F.slice(whole, F.lit(1), block), own))

        return F.transform(x, at)

    none = F.array().cast("array<int>")
    return let(values, lambda x: F.when(F.size(x) == 0, none).otherwise(let(blocks(x), lambda w: each(x, w))))


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _largest(values: Column) -> Column:
    return F.coalesce(F.array_max(values), F.lit(0))


def _found(text: Column, pattern: str, hint: str) -> Column:
    """All matches of a pattern: start (in code points), found, and the text around them."""

    def places(gaps: Column, found: Column) -> Column:
        sizes = F.transform(found, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
        return let(
            _before(sizes, _sum),
            lambda before: F.transform(
                found,
                lambda m, i: F.struct(
                    (F.get(before, i) + F.length(F.get(gaps, i))).alias("start"),
                    m.alias("found"),
                    F.right(F.get(gaps, i), F.lit(16)).alias("left"),
                    F.left(F.get(gaps, i + 1), F.lit(1)).alias("right"),
                ),
            ),
        )

    none = F.array().cast("array<struct<start: int, found: string, left: string, right: string>>")
    found = let(
        F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)),
        lambda m: F.when(F.size(m) == 0, none).otherwise(let(F.split(text, pattern, -1), lambda g: places(g, m))),
    )
    return F.when(text.rlike(hint), found).otherwise(none)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _passes_luhn(number: Column) -> Column:
    """The check sum of card numbers: every second digit from the right is doubled."""

    def add(sum_: Column, i: Column) -> Column:
        digit = F.substring(number, F.length(number) - i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return sum_ + F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        # Leading zeros don't count, and a part of more than three other digits is too large.
        return ~found.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")
    size = F.length(_digits(found))
    if kind == "phone":
        return size.between(9, 15)
    return F.when(size.between(12, 19), _passes_luhn(_digits(found))).otherwise(False)


def _span(kind: str, match: Column) -> Column:
    """Spans sort by start, then by kind in the order of KINDS."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(KINDS.index(kind)).alias("kind"),
        (match["start"] + F.length(match["found"])).alias("end"),
    )


def _surrounding(character: Column) -> Column:
    """0 for white space or the text's edge, 1 for a letter or digit, 2 for . , ; : 3 for others."""
    return (
        F.when(character.rlike(r"^[\p{L}\p{N}]"), 1)
        .when(character.rlike(r"^[.,;:]"), 2)
        .when(character.rlike(r"^\S"), 3)
        .otherwise(0)
    )


def _plausible(kind: str, found: Column) -> Column:
    """What sets a loosely written value apart from a number of the same shape."""
    if kind == "email":
        return found.rlike("[A-Za-z]{2}$")
    if kind == "phone":
        return F.length(_digits(found)).between(7, 12)
    return _valid(kind, F.regexp_replace(found, "[,:]", ".") if kind == "ip" else found)


def _features(kind: str, match: Column) -> list[Column]:
    found = match["found"]
    return [
        F.lit(KINDS.index(kind)),
        F.least(F.length(_digits(found)), F.lit(20)),
        F.least(F.length(F.regexp_replace(found, r"[A-Za-z0-9]+", "")), F.lit(5)),
        _surrounding(F.right(match["left"], F.lit(1))),
        _surrounding(match["right"]),
        match["left"].rlike(_CUE).cast("int"),
        _plausible(kind, found).cast("int"),
    ]


def _signature(features: list[Column]) -> Column:
    """The features as one number."""
    return reduce(lambda code, x: code * x[1] + x[0], zip(features, FEATURES.values()), F.lit(0))


def _follows_plus(match: Column) -> Column:
    """Whether a proposed phone number is the end of an international one."""
    return match["left"].rlike(r"\+[0-9][\x20().0-9-]*$")


def _loosened(kind: str, found: Column) -> Column:
    """A value that passed the exact rule, written so that the rule would miss it."""
    if kind == "email":
        return F.regexp_replace(F.regexp_replace(found, "[.](?=[^@]*$)", " [dot] "), "@", " [at] ")
    if kind == "card":
        return F.regexp_replace(_digits(found), "([0-9]{4})(?=[0-9])", "$1.")
    return F.regexp_replace(found, r"^\+[0-9]{1,3}?[\x20.-]+", "")


def _examples(kind: str, text: Column) -> Column:
    """What the trees learn of a kind from a text: an array of features with a label."""

    def example(match: Column, label: int, **fixed: int) -> Column:
        values = [F.lit(fixed[n]) if n in fixed else x for n, x in zip(FEATURES, _features(kind, match))]
        part = F.pmod(F.xxhash64(match["found"]), F.lit(4)).alias("part")
        return F.struct(*[x.cast("double").alias(n) for n, x in zip(FEATURES, values)], F.lit(float(label)).alias("label"), part)

    exact = F.filter(_found(text, RULES[kind], HINTS[kind]), lambda m: _valid(kind, m["found"]))
    loose = F.transform(exact, lambda m: F.struct(_loosened(kind, m["found"]).alias("found"), m["left"], m["right"]))
    loose = F.filter(loose, lambda m: m["found"].rlike(f"^(?:{LOOSE[kind]})$"))
    # Proposals after a cue word may well be real, so only the others count as look-alikes.
    others = F.filter(_found(text, LOOSE[kind], HINTS[kind]), lambda m: ~m["left"].rlike(_CUE) & ~_is_exact(kind, m))
    return F.concat(
        F.transform(loose, lambda m: example(m, 1)),
        F.transform(loose, lambda m: example(m, 0, cue=0, **({} if kind == "phone" else {"plausible": 0}))),
        F.transform(others, lambda m: example(m, 0)),
    )


def _is_exact(kind: str, match: Column) -> Column:
    """Whether a proposal is, or ends, what the exact rule finds."""
    if kind == "phone":
        return _follows_plus(match)
    return match["found"].rlike(f"^(?:{RULES[kind]})$") & _valid(kind, match["found"])


def _all_signatures(spark: SparkSession) -> DataFrame:
    n = reduce(lambda a, b: a * b, FEATURES.values())
    out, rest = spark.range(n).withColumn("rest", F.col("id")), n
    for name, size in FEATURES.items():
        rest //= size
        out = out.withColumn(name, F.floor(F.col("rest") / rest)).withColumn("rest", F.col("rest") % rest)
    return out.drop("rest")


def fit_span_model(
    docs: DataFrame, text: str = "text", precision: float = 0.95, least_support: int = 30
) -> list[int]:
    """Train the trees and return the signatures of spans to add, 64 in each number.

    The examples come from all documents. Those with the same features and label are counted as
    one weighted row, so that the trees' input stays small however many documents there are. Three
    quarters of them train the trees; on the rest, each kind gets the lowest score above which at
    least ``precision`` of ``least_support`` or more examples are real. A kind without such a score
    gets no added spans. This happens where a corpus gives nothing to tell its loose forms from
    other numbers by, such as phone numbers that never follow a cue word. IP addresses have no loose
    form that isn't commoner as a time or an amount, so none are added.
    """
    spark = docs.sparkSession
    words = -(-reduce(lambda a, b: a * b, FEATURES.values()) // 64)
    examples = [_examples(kind, F.col(text)) for kind in KINDS if kind != "ip"]
    rows = docs.select(F.inline(F.concat(*examples))).groupBy(*FEATURES, "label", "part")
    rows = stored(rows.agg(F.count("*").cast("double").alias("weight")), "span-examples")
    train = rows.where("part > 0")
    labels = train.groupBy("kind").agg(F.min("label"), F.max("label")).collect()
    mixed = [int(kind) for kind, least, most in labels if least < most]
    if not mixed:
        return [0] * words
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=10, maxDepth=4, maxBins=32, seed=7, weightCol="weight").fit(assemble.transform(train))

    def scored(df: DataFrame) -> DataFrame:
        share = vector_to_array("probability")[1]
        return trees.transform(assemble.transform(df)).withColumn("score", F.floor(share * 100).cast("int"))

    hits = F.sum(F.col("label") * F.col("weight"))
    held = scored(rows.where("part = 0")).groupBy("kind", "score").agg(hits, F.sum("weight")).collect()
    accepted = F.lit(False)
    for kind in mixed:
        right = all_ = 0
        lowest = None
        for _, score, real, n in sorted((r for r in held if r[0] == kind), key=lambda r: -r[1]):
            right, all_ = right + real, all_ + n
            if all_ >= least_support and right >= precision * all_:
                lowest = score
        if lowest is not None:
            accepted |= (F.col("kind") == kind) & (F.col("score") >= lowest)
    table = [0] * words
    for r in scored(_all_signatures(spark)).where(accepted).select("id").collect():
        table[r[0] // 64] |= 1 << (r[0] % 64)
    return [x - (1 << 64) if x >> 63 else x for x in table]


def find_personal_data(text: Column, added: list[int]) -> Column:
    """The spans of personal data in a text: a struct of two arrays, ``exact`` with those that the
    exact rules find and ``spans`` with these and those that the trees add.

    A span has start, kind (its place in KINDS) and end, and spans sort in this order. Start and
    end count code points, and the end is exclusive. Null and empty texts have none. Spans of
    different kinds may overlap. added: what ``fit_span_model`` returned.
    """
    table = F.array(*[F.lit(x).cast("long") for x in added])

    def is_added(code: Column) -> Column:
        return F.getbit(F.get(table, F.floor(code / 64).cast("int")), (code % 64).cast("int")) == 1

    def apart(spans: Column, others: Column) -> Column:
        """The spans that overlap none of the others."""
        return F.filter(spans, lambda s: ~F.exists(others, lambda o: (o["start"] < s["end"]) & (s["start"] < o["end"])))

    exact, more = [], []
    for kind in KINDS:
        found = F.filter(_found(text, RULES[kind], HINTS[kind]), lambda m: _valid(kind, m["found"]))
        exact.append(F.transform(found, lambda m: _span(kind, m)))
    part = -(-len(added) // len(KINDS))  # a kind's signatures follow one another
    for place, kind in enumerate(KINDS):
        if any(added[place * part : (place + 1) * part]):
            chosen = F.filter(
                _found(text, LOOSE[kind], HINTS[kind]),
                lambda m: ~_is_exact(kind, m) & let(_signature(_features(kind, m)), is_added),
            )
            more.append(F.transform(chosen, lambda m: _span(kind, m)))
    found = let(
        F.sort_array(F.concat(*exact)),
        lambda e: F.struct(e.alias("exact"), F.sort_array(F.concat(e, *[apart(m, e) for m in more])).alias("spans")),
    )
    none = F.array().cast("array<struct<start: int, kind: int, end: int>>")
    return F.when(text.rlike(_ANY_HINT), found).otherwise(F.struct(none.alias("exact"), none.alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets, such as <email>. Spans that
    overlap are replaced together, by the kind of the first. A text without spans stays as it is."""
    labels = F.array(*[F.lit(f"<{k}>") for k in KINDS])

    def rebuilt(s: Column, covered: Column, code: Column) -> Column:
        # In UTF-32 every code point takes four bytes, so any part is reached at once.
        def piece(m: Column, i: Column) -> Column:
            seen = F.get(covered, i)
            gap = F.substring(code, seen * 4 + 1, F.greatest(F.lit(0), m["start"] - seen) * 4)
            label = F.when((i == 0) | (m["start"] >= seen), F.get(labels, m["kind"])).otherwise("")
            return F.concat(F.decode(gap, "UTF-32"), label)

        last = F.array_max(F.transform(s, lambda m: m["end"]))
        rest = F.substring(code, last * 4 + 1, F.octet_length(code))
        return F.concat(F.array_join(F.transform(s, piece), ""), F.decode(rest, "UTF-32"))

    def replaced(s: Column) -> Column:
        covered = _before(F.transform(s, lambda m: m["end"]), _largest)
        whole = let(covered, lambda c: let(F.encode(text, "UTF-32"), lambda code: rebuilt(s, c, code)))
        return F.when(F.size(s) > 0, whole).otherwise(text)

    return let(spans, replaced)

"""Secrets in texts, told apart from copied examples by how many owners have them.

A key from a manual turns up with many owners, a live one with its own alone. So all candidates of
the corpus are counted by distinct repositories and owners. Spans that the exact rules find are
always reported. Looser patterns propose other credentials, and these are added only if their
value looks random and few owners have it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from menulytics.llm.storage import stored

KINDS = ("assign", "access", "hex", "other")

_ASSIGN = re.compile(
    r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
# Private keys, tokens with a vendor's prefix, and long runs of base64 characters.
_OTHER = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[^-]+"
    r"|(?<![A-Za-z0-9])(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}+"
    r"|(?<![A-Za-z0-9+/=_.-])[A-Za-z0-9+/=]{24,}+(?![_.-])"
)
_LEAST_ASSIGNED = 12

_SPAN = pa.struct(
    [("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary()), ("random", pa.bool_())]
)
_SPAN_SQL = "start: bigint, kind: int, end: bigint"


def looks_random(value: str) -> bool:
    """Whether a value mixes letters with digits and holds at least three bits a character, which
    neither numbers nor placeholders such as xxxx1234 do."""
    if not (re.search("[A-Za-z]", value) and re.search("[0-9]", value)):
        return False
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values()) >= 3


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """start, kind, end and value of all that may be secret, by start and kind. Proposals of the
    loose patterns that overlap a span of the exact rules are left out."""
    found = [(*m.span(), 0, m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= _LEAST_ASSIGNED]
    found += [(*m.span(), 1, m[0]) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2, m[0]) for m in _HEX.finditer(text)]
    exact = sorted(found)
    reach, i = 0, 0
    for m in _OTHER.finditer(text):
        start, end = m.span()
        while i < len(exact) and exact[i][0] < end:
            reach, i = max(reach, exact[i][1]), i + 1
        mixed = all(len(re.findall(c, m[0])) >= 2 for c in ("[A-Z]", "[a-z]", "[0-9]"))
        if reach <= start and (mixed or m[0].startswith("-") or "_" in m[0] or "-" in m[0]):
            found.append((start, end, 3, m[0]))
    return sorted((start, kind, end, value) for start, end, kind, value in found)


def _scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [
            [
                {"start": s, "kind": k, "end": e, "value": blake2b(v.encode(), digest_size=16).digest(), "random": looks_random(v)}
                for s, k, e, v in candidates(text or "")
            ]
            for text in map(pa.StringScalar.as_py, batch.column("text"))
        ]
        columns = [*batch.drop_columns(["text"]).columns, pa.array(spans, pa.list_(_SPAN))]
        yield pa.RecordBatch.from_arrays(columns, ["row", "number", "repository", "owner", "found"])


def find_secrets(
    docs: DataFrame,
    keep: list[str],
    repository: Column,
    owner: Column,
    text: str = "text",
    max_owners: int = 1,
    frequent: int = 20_000,
) -> DataFrame:
    """Return ``row``, a struct of the columns in ``keep``, and ``spans`` for every document.

    A span has start, kind (its place in KINDS), end, owners and repositories (how many distinct
    ones have its value in the whole corpus) and live: whether the value looks random and no more
    than ``max_owners`` have it. Start and end count code points, and the end is exclusive. Spans
    sort by start and kind. Those of the kind "other" are reported only if they are live.

    Null and empty texts have no spans. Missing owners count as one owner, and so do missing
    repositories of an owner. Repeated rows each get their spans. No text leaves its row: values
    are compared by their digests.

    A value that makes up at least 1 / ``frequent`` of all candidates is joined by a broadcast of
    these few, so no key of the other join is frequent.
    """
    rows = docs.select(
        F.struct(*keep).alias("row"),
        F.monotonically_increasing_id().alias("number"),
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
        F.col(text).alias("text"),
    )
    schema = rows.drop("text").schema
    empty = f"cast(array() as array<struct<{_SPAN_SQL}, value: binary, random: boolean>>)"
    schema = schema.add("found", rows.select(F.expr(empty)).schema[0].dataType)
    found = stored(rows.mapInArrow(_scan, schema), "secret-candidates")

    spans = found.select("row", "number", "repository", "owner", F.inline("found"))
    counts = spans.groupBy("value", "owner", "repository").count().groupBy("value", "owner")
    counts = counts.agg(F.sum("count").alias("n"), F.count("*").alias("repositories")).groupBy("value")
    counts = stored(
        counts.agg(F.sum("n").alias("n"), F.count("*").alias("owners"), F.sum("repositories").alias("repositories")),
        "secret-owners",
    )
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * frequent >= total
    few = F.broadcast(counts.where(is_frequent).drop("n"))
    counted = spans.join(few, "value").unionByName(
        spans.join(few.select("value"), "value", "left_anti").join(counts.where(~is_frequent).drop("n"), "value")
    )
    live = F.col("random") & (F.col("owners") <= max_owners)
    span = F.struct("start", "kind", "end", "owners", "repositories", live.alias("live"))
    judged = counted.select("row", "number", span.alias("span"))
    judged = judged.where(F.col("span.live") | (F.col("span.kind") != KINDS.index("other")))
    judged = judged.groupBy("number").agg(F.first("row").alias("row"), F.sort_array(F.collect_list("span")).alias("spans"))
    # Texts whose candidates were all turned down have no row in judged.
    kept = found.where(F.size("found") > 0).select("row", "number").join(judged.drop("row"), "number", "left")
    none = F.expr(f"cast(array() as array<struct<{_SPAN_SQL}, owners: bigint, repositories: bigint, live: boolean>>)")
    return (
        found.where(F.size("found") == 0)
        .select("row", none.alias("spans"))
        .unionByName(kept.select("row", F.coalesce("spans", none).alias("spans")))
    )

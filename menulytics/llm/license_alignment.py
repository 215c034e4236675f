"""License notices in texts, found by patience alignment with templates.

Words that occur once in both a template and a stretch of text are anchors. The longest run of
anchors in the same order on both sides is kept, and the gaps between them are aligned the same
way. The share of the template's words that find a partner is the coverage. The words that
name the license and its version must stand in the text as they are, whatever the coverage.
A short notice that the text denies ("not licensed under ...") doesn't count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How notices name a license, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "Creative Commons Zero"],
}
for _kind, _name in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_kind}-{_version}"] = [
            f"CC {_kind} {_version}",
            f"CC-{_kind}-{_version}",
            f"Creative Commons {_name} {_version}",
        ]

# Names that stand for a license only where something is said to be licensed.
SHORT_NAMES = {
    "MIT": ["MIT"],
    "ISC": ["ISC"],
    "BSD": ["BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause", "BSD-3-Clause"],
    "Apache-2.0": ["Apache 2.0", "Apache-2.0", "Apache 2"],
    "MPL-2.0": ["MPL-2.0", "MPLv2"],
}

_GNU = {
    ("GPL", "2"): "General",
    ("GPL", "3"): "General",
    ("LGPL", "2.1"): "Lesser General",
    ("LGPL", "3"): "Lesser General",
    ("AGPL", "3"): "Affero General",
}

# License texts in the folder licenses, each with the words in it that tell it from similar ones.
TEXTS = {
    "Apache-2.0": "Apache License Version 2.0",
    "BSD-2-Clause": "",
    "BSD-3-Clause": "",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "version 3 of the GNU General Public License",
    "ISC": "",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "version 3 of the GNU Lesser General Public License",
    "MIT": "",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}


_CLAIMS = ("Licensed under", "Released under", "Distributed under", "Available under")
_TAG = "SPDX-License-Identifier"


def usual_notices() -> list[tuple[str, str, str]]:
    """The identifier, the wording and the words that name the license, for every usual notice."""
    names = [(license, name) for license, names in NAMES.items() for name in names]
    short_names = [(license, name) for license, names in SHORT_NAMES.items() for name in names]
    tags = [(license, license) for license in [*NAMES, *(x for x in TEXTS if x not in NAMES), "AGPL-3.0"]]
    out = [
        (
            "MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction",
            "",
        ),
        (
            "BSD",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met",
            "",
        ),
    ]
    for (short, version), kind in _GNU.items():
        license = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        long = f"GNU {kind} Public License"
        spelled = [f"{long}, version {version}", f"{long} v{version}", f"{short} version {version}", f"{short} v{version}"]
        spelled += [f"GNU {short} version {version}", f"GNU {short} v{version}", f"{short}v{version}", license]
        spelled += [f"{long}, version {version}.0", f"{long} v{version}.0"] if "." not in version else []
        names += [(license, x) for x in spelled] + [(f"{license}-or-later", f"{x} or later") for x in spelled]
        names += [(f"{license}-or-later", f"{x} or any later version") for x in spelled]
        short_names.append((license, f"{short}v{version}"))
        tags += [(license, f"{license}-only"), (f"{license}-or-later", f"{license}-or-later")]
        start = "This program is free software: you can redistribute it and/or modify it under the terms of the"
        by = f"{long} as published by the Free Software Foundation"
        key = f"{by}, either version {version} of the License, or (at your option) any later version"
        out.append((f"{license}-or-later", f"{start} {key}", key))
        out += [(license, f"{start} {key}", key) for key in (f"{by}, version {version}", f"{long} version {version} as published by")]
    for license, name in names:
        out += [(license, f"{start} {name}", name) for start in (*_CLAIMS, "subject to the terms of")]
    for license, name in short_names:
        out += [(license, x, x) for start in _CLAIMS[:2] for x in (f"{start} {name}", f"{start} the {name}")]
        out += [(license, x, x) for x in (f"is {name} licensed", f"are {name} licensed", f"{name}-licensed")]
    out += [(license, x, x) for license, tag in tags for x in [f"{_TAG}: {tag}"]]
    folder = files("menulytics.llm") / "licenses"
    for license, key in TEXTS.items():
        text = (folder / f"{license}.txt").read_text("utf-8").split("END OF TERMS AND CONDITIONS")[0]
        out.append((license, text, key))
        if license == "GPL-3.0":  # the Affero license has the same terms but for its section 13
            affero = re.sub(r"(?i)GNU General", "GNU Affero General", text)
            section = (folder / "AGPL-3.0-section-13.txt").read_text("utf-8")
            affero = re.sub(r"(?s)  13\. Use with.*?(?=  14\. )", lambda _: section, affero)
            out.append(("AGPL-3.0", affero, "version 3 of the GNU Affero General Public License"))
    return out


_WORD = re.compile(r"[a-z0-9]+(?:[.-][a-z0-9]+)*")


_CLAIM_WORDS = {"licensed", "released", "distributed", "available", "subject"}
_BEFORE_CLAIMS = _CLAIM_WORDS | {"be", "been", "being", "longer", "currently", "yet", "under", "the", "to"}
_DENIALS = {"not", "never", "cannot", "no", "t"}  # t: as in isn't


class Match(NamedTuple):
    license: str
    start: int  # place of the first aligned word among the text's words
    words: int  # from the first aligned word to the last
    aligned: int
    coverage: float


def _increasing(values: Sequence[int]) -> list[int]:
    """Places of a longest increasing subsequence."""
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for i, x in enumerate(values):
        k = bisect_left(tails, x)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1], ends[k : k + 1] = [x], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Pairs of places with equal words, in the same order on both sides."""
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: j for j, w in enumerate(b[b0:b1], b0) if in_b[w] == 1 and in_a[w] == 1}
        anchors = [(i, place[a[i]]) for i in range(a0, a1) if a[i] in place]
        anchors = [anchors[k] for k in _increasing([j for _, j in anchors])]
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if i + 1 < k and j + 1 < m]
    return sorted(pairs)


def _find(words: Sequence[str], part: Sequence[str], places: dict[str, list[int]]) -> list[int]:
    """Where ``part`` stands in ``words`` without a gap. places: those of each of its words."""
    if any(w not in places for w in part):
        return []
    k = min(range(len(part)), key=lambda k: len(places[part[k]]))
    return [p - k for p in places[part[k]] if p >= k and words[p - k : p - k + len(part)] == part]


def _denied(words: Sequence[str], at: int) -> bool:
    """Whether the words before a claim deny it, as in "may not be" or "is no longer"."""
    while at and words[at - 1] in _BEFORE_CLAIMS:
        at -= 1
    return at > 0 and words[at - 1] in _DENIALS


class LicenseScanner:
    """notices: the license, the wording and the words in it that must stand in a text without
    change; if there are none, any words may be missing up to the coverage."""

    def __init__(self, notices: Iterable[tuple[str, str, str]] | None = None, least_coverage: float = 0.8):
        self.notices = []
        for name, text, key in usual_notices() if notices is None else notices:
            words, named = _WORD.findall(text.lower()), _WORD.findall(key.lower())
            at = next(i for i in range(len(words)) if words[i : i + len(named)] == named)
            self.notices.append((name, words, at, named))
        self.least_coverage = least_coverage
        self.tags = {words[1]: name for name, words, _, _ in self.notices if words[0] == _TAG.lower() and len(words) == 2}
        self.vocabulary = {w for _, words, _, named in self.notices for w in named or words}

    def scan(self, text: str | None) -> list[Match]:
        """Notices in a text, in order. Of overlapping ones the one with most aligned words stays."""
        words = _WORD.findall((text or "").lower())
        places: dict[str, list[int]] = defaultdict(list)
        for i, w in enumerate(words):
            if w in self.vocabulary:
                places[w].append(i)
        found = []
        for name, notice, key_at, key in self.notices:
            if key and (key[0] not in places or key[-1] not in places):
                continue
            spare = int((1 - self.least_coverage) * len(notice) + 1e-9)
            if len(words) < len(notice) - spare:
                continue
            if key:
                starts = [(p, key_at) for p in _find(words, key, places)]
            elif len(notice) - sum(w in places for w in notice) > spare:
                continue
            else:
                # At most ``spare`` words lack a partner, so one more than that, the rarest in the
                # text, lead to every copy.
                rarest = sorted(range(len(notice)), key=lambda t: (len(places.get(notice[t], ())), t))[: spare + 1]
                starts = sorted((p, t) for t in rarest for p in places.get(notice[t], ()))
            end = -1
            for at, t in starts:
                if at <= end:
                    continue
                low, high = max(end + 1, at - t - spare - 2), at + len(notice) - t + spare + 2
                if key:
                    after, rest = at + len(key), t + len(key)
                    pairs = [(i, low + j) for i, j in align(notice[:t], words[low:at])]
                    pairs += [(t + k, at + k) for k in range(len(key))]
                    pairs += [(rest + i, after + j) for i, j in align(notice[rest:], words[after:high])]
                else:
                    pairs = [(i, low + j) for i, j in align(notice, words[low:high])]
                if pairs and len(pairs) >= self.least_coverage * len(notice) - 1e-9:
                    start, end = pairs[0][1], pairs[-1][1]
                    if (notice[0] in _CLAIM_WORDS or notice[0].endswith("-licensed")) and _denied(words, start):
                        continue
                    found.append(Match(name, start, end - start + 1, len(pairs), len(pairs) / len(notice)))
                    # A tag may name further licenses: MIT OR Apache-2.0.
                    while notice[0] == _TAG.lower() and words[end + 1 : end + 2] in (["or"], ["and"]):
                        if end + 2 == len(words) or words[end + 2] not in self.tags:
                            break
                        found.append(Match(self.tags[words[end + 2]], end + 1, 2, 2, 1.0))
                        end += 2
        kept: list[Match] = []
        for m in sorted(found, key=lambda m: (-m.aligned, -m.coverage, m.start, m.license)):
            if all(m.start >= k.start + k.words or k.start >= m.start + m.words for k in kept):
                kept.append(m)
        return sorted(kept, key=lambda m: m.start)


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text", scanner: LicenseScanner | None = None) -> DataFrame:
    """Return row (a struct of the columns ``keep``) and matches for every row of ``docs``.

    A match has the license, the place and number of the text's words that it spans, how many
    words of the notice are aligned, and their share as coverage. Null and empty texts have no
    matches. Repeated rows each get theirs.
    """
    scanner = scanner or LicenseScanner()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[m._asdict() for m in scanner.scan(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, kind)], ["row", "matches"])

    parts = [("license", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("aligned", pa.int64())]
    kind = pa.list_(pa.struct([*parts, ("coverage", pa.float64())]))
    match = "array<struct<license: string, start: bigint, words: bigint, aligned: bigint, coverage: double>>"
    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.array().cast(match).alias("matches")).schema
    return rows.mapInArrow(scan, schema)

"""License texts inside documents.

Templates are short notices and whole license texts, indexed by winnowed
fingerprints of word runs: of every few neighbouring runs the smallest hash is
kept. A document run with a kept hash points to a template and a place in it.
There the two are aligned part by part, each inside a narrow band that allows
for inserted, missing and changed words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from importlib.resources import files
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_TEXTS = (
    "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-SA-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1",
    "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense",
)
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = {"GPL": ("", ("1.0", "2.0", "3.0")), "LGPL": ("Lesser ", ("2.1", "3.0")), "AGPL": ("Affero ", ("3.0",))}

# Notices by SPDX name, as they are usually written. GPL, LGPL, AGPL and BSD stand for notices that leave the version open.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    "MIT": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "BSD": (
        "Released under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-2-Clause": ("Released under the BSD 2-Clause License",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License",),
    "ISC": (
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "All-Rights-Reserved": ("All rights reserved",),
}

# Words that tell a license from its relatives. A template that has them matches only where they are found too.
MARKS = {
    "Apache-2.0": ("Version 2",), "MIT": ("MIT",), "ISC": ("ISC",), "BSD": ("BSD",), "MPL-2.0": ("Mozilla Public", "2.0"),
    "BSD-2-Clause": ("2-Clause",), "BSD-3-Clause": ("3-Clause", "endorse or promote"),
    "GPL-3.0": ("Use with the GNU Affero General Public License",), "CC0-1.0": ("CC0",),
}


def _versions() -> Iterator[tuple[str, str, tuple[str, ...]]]:
    """Notices of license families that differ in a few words: (license, notice, marks)."""
    for short, title in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            marks = (f"{short} {version}", f"{title} {version}")
            yield f"CC-{short}-{version}", f"Licensed under CC {short} {version}", marks
            yield f"CC-{short}-{version}", f"Licensed under a Creative Commons {title} {version} International License", marks
    for family, (kind, versions) in GNU.items():
        title = f"GNU {kind}General Public License"
        opening = (f"This program is free software: you can redistribute it and/or modify it under the terms of the {title} "
                   "as published by the Free Software Foundation")
        yield family, f"licensed under the {title}", (title,)
        yield family, opening, (title,)
        for version in versions:
            number = version.removesuffix(".0")
            marks = (title, f"version {number}")
            yield f"{family}-{version}", f"licensed under the {title}, version {number}", marks
            yield f"{family}-{version}", f"{opening}, either version {number} of the License", marks


def _all_templates() -> tuple[dict[str, tuple[str, ...]], dict[str, tuple[str, ...]]]:
    """Templates and marks of every license."""
    templates, marks = defaultdict(tuple, NOTICES), defaultdict(tuple, MARKS)
    for name, notice, words in _versions():
        templates[name] += (notice,)
        marks[name] += tuple(w for w in words if w not in marks[name])
    for name in WHOLE_TEXTS:
        templates[name] += (files(__package__).joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8"),)
    return dict(templates), dict(marks)


RUN_WORDS, RUNS_AT_ONCE, BAND, PART_WORDS = 3, 2, 4, 50

_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def winnow(hashes: list[int], width: int = RUNS_AT_ONCE) -> set[int]:
    """Places of the smallest hash of every ``width`` neighbours, the last of equals."""
    last = max(1, len(hashes) - width + 1)
    return {min(range(i, min(i + width, len(hashes))), key=lambda k: (hashes[k], -k)) for i in range(last)} if hashes else set()


def align(template: list[bytes], words: list[bytes], offset: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words of ``template`` found in order near ``words[offset:]``: (count, first, end place)."""
    before: dict[int, tuple] = {}
    for i, wanted in enumerate(template):
        row: dict[int, tuple] = {}
        for j in range(max(0, offset + i - band), min(len(words), offset + i + band + 1)):
            best = max(before.get(j, (0, 0, 0)), row.get(j - 1, (0, 0, 0)))
            if words[j] == wanted:
                count, first, _ = before.get(j - 1, (0, 0, 0))
                best = max(best, (count + 1, first if count else j, j + 1), key=lambda b: b[0])
            row[j] = best
        before = row or before  # past the end of the text, what was found stays
    return max(before.values(), default=(0, 0, 0))


TEMPLATES, TEMPLATE_MARKS = _all_templates()


def contains(words: list[bytes], phrase: list[bytes]) -> bool:
    return b" ".join([b"", *phrase, b""]) in b" ".join([b"", *words, b""])


@dataclass
class TemplateIndex:
    """Templates and the inverted index from a fingerprint to the places that have it."""

    templates: list[tuple[str, list[bytes], list[list[bytes]]]]
    places: dict[int, list[tuple[int, int]]] = field(default_factory=lambda: defaultdict(list))
    words: set[bytes] = field(default_factory=set)
    n_places: list[int] = field(default_factory=list)

    def __post_init__(self):
        for at, (_, words, _) in enumerate(self.templates):
            hashes = [crc32(b" ".join(words[i:i + RUN_WORDS])) for i in range(len(words) - RUN_WORDS + 1)]
            kept = winnow(hashes)
            for place in kept:
                self.places[hashes[place]].append((at, place))
            self.n_places.append(len(kept))
            self.words.update(words)

    def _matches(self, template: int, hits: set[tuple[int, int]], words: list[bytes], least_coverage: float) -> Iterator[dict]:
        """Where ``template`` is covered well enough, given ``hits`` (start of the template, place in it)."""
        name, wanted, marks = self.templates[template]
        least = least_coverage * len(wanted)
        drift = (len(wanted) - 1) // PART_WORDS * PART_WORDS // 5
        # A changed word spoils the runs it is in; half of the rest may be spoiled by inserted words.
        enough = (self.n_places[template] - RUN_WORDS * (len(wanted) - least)) / 2
        if len({place for _, place in hits}) < enough:
            return
        starts = sorted(start for start, _ in hits)
        near = {s: bisect_right(starts, s + drift + BAND) - bisect_left(starts, s - drift - BAND) for s in set(starts)}
        votes = Counter((start, place // PART_WORDS * PART_WORDS) for start, place in hits if near[start] >= enough)
        parts, counts = [], defaultdict(list)
        for (start, part), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0])):
            text = wanted[part:part + PART_WORDS]
            around = set(words[max(0, start + part - BAND):max(0, start + part + len(text) + BAND)])
            most = sum(map(around.__contains__, text))
            # Only neighbours within ``drift`` matter, and those are in this stretch of starts or the next to it.
            stretch = start // (drift + 1)
            nearby = (c for s in (stretch - 1, stretch, stretch + 1) for c in counts.get((part, s), ()))
            if most < least - len(wanted) + len(text) or any(
                    most <= count and abs(start - other) <= drift for other, count in nearby):
                continue
            match = align(text, words, start + part)
            parts.append((start, part, match))
            counts[part, stretch].append((start, match[0]))
        parts.sort()
        for i, (start, _, _) in enumerate(parts):
            best: dict[int, tuple[int, int, int]] = {}
            for k in range(i, len(parts)):
                other, part, match = parts[k]
                if other > start + drift:
                    break
                best[part] = max(best.get(part, match), match, key=lambda m: m[0])
            count = sum(m[0] for m in best.values())
            if count >= least:
                first, end = min(m[1] for m in best.values() if m[0]), max(m[2] for m in best.values())
                if all(contains(words[first:end], mark) for mark in marks):
                    yield {"license": name, "coverage": count / len(wanted), "start": first, "end": end, "count": count}

    def scan(self, text: bytes, least_coverage: float) -> list[dict]:
        """License notices in ``text``; where notices overlap, the one with the most words found stays."""
        words = split_words(text)
        known = list(map(self.words.__contains__, words))
        hits = defaultdict(set)
        for at, inside in enumerate(zip(*(known[i:] for i in range(RUN_WORDS)))):
            if all(inside):
                for template, place in self.places.get(crc32(b" ".join(words[at:at + RUN_WORDS])), ()):
                    hits[template].add((at - place, place))
        found = [f for template, where in hits.items() for f in self._matches(template, where, words, least_coverage)]
        found.sort(key=lambda f: (-f["count"], -f["coverage"], f["end"] - f["start"], f["start"], f["license"]))
        taken, kept = bytearray(len(words)), []
        for f in found:
            length = f["end"] - f["start"]
            if 2 * sum(taken[f["start"]:f["end"]]) <= length:
                taken[f["start"]:f["end"]] = b"\x01" * length
                kept.append({k: v for k, v in f.items() if k != "count"})
        return sorted(kept, key=lambda f: (f["start"], f["license"]))


def template_index(templates: dict[str, tuple[str, ...]], marks: dict[str, tuple[str, ...]]) -> TemplateIndex:
    """Index of ``templates``, each with those ``marks`` of its license that it contains."""
    found = []
    for name, texts in templates.items():
        phrases = [split_words(phrase.encode()) for phrase in (name, *marks.get(name, ()))]
        for words in (split_words(t.encode()) for t in texts):
            found.append((name, words, [p for p in phrases if contains(words, p)]))
    return TemplateIndex(found)


def license_notices(text: Column, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                    marks: dict[str, tuple[str, ...]] = TEMPLATE_MARKS, least_coverage: float = 0.8) -> Column:
    """Notices in a text: license, share of the template's words found, and word span.

    NULL and empty texts have none.
    """
    index = template_index(templates, marks)

    @F.arrow_udf("array<struct<license:string,coverage:double,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        notice = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array((index.scan(t.as_buffer().to_pybytes() if t.is_valid else b"", least_coverage)
                         for t in texts.cast(pa.binary())), pa.list_(notice))

    return scan(text)

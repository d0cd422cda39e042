"""Licence notices in texts by the Dice coefficient over word bigrams.

Texts are normalised (lower case, words only). Their lines, their paragraphs and
all windows of a template's size are compared to licence templates: twice the
shared bigrams over the bigrams of both. Passages with too few bigrams of a
template to reach the threshold are never compared to it.

Licences differ by few words, so a passage must hold all words of a template that
name the licence or its version, and of licences that match overlapping passages,
the one that shares most bigrams is reported.

Whole texts are read. NULL and empty texts, and texts without a notice, get an
empty list. Of one licence's templates and all passages, the best match counts.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.8
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
#: GNU licences: which public licence, and its version.
_GNU = {
    "AGPL-3.0": ("Affero General", "3"), "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
#: Public licence notices by SPDX identifier, as they are commonly written.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    **{spdx: [
        f"This work is licensed under the GNU {which} Public License, version {version}",
        f"Licensed under the GNU {which} Public License, version {version}",
        f"Licensed under the GNU {which} Public License v{version}",
        *(f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {which} Public "
          f"License {end}" for work in ("program", "library") for end in (
              f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
              "later version",
              f"as published by the Free Software Foundation, version {version} of the License",
              f"version {version} as published by the Free Software Foundation")),
    ] for spdx, (which, version) in _GNU.items()},
    "BSD-2-Clause": [
        "Released under the 2-Clause BSD License",
        "Licensed under the BSD 2-Clause License",
        f"{_BSD} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ],
    "BSD-3-Clause": [
        "Released under the 3-Clause BSD License",
        "Licensed under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Licensed under CC BY 4.0"],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                     "Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"],
    "CC-BY-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
                     "Licensed under CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License", "Licensed under CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License", "Licensed under CC BY-NC-ND 4.0"],
}
#: Words that name a licence, as do all with a digit.
NAMES = set("mit apache gnu affero lesser bsd mozilla commons sharealike noncommercial noderivatives cc sa nc nd".split())
_NO_WORD = re.compile(r"[^\w\n]+")


def bigrams(words: list[str]) -> Counter:
    """Word bigrams of a passage, with the empty word before the first."""
    return Counter(zip(["", *words], words))


class Templates:
    """Licence templates by size and by bigram."""

    def __init__(self, templates: dict[str, list[str]], threshold: float):
        self.threshold = threshold
        passages = [(name, _NO_WORD.sub(" ", text.lower()).split()) for name in sorted(templates) for text in templates[name]]
        self.known = [(name, len(words), bigrams(words), {w for w in words if w in NAMES or re.search(r"\d", w)})
                      for name, words in passages]
        self.holders: dict[tuple[str, str], list[int]] = {}
        for k, (_, words) in enumerate(passages):
            for pair in set(zip(words, words[1:])):
                self.holders.setdefault(pair, []).append(k)

    def spans(self, k: int, places: list[int], parts: list[tuple[list[int], list[int]]], n_words: int) -> set[tuple[int, int]]:
        """Passages that may reach the threshold with a template, given where the text has bigrams of it."""
        size = self.known[k][1]
        found = set()
        # all but the first bigram of a window lie within it
        need = max(math.ceil(self.threshold * size - 1e-9) - 1, 1)
        for first, last in zip(places, places[need - 1:]):
            if last - first <= size - 2:
                found.update((at, min(at + size, n_words)) for at in range(max(last - size + 1, 0), first))
        for place in places:
            for starts, ends in parts:
                part = bisect_right(starts, place) - 1
                start, end = starts[part], ends[part]
                shared = bisect_left(places, end) - bisect_right(places, start) + 1
                if 2 * min(shared, size) >= self.threshold * (size + end - start):
                    found.add((start, end))
        return found

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        text = _NO_WORD.sub(" ", (text or "").lower())
        words = text.split()
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(words, words[1:]), 1):
            if pair in self.holders:
                for k in self.holders[pair]:
                    places.setdefault(k, []).append(at)
        places = {k: p for k, p in places.items() if len(p) + 1 >= self.threshold / (2 - self.threshold) * self.known[k][1]}
        if not places:
            return []
        parts = []
        for pattern in (r"\n", r"\n[ \n]*\n"):
            sizes = [n for n in (len(part.split()) for part in re.split(pattern, text)) if n]
            ends = list(accumulate(sizes))
            parts.append(([0, *ends[:-1]], ends))
        found = []
        for k, where in places.items():
            name, size, theirs, names = self.known[k]
            for start, end in self.spans(k, where, parts, len(words)):
                own = words[start:end]
                if not names.issubset(own):
                    continue
                bag = bigrams(own)
                shared = sum(min(n, bag[b]) for b, n in theirs.items() if b in bag)
                dice = 2 * shared / (size + end - start)
                if dice >= self.threshold:
                    found.append((shared, dice, name, start, end))
        return self.named(found)

    @staticmethod
    def named(found: list[tuple[int, float, str, int, int]]) -> list[tuple[str, float]]:
        """The best match of each licence; where passages overlap, the licence that shares most with them is meant."""
        best: dict[str, float] = {}
        starts, taken = [], []  # passages already named, in order and apart from each other
        for _, dice, name, start, end in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3])):
            at = bisect_left(starts, start)
            near = [t for t in taken[max(at - 1, 0):at] if t[1] > start]
            while at < len(taken) and taken[at][0] < end:
                near.append(taken[at])
                at += 1
            if all(t[2] == name for t in near):
                best[name] = max(dice, best.get(name, 0.0))
            if not near:
                at = bisect_left(starts, start)
                starts.insert(at, start)
                taken.insert(at, (start, end, name))
        return sorted(best.items(), key=lambda m: (-m[1], m[0]))


def scan(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD,
         text: str = "text", out: str = "licences") -> DataFrame:
    """Add each text's licences, best match first; a column named ``out`` is replaced."""
    known = Templates(templates, threshold)

    @F.pandas_udf("array<struct<licence:string,dice:double>>")
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"licence": n, "dice": d} for n, d in known.matches(t)])

    return docs.withColumn(out, find(F.col(text)))

"""License notices in documents: candidates from winnowed fingerprints, confirmed by banded alignment.

Every template's runs of words are hashed and thinned by winnowing into an inverted index. Documents
are thinned in the same way, so a shared stretch of words has a shared fingerprint. Each candidate is
then aligned with its template near the diagonal that the fingerprint gives.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm import store
from pitwall.llm.decontaminate import WORD, words_of
from pitwall.llm.shingles import mix

#: Words in a fingerprint, and fingerprints in a window: 4 words in common are always found.
K, WINDOW = 3, 2

#: Names of licences as short notices give them.
NAMES = {
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD": ["the BSD License", "the 2-Clause BSD License", "the 3-Clause BSD License"],
    "GPL": ["the GNU General Public License, version 3"],
    "LGPL": ["the GNU Lesser General Public License, version 3"],
    "AGPL": ["the GNU Affero General Public License, version 3"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-1.0": ["the Eclipse Public License, version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal License"],
    **{
        f"CC-{short}": [f"CC {short} 4.0", f"a Creative Commons {long} 4.0 International License"]
        for short, long in {
            "BY": "Attribution",
            "BY-SA": "Attribution-ShareAlike",
            "BY-ND": "Attribution-NoDerivatives",
            "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
        }.items()
    },
}
WORDINGS = ("Licensed under", "Released under", "This work is licensed under")

#: Notices of up to SHORT words must match in all words but these, which do not tell licences apart.
SHORT = 18
COMMON = frozenset(words_of("a the this work is licensed released under license version international universal 0 1 2 3 4 clause"))

GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)

#: Longer notices that authors put into their works.
NOTICES = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        'copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF '
        "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR "
        "A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
        "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING "
        "FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
        "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.",
    ],
    "GPL": [GNU.format("General Public")],
    "LGPL": [GNU.format("Lesser General Public"), GNU.format("Lesser General Public").replace("program", "library")],
    "AGPL": [GNU.format("Affero General Public")],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "EPL-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
        "rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    ],
}

TEMPLATES = {
    license: [f"{wording} {name}" for name in names for wording in WORDINGS] + NOTICES.get(license, [])
    for license, names in NAMES.items()
}

MATCHES = "array<struct<license: string, coverage: double, first: long, end: long>>"


def winnow(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of K words that are least in any window; 0 is a word no template has."""
    if len(numbers) < K:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = np.zeros(len(numbers) - K + 1, np.uint64)
    known = np.ones(len(hashes), bool)
    for k in range(K):
        part = numbers[k : k + len(hashes)]
        hashes, known = hashes * np.uint64(1_000_003) + part.astype(np.uint64), known & (part > 0)
    hashes = np.where(known, mix(hashes), np.uint64(0xFFFFFFFFFFFFFFFF))
    padded = np.concatenate((hashes, np.full(WINDOW - 1, np.iinfo(np.uint64).max)))
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)
    at = np.unique(np.arange(len(hashes)) + windows.argmin(axis=1))
    at = at[at < len(hashes)]
    at = at[known[at]]
    return at, hashes[at]


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """The closest match in order within band words of a diagonal: words matched, first word, end.

    Word k of the template stands near word k + shift of the text; words of either may be missing. Each
    extra word of the text between the first and the last match takes half a matched word's worth.
    """
    width = 2 * band + 1
    # For each place in the band: twice the matches less extra words, matches, and where the first and the last stand.
    none = (0, 0, -1, -1)
    best, found = [none] * (width + 1), none
    for k, word in enumerate(template.tolist()):
        row = [none] * (width + 1)
        for j in range(width):
            at = k + shift + j - band
            choice = best[j + 1]  # this word of the template is missing
            if j and row[j - 1][0] - 1 > choice[0]:
                choice = (row[j - 1][0] - 1, *row[j - 1][1:])  # this word of the text is extra
            if 0 <= at < len(words) and words[at] == word and best[j][0] + 2 > choice[0]:
                net, count, first, _ = best[j] if best[j][0] > 0 else (0, 0, at, at)
                choice = (net + 2, count + 1, first, at + 1)
            row[j] = choice
        best = row
        found = max(found, *best)
    return found[1:]


class Scanner:
    """An inverted index of templates: fingerprint to the templates and places that have it."""

    def __init__(self, templates: dict[str, list[str]], least_coverage: float, band: int):
        self.least, self.band = least_coverage, band
        self.numbers: dict[bytes, int] = {}
        self.templates: list[tuple[str, np.ndarray, set[int]]] = []
        self.index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, texts in templates.items():
            for text in texts:
                words = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)], np.int64)
                for at, fingerprint in zip(*winnow(words), strict=True):
                    self.index[int(fingerprint)].append((len(self.templates), int(at)))
                needed = {self.numbers[w] for w in words_of(text) if w not in COMMON} if len(words) <= SHORT else set()
                self.templates.append((name, words, needed))
        self.fingerprints = np.array(sorted(self.index), np.uint64)

    def scan(self, text: str | None) -> list[dict]:
        """Notices in a text, best first where they overlap: license, coverage, and bytes from first to end."""
        number = self.numbers.get
        words = words_of(text)
        known = np.fromiter((number(w, 0) for w in words), np.int64, len(words))
        at, hashes = winnow(known)
        shared = np.isin(hashes, self.fingerprints)
        if not shared.any():
            return []
        # Candidates in one band of the same template are one.
        candidates = {}
        for place, fingerprint in zip(at[shared].tolist(), hashes[shared].tolist(), strict=True):
            for template, k in self.index[fingerprint]:
                candidates.setdefault((template, (place - k) // self.band), place - k)
        found = []
        for (template, _), shift in candidates.items():
            name, own, needed = self.templates[template]
            if not needed.issubset(known[max(0, shift - self.band) : shift + len(own) + self.band].tolist()):
                continue
            count, first, end = align(own, known, shift, self.band)
            size = max(len(own), end - first)  # extra words of the text count against the match
            if count >= self.least * size and needed.issubset(known[first:end].tolist()):
                found.append((2 * count - size, count / size, name, first, end))
        spans = [m.span() for m in WORD.finditer(text.encode())] if found else []
        kept: list[tuple] = []
        for match in sorted(found, key=lambda m: (-m[0], -m[1], m[2], m[3])):
            if all(match[4] <= other[3] or match[3] >= other[4] for other in kept):
                kept.append(match)
        kept.sort(key=lambda m: m[3])
        return [
            {"license": name, "coverage": share, "first": spans[a][0], "end": spans[b - 1][1]} for _, share, name, a, b in kept
        ]


def scan(
    docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_coverage: float = 0.8, band: int = 8
) -> DataFrame:
    """Add licenses to every document: its notices in order, none if it has none.

    docs: text and any other columns, all kept; beside a column named licenses, the new one is licenses_. Each notice has the license's name, the share of the
    longer one's words that it and the template have in common in order, and the bytes of the text from first to end. Texts
    compare by words in lower case. Of overlapping notices, that with most words in common beyond those
    that differ counts.
    """
    kind = pa.list_(
        pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first", pa.int64()), ("end", pa.int64())])
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least_coverage, band)
        for batch in batches:
            found = pa.array([scanner.scan(text) for text in batch["text"].to_pylist()], kind)
            yield pa.record_batch([*batch.columns, found], [*batch.schema.names, added])

    added = store.unused("licenses", docs.columns)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(search, f"{schema}, {added} {MATCHES}")

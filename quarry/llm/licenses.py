"""License notices in documents: MinHash bands over text windows, then exact containment."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from quarry.llm.text import MIX, UniversalMinima, mixed
from quarry.tables import read_table

# Short notices by SPDX identifier, as projects and sites print them.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "LicenseRef-all-rights-reserved": "All rights reserved",
}
# Standard file headers.  Those of the GNU licenses differ in the license's name and version only.
HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
                  "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                  'applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
                  "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                  "governing permissions and limitations under the License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
               "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
GNU_HEADER = ("is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
              "the Free Software Foundation; either version {} of the License, or (at your option) any later version")
GNU_VERSIONS = {"GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
                "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
WORD = re.compile(r"[^\W_]+")
SHINGLE_WORDS = 2
# A window of twice a notice's words holds it whole at a similarity of 1/5 or more; 64 bands of
# one minimum then meet in all but one of a million cases.
BANDS = 64
CONTAINMENT = 0.9
# A template of up to so many shingles must be there whole, so one of its shingles finds it.
WHOLE = 8
# Leading bits of a band by which most windows are told apart from all templates at once.
SEEN_BITS = 20


def common_templates() -> dict[str, list[str]]:
    """Notices, file headers and full texts of common licenses by SPDX identifier."""
    found = {name: [text] for name, text in NOTICES.items()}
    add = lambda name, *texts: found.setdefault(name, []).extend(texts)
    for name, text in HEADERS.items():
        add(name, text)
    for name, (kind, version) in GNU_VERSIONS.items():
        add(f"{name}-or-later", GNU_HEADER.format(kind, version))
    for short, long in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            add(f"CC-{short}-{version}", f"CC {short} {version}", f"Creative Commons {long} {version}",
                f"creativecommons.org/licenses/{short}/{version}")
    for file in (files("quarry.llm") / "license_texts").iterdir():
        add(file.name.removesuffix(".txt"), file.read_text("utf-8"))
    return found


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the runs of two words in text order; a single word is one shingle."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter((xxh3_64_intdigest(word) for word in words), np.uint64, len(words))
    return mixed(hashes[:-1] * MIX + hashes[1:]) if len(hashes) > 1 else mixed(hashes)


def _complete(found: np.ndarray, wanted: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """(first, last, distinct shingles) of each place in ``found[low:high]`` that holds a template.

    A place ends where the template's shingles are first complete; both sides of it are searched
    again.
    """
    part = found[low:high]
    at = np.flatnonzero(wanted[np.minimum(wanted.searchsorted(part), len(wanted) - 1)] == part) + low
    if len(at) / len(wanted) < CONTAINMENT:
        return []
    kinds, firsts = np.unique(found[at], return_index=True)
    if len(kinds) / len(wanted) < CONTAINMENT:
        return []
    end = int(firsts.max())
    begin = end - int(np.unique(found[at[end::-1]], return_index=True)[1].max())
    first, last = int(at[begin]), int(at[end])
    return [*_complete(found, wanted, low, first), (first, last, len(kinds)), *_complete(found, wanted, last + 1, high)]


class Templates:
    """Templates grouped by length, with the bands that their windows are looked up in."""

    def __init__(self, templates: Mapping[str, str | Sequence[str]]):
        self.minima = UniversalMinima(BANDS)
        self.groups: dict[int, dict] = {}
        for name, texts in sorted(templates.items()):
            for text in [texts] if isinstance(texts, str) else texts:
                found = shingles(text)
                if len(found):
                    width = 1 << int(len(found) - 1).bit_length()
                    group = self.groups.setdefault(width, {"names": [], "sets": [], "bands": {}, "seen": np.zeros(1 << SEEN_BITS, bool)})
                    for band in (found[-2:][:1] if width <= WHOLE else self.minima(found)).ravel().tolist():
                        group["bands"].setdefault(band, []).append(len(group["names"]))
                        group["seen"][band >> (64 - SEEN_BITS)] = True
                    group["names"].append(name)
                    group["sets"].append(np.unique(found))

    def _windows(self, found: np.ndarray) -> Iterator[tuple[dict, int, dict[int, set[int]]]]:
        """Each group with its width and, by template, the steps whose windows share a band with it."""
        low, step = None, 0
        for width, group in sorted(self.groups.items()):
            if CONTAINMENT * min(map(len, group["sets"])) > len(found):
                continue
            if width <= WHOLE:
                at = np.flatnonzero(group["seen"][found >> np.uint64(64 - SEEN_BITS)])
                yield group, width, self._near(group, found[at], at // width)
                continue
            if low is None:
                step = width
                # Hashed a few steps at a time: all hashes of a long text would take 64 times its shingles.
                low = np.concatenate([np.minimum.reduceat(self.minima.a * part + self.minima.b, np.arange(0, len(part), width), axis=1)
                                      for part in (found[i : i + 64 * width] for i in range(0, len(found), 64 * width))], axis=1)
            while step < width:  # a step of twice the width has the lesser of two minima
                low = np.minimum(low[:, ::2], np.c_[low[:, 1::2], low[:, -1:]][:, : (low.shape[1] + 1) // 2])
                step *= 2
            rows, steps = np.nonzero(group["seen"][low >> np.uint64(64 - SEEN_BITS)])
            yield group, width, self._near(group, low[rows, steps], steps)

    @staticmethod
    def _near(group: dict, bands: np.ndarray, steps: np.ndarray) -> dict[int, set[int]]:
        near: dict[int, set[int]] = {}
        for band, at in zip(bands.tolist(), steps.tolist(), strict=True):
            for template in group["bands"].get(band, ()):
                near.setdefault(template, set()).update((max(at - 1, 0), at))  # a window is two steps long
        return near

    def scan(self, text: str | None) -> list[tuple[str, int, int, float]]:
        """(template, first word, words, containment) of each match, numbered from 0.

        Where matches overlap, the one that shares most with its template stays: a license
        text names others, and variants of one text differ in a few words.
        """
        found, matches = shingles(text), []
        for group, width, near in self._windows(found) if len(found) else ():
            for template, steps in near.items():
                wanted, end = group["sets"][template], -1
                for start in sorted(step * width for step in steps):
                    for first, end, kinds in _complete(found, wanted, max(start, end + 1), start + 2 * width):
                        matches.append((kinds, kinds / len(wanted), group["names"][template], first, end))
        taken, out = np.zeros(len(found) if matches else 0, np.int64), set()
        for kinds, share, name, first, end in sorted(matches, reverse=True):
            if taken[first : end + 1].max() <= kinds:
                taken[first : end + 1] = kinds
                out.add((name, first, end - first + SHINGLE_WORDS, share))
        return sorted(out, key=lambda match: (match[1], match[0]))


def find_licenses(documents: DataFrame, templates: Mapping[str, str | Sequence[str]]) -> DataFrame:
    """Every place in ``documents`` that holds a template.

    ``documents`` has ``doc_id`` and ``text``; ``templates`` maps each name to a text of any length or
    to several.
    Returns ``doc_id``, ``license``, ``first_word``, ``n_words`` and ``containment``, the share
    of the template's two-word shingles found there (0.9 or more).  Case and punctuation do not
    matter.  Of overlapping matches the one that shares most with its template stays.  Null and empty texts, and templates without words, match nothing.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = Templates(templates)
        for batch in batches:
            yield pd.DataFrame([(doc_id, *match) for doc_id, text in zip(batch.doc_id, batch.text, strict=True) for match in known.scan(text)],
                               columns=["doc_id", "license", "first_word", "n_words", "containment"])

    return documents.select("doc_id", "text").mapInPandas(
        scan, "doc_id long, license string, first_word long, n_words long, containment double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices, headers and texts in the ``documents`` table."""
    return find_licenses(read_table(spark, root, "documents"), common_templates())

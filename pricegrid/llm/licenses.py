"""License scans: which known license texts a document contains.

Texts become words (A-Z lower-cased, punctuation dropped) and these five-word shingles.  Templates are
indexed by MinHash bands.  Windows as long as a template, overlapping by three quarters, slide over the whole text; a
window that shares a band retrieves the template.  Around it the exact share of the template's shingles is taken from
every start, over a quarter more words than the template has, so edits and insertions do not depend on where a window begins.  A band is the least shingle under one of ``BANDS`` hash functions.  A
window holding three quarters of a template has a Jaccard similarity of at least 0.4 with it, so it
misses all bands with a chance of at most 0.6 ** 16, under 0.03 percent.  Only windows that hold a
band's shingle can share that band, so windows elsewhere are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.contamination import item_words
from pricegrid.llm.words import map_rows, mix, run_hashes
from pricegrid.sources.tables import read_table

SHINGLE, CONTAINED, BANDS = 5, 0.75, 16
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
    "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_GNU = (
    "This {0} is free software{4} you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published "
    "by the Free Software Foundation{3} either version {2} of the License"
)


def _gnu(kind: str, version: str, *programs: str) -> tuple[str, ...]:
    """The notices of a GNU license as they are worded with a colon or a semicolon."""
    named = f"licensed under the GNU {kind}General Public License, version {version}"
    return named, *(_GNU.format(program, kind, version, comma, colon) for program in programs for comma, colon in ((",", ":"), (";", ";")))


def _creative(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.", f"licensed under a Creative Commons {name} 4.0 International License",
        f"licensed under the Creative Commons {name} 4.0 International License",
    )


#: Notices by which public licenses are declared, and short licenses themselves, under their SPDX names.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.", "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL-2.0": _gnu("", "2", "program"),
    "GPL-3.0": _gnu("", "3", "program"),
    "LGPL-2.1": _gnu("Lesser ", "2.1", "library", "program"),
    "LGPL-3.0": _gnu("Lesser ", "3", "library", "program"),
    "AGPL-3.0": _gnu("Affero ", "3", "program"),
    "BSD-2-Clause": ("Licensed under the BSD 2-Clause License", _BSD + _WARRANTY),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission. " + _WARRANTY,
    ),
    "ISC": (
        "Licensed under the ISC License", "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0", "released under CC0 1.0 Universal", "dedicated to the public domain under CC0 1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "CC-BY-4.0": _creative("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _creative("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _creative("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _creative("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: What the terms of AGPL-3.0 say in place of section 13 of GPL-3.0.
_NETWORK_USE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any other provision of this License, if "
    "you modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer "
    "network (if your version supports such interaction) an opportunity to receive the Corresponding Source of your version by providing "
    "access to the Corresponding Source from a network server at no charge, through some standard or customary means of facilitating "
    "copying of software. "
)


def all_templates() -> dict[str, tuple[str, ...]]:
    """``TEMPLATES`` and the full texts of the longer licenses, which are files beside this module."""
    texts = {path.stem: path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # Both GNU licenses share most terms, so they are told apart by the terms alone.
    terms = texts["GPL-3.0"]
    terms = terms[terms.index("TERMS AND CONDITIONS") : terms.index("END OF TERMS AND CONDITIONS")]
    before, after = terms[: terms.index("  13. ")], terms[terms.index("  14. ") :]
    affero = (before + _NETWORK_USE + after).replace("of the GNU General Public License", "of the GNU Affero General Public License")
    texts |= {"GPL-3.0": terms, "AGPL-3.0": affero.replace("the GNU General Public License", "the GNU Affero General Public License")}
    return {name: (*notices, *([texts[name]] if name in texts else [])) for name, notices in TEMPLATES.items()}


def _band_keys(shingles: np.ndarray) -> np.ndarray:
    return np.array([mix(shingles ^ seed).min() for seed in _SEEDS])


def best_places(runs: np.ndarray, shingles: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Separate places of at most ``width`` runs that hold ``CONTAINED`` of ``shingles``, fullest first.

    Each is the number of distinct shingles held and the positions of the first and the last.
    """
    at = np.flatnonzero(np.isin(runs, shingles))
    which, at = np.searchsorted(shingles, runs[at]).tolist(), at.tolist()
    held, found, end = Counter(), [], 0
    for i, start in enumerate(at):
        while end < len(at) and at[end] < start + width:
            held[which[end]] += 1
            end += 1
        if len(held) >= CONTAINED * len(shingles):
            found.append((-len(held), i, end))
        held[which[i]] -= 1
        if not held[which[i]]:
            del held[which[i]]
    taken, places = np.zeros(len(at), bool), []
    for n, i, end in sorted(found):
        if not taken[i:end].any():
            # Shingles that only repeat at either end do not belong to the place.
            seen = {w: j for j, w in reversed(list(enumerate(which[i:end], i)))}
            last = max(seen.values())
            first = min({w: j for j, w in enumerate(which[i : last + 1], i)}.values())
            taken[first : last + 1] = True
            places.append((-n, at[first], at[last]))
    return places


class TemplateIndex:
    """Templates by the MinHash bands of their shingles."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]]):
        runs = [(name, run_hashes(item_words(t.encode()), SHINGLE)) for name, texts in templates.items() for t in texts]
        self.templates = [(name, len(run), np.unique(run), _band_keys(run)) for name, run in runs if len(run)]
        least = [run[np.argmin(mix(run ^ seed))] for _, run in runs if len(run) for seed in _SEEDS]
        self.band_shingles = np.unique(np.array(least, np.uint64))

    def find(self, text: bytes | None) -> list[dict]:
        """Licenses in the text with the words that hold them, the best place of each.

        Where templates of several licenses overlap, the one with the most shingles found, less those missing, counts.
        """
        runs = run_hashes(item_words(text), SHINGLE)
        if not len(runs) or not len(self.band_shingles):
            return []
        slot = np.minimum(np.searchsorted(self.band_shingles, runs), len(self.band_shingles) - 1)
        near = np.flatnonzero(self.band_shingles[slot] == runs)
        places: list[tuple[int, float, int, int, str]] = []
        for name, size, shingles, keys in self.templates if len(near) else ():
            step = max(1, size // 4)
            own = near[np.isin(runs[near], shingles)]
            starts = {max(0, at // step * step - back * step) for at in own.tolist() for back in range(-(-size // step))}
            parts: list[list[int]] = []
            for start in sorted(s for s in starts if (_band_keys(runs[s : s + size]) == keys).any()):
                if parts and start - size <= parts[-1][1]:
                    parts[-1][1] = start + 2 * size
                else:
                    parts.append([max(0, start - size), start + 2 * size])
            for low, high in parts:
                for n, first, last in best_places(runs[low:high], shingles, size + size // 4):
                    places.append((2 * n - len(shingles), n / len(shingles), low + first, low + last + 1, name))
        owner, best = np.full(len(runs), "", object), {}
        for _, share, start, end, name in sorted(places, key=lambda p: (-p[0], p[2], p[4])):
            if all(other in ("", name) for other in set(owner[start:end])):
                owner[start:end] = name
                if share > best.get(name, (0,))[0]:
                    best[name] = (share, start, end + SHINGLE - 1)
        return [{"license": n, "contained": s, "start": a, "end": b} for n, (s, a, b) in sorted(best.items())]


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id`` and ``licenses``, by default those in ``TEMPLATES``.

    ``licenses`` lists name, share of the template contained, and the window as word positions (``end``
    exclusive), sorted by name; it is empty for null texts and texts without a license.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(all_templates() if templates is None else templates))
    return map_rows(
        docs.select("doc_id", F.col("text").cast("binary")), lambda doc_id, text: (doc_id, index.value.find(text)),
        "doc_id long, licenses array<struct<license: string, contained: double, start: int, end: int>>",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses declared in each document."""
    return find_licenses(read_table(spark, data_dir, "documents"))

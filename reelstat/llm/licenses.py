"""Licence notices in documents, found by MinHash over overlapping windows.

Templates are grouped by length.  A document's five-word shingles are cut into
windows a little longer than the templates of a group, each starting a quarter
of a template after the one before, so every notice lies inside some window.
A window and its notice share at least a quarter of their shingles; with 48
one-register bands the chance that none agrees is below one in a million.
Windows that agree with a template are then checked on their exact shingles.
Where notices differ in little more than a version, the closest one counts.

Licences are also found by their names: short forms, full names with versions,
identifiers and addresses, each of which must match word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelstat.llm.words import PUNCTUATION, find_words, run_hashes, shingle_sets, text_slices, word_windows
from reelstat.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_CONTAINED = 0.75
BANDS = 48

# Notices and sentences by which licences are recognised, as their stewards publish them.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "gpl-1.0-program": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                       "GNU General Public License as published by the Free Software Foundation; either version 1, or (at "
                       "your option) any later version",
    "gpl-2.0-program": "This program is free software; you can redistribute it and/or modify it under the terms of the "
                       "GNU General Public License as published by the Free Software Foundation; either version 2 of "
                       "the License, or (at your option) any later version",
    "gpl-3.0-program": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                       "GNU General Public License as published by the Free Software Foundation, either version 3 of "
                       "the License, or (at your option) any later version",
    "lgpl-2.0-library": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                        "GNU Library General Public License as published by the Free Software Foundation; either version "
                        "2 of the License, or (at your option) any later version",
    "lgpl-2.1-library": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                        "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                        "2.1 of the License, or (at your option) any later version",
    "lgpl-3.0-program": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                        "GNU Lesser General Public License as published by the Free Software Foundation, either version "
                        "3 of the License, or (at your option) any later version",
    "agpl-3.0-program": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                        "GNU Affero General Public License as published by the Free Software Foundation, either version "
                        "3 of the License, or (at your option) any later version",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "epl-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
           "granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
            "held liable for any damages arising from the use of this software",
    "mit": "Released under the MIT License",
    "mit-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                      "associated documentation files, to deal in the Software without restriction",
    # Passages of the full texts, so that a licence is also known by a later part of it.
    "mit-conditions": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                      "portions of the Software",
    "mit-warranty": 'The software is provided "as is", without warranty of any kind, express or implied, including but not '
                    "limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In "
                    "no event shall the authors or copyright holders be liable for any claim, damages or other liability",
    "bsd-conditions": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                      "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
                      "list of conditions and the following disclaimer in the documentation and/or other materials provided "
                      "with the distribution",
    "bsd-3-clause-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                          "or promote products derived from this software without specific prior written permission",
    "bsd-warranty": 'This software is provided by the copyright holders and contributors "as is" and any express or implied '
                    "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
                    "particular purpose are disclaimed",
    "isc-warranty": 'The software is provided "as is" and the author disclaims all warranties with regard to this software '
                    "including all implied warranties of merchantability and fitness",
    "zlib-conditions": "The origin of this software must not be misrepresented; you must not claim that you wrote the "
                       "original software. If you use this software in a product, an acknowledgment in the product "
                       "documentation would be appreciated but is not required",
    "bsl-1.0-permission": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of "
                          'the software and accompanying documentation covered by this license (the "Software") to use, '
                          "reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative "
                          "works of the Software",
    "unlicense-permission": "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either "
                            "in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and "
                            "by any means",
    "apache-2.0-definitions": '"License" shall mean the terms and conditions for use, reproduction, and distribution as '
                              "defined by Sections 1 through 9 of this document",
    "apache-2.0-copyright": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                            "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                            "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                            "distribute the Work and such Derivative Works in Source or Object form",
    "apache-2.0-redistribution": "You may reproduce and distribute copies of the Work or Derivative Works thereof in any "
                                 "medium, with or without modifications, and in Source or Object form, provided that You meet "
                                 "the following conditions",
    "apache-2.0-warranty": "Unless required by applicable law or agreed to in writing, Licensor provides the Work (and each "
                           'Contributor provides its Contributions) on an "as is" basis, without warranties or conditions of '
                           "any kind, either express or implied",
    "apache-2.0-notice-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the "
                                  'License is distributed on an "as is" basis, without warranties or conditions of any kind, '
                                  "either express or implied",
    "gpl-preamble": "The licenses for most software are designed to take away your freedom to share and change it",
    "gpl-terms": "This License applies to any program or other work which contains a notice placed by the copyright "
                 "holder saying it may be distributed under the terms of this General Public License",
    "gpl-3.0-preamble": "The licenses for most software and other practical works are designed to take away your freedom to "
                        "share and change the works",
    "gpl-3.0-terms": "All rights granted under this License are granted for the term of copyright on the Program, and are "
                     "irrevocable provided the stated conditions are met",
    "mpl-2.0-grant": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license under intellectual "
                     "property rights (other than patent or trademark) Licensable by such Contributor",
    "artistic-1.0-preamble": "The intent of this document is to state the conditions under which a Package may be copied, "
                             "such that the Copyright Holder maintains some semblance of artistic control over the "
                             "development of the package",
    "cc0-1.0-waiver": "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and "
                      "surrenders all of Affirmer's Copyright and Related Rights",
}

# Names of licences that come in versions.
_VERSIONED = {
    "gpl": (["GNU General Public License", "GNU Public License", "GPL"], ["1.0", "2.0", "3.0"]),
    "lgpl": (["GNU Lesser General Public License", "GNU Library General Public License", "Lesser GPL", "LGPL"], ["2.0", "2.1", "3.0"]),
    "agpl": (["GNU Affero General Public License", "Affero GPL", "AGPL"], ["3.0"]),
    "apache": (["Apache License", "Apache Software License", "ASL"], ["1.1", "2.0"]),
    "mpl": (["Mozilla Public License", "MPL"], ["1.0", "1.1", "2.0"]),
    "epl": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "eupl": (["European Union Public Licence", "European Union Public License", "EUPL"], ["1.0", "1.1", "1.2"]),
}
_CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution ShareAlike", "by-nd": "Attribution NoDerivatives", "by-nc": "Attribution NonCommercial",
    "by-nc-sa": "Attribution NonCommercial ShareAlike", "by-nc-nd": "Attribution NonCommercial NoDerivatives"}
_OTHER_NAMES = {
    "mit": ["MIT License", "MIT Licence", "MIT-licensed", "licensed under MIT", "released under MIT", "License-Identifier: MIT"],
    "isc": ["ISC License", "ISC Licence", "ISC-licensed", "licensed under ISC", "License-Identifier: ISC"],
    "bsd": ["BSD License", "BSD Licence", "BSD-licensed"],
    "bsd-2-clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "bsd-3-clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "apache-2.0": ["Apache 2.0 License", "Apache 2 License", "licensed under Apache 2.0", "License-Identifier: Apache-2.0",
                   "apache.org/licenses/LICENSE-2.0"],
    "cc0-1.0": ["CC0 1.0", "CC0 license", "under CC0", "Creative Commons Zero", "creativecommons.org/publicdomain/zero/1.0"],
    "unlicense": ["the Unlicense", "License-Identifier: Unlicense", "unlicense.org"],
    "zlib": ["zlib License", "License-Identifier: Zlib"],
    "artistic-1.0": ["Artistic License 1.0", "License-Identifier: Artistic-1.0"],
    "artistic-2.0": ["Artistic License 2.0", "Artistic License version 2.0", "License-Identifier: Artistic-2.0"],
    "wtfpl": ["WTFPL", "Do What The Fuck You Want To Public License"],
    "bsl-1.0": ["Boost Software License", "License-Identifier: BSL-1.0"],
}


def _license_names() -> dict[str, str]:
    """Licence by name, for every usual way to write name and version."""
    names = {name: licence for licence, several in _OTHER_NAMES.items() for name in several}
    for family, (titles, versions) in _VERSIONED.items():
        names |= {title: family for title in titles if " " in title}
        names |= {f"{way} {family}": family for way in ("under the", "licensed under", "released under")}
        for version in versions:
            # "2" means 2.0 only where no other version begins with it.
            major = version[0]
            short = [major] if version.endswith(".0") and sum(v[0] == major for v in versions) == 1 else []
            for number in [version, *short]:
                names |= {f"{title} {v}{number}": f"{family}-{version}" for title in titles for v in ("", "v", "v ", "version ")}
                names |= {f"version {number} of the {title}": f"{family}-{version}" for title in titles}
                names[f"{family}v{number}"] = f"{family}-{version}"
    for code, title in _CREATIVE_COMMONS.items():
        apart = title.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non Commercial").replace("NoDerivatives", "No Derivatives")
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            for name in (f"CC {code} {version}", f"CC {code} v{version}", f"Creative Commons {code} {version}", f"Creative Commons {title} {version}",
                         f"Creative Commons {apart} {version}", f"creativecommons.org/licenses/{code}/{version}"):
                names[name] = f"cc-{code}-{version}"
    return names


NAMES = _license_names()

_FACTORS = np.random.Generator(np.random.PCG64(48)).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOUND = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("contained", pa.float64()),
                    ("first_word", pa.int64()), ("last_word", pa.int64())])


class Group(NamedTuple):
    """Templates of up to ``longest`` shingles, more than half of that each."""
    longest: int
    names: list[str]
    sets: list[np.ndarray]
    minima: np.ndarray  # one row per template, one column per band


def group_templates(templates: dict[str, str]) -> list[Group]:
    _, _, text, offsets = next(text_slices(pa.array(list(templates.values())), 1 << 30))
    sets = shingle_sets(find_words(text, offsets, PUNCTUATION, lower=True), SHINGLE_WORDS)
    groups: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, s in zip(templates, sets):
        if len(s):
            groups.setdefault(1 << (len(s) - 1).bit_length(), []).append((name, s))
    return [Group(longest, [n for n, _ in members], [s for _, s in members],
                  np.array([[(s * f).min() for f in _FACTORS] for _, s in members]))
            for longest, members in sorted(groups.items())]


def candidate_windows(shingles: np.ndarray, group: Group) -> list[tuple[int, int, int]]:
    """(template, first shingle, end) of windows that agree with a template in some band."""
    step = max(1, group.longest // 4)
    blocks = np.arange(0, len(shingles), step)
    width = group.longest // step + 1
    agree = np.zeros((len(group.names), len(blocks)), bool)
    for band, factor in enumerate(_FACTORS):
        low = shingles * factor
        low = np.minimum.reduceat(low, blocks) if step > 1 else low
        window = low.copy()
        for shift in range(1, min(width, len(low))):
            np.minimum(window[:-shift], low[shift:], out=window[:-shift])
        for template, least in enumerate(group.minima[:, band]):
            agree[template] |= window == least
    return [(int(t), int(b) * step, (int(b) + width) * step) for t, b in zip(*np.nonzero(agree))]


def group_names(names: dict[str, str]) -> dict[int, tuple[np.ndarray, list[str]]]:
    """By number of words: sorted hashes of the names, and the licence of each."""
    groups: dict[int, dict[int, str]] = {}
    if names:
        _, _, text, offsets = next(text_slices(pa.array(list(names)), 1 << 30))
        words = find_words(text, offsets, PUNCTUATION, lower=True)
        hashes = run_hashes(words.hashes, words.bounds[:-1], words.bounds[1:])
        for size, h, licence in zip(np.diff(words.bounds).tolist(), hashes.tolist(), names.values()):
            groups.setdefault(size, {})[h] = licence
    return {size: (np.array(sorted(g), np.uint64), [g[h] for h in sorted(g)]) for size, g in groups.items()}


# (share found, first word below zero, last word)
Place = tuple[float, int, int]


def _closest(found: set[tuple[int, str, Place]]) -> dict[tuple[int, str], Place]:
    """The best place of each notice in a row, but none where another notice is found more fully."""
    rows: dict[int, set[Place]] = {}
    for row, _, place in found:
        rows.setdefault(row, set()).add(place)
    best: dict[tuple[int, str], Place] = {}
    for row, name, (share, before, last) in found:
        if not any(s > share and -b <= last and -before <= end for s, b, end in rows[row]):
            best[row, name] = max(best.get((row, name), (0.0, 0, 0)), (share, before, last))
    return best


def _scanner(templates: dict[str, str], names: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, by_size = group_templates(templates), group_names(names)
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            for first, _, text, offsets in text_slices(batch["text"]):
                words = find_words(text, offsets, PUNCTUATION, lower=True)
                starts, shingles = word_windows(words, SHINGLE_WORDS)
                notices: set[tuple[int, str, Place]] = set()
                for group in groups if len(starts) else []:
                    for template, begin, end in candidate_windows(shingles, group):
                        known = np.isin(shingles[begin:end], group.sets[template])
                        places = starts[begin:end][known]
                        rows = np.searchsorted(words.bounds, places, "right") - 1
                        for row in np.unique(rows).tolist():
                            own = rows == row
                            share = len(np.unique(shingles[begin:end][known][own])) / len(group.sets[template])
                            at = int(words.bounds[row])
                            found = (share, at - int(places[own][0]), int(places[own][-1]) + SHINGLE_WORDS - 1 - at)
                            if share >= MIN_CONTAINED:
                                notices.add((row, group.names[template], found))
                best = _closest(notices)
                for size, (hashes, licences) in by_size.items():
                    begins, runs = word_windows(words, size)
                    hits = np.flatnonzero(np.isin(runs, hashes))
                    rows = np.searchsorted(words.bounds, begins[hits], "right") - 1
                    for row, begin, which in zip(rows.tolist(), begins[hits].tolist(), np.searchsorted(hashes, runs[hits]).tolist()):
                        at, key = int(words.bounds[row]), (row, licences[which])
                        found = (1.0, at - begin, begin + size - 1 - at)
                        best[key] = max(best.get(key, found), found)
                # A name without version says nothing new beside one with it.
                versions = {(row, name.split("-")[0]) for row, name in best if "-" in name}
                best = {key: found for key, found in best.items() if key[1] not in _VERSIONED or key not in versions}
                yield pa.RecordBatch.from_pylist([
                    {"doc_id": ids[first + row], "license": name, "contained": share, "first_word": -before, "last_word": last}
                    for (row, name), (share, before, last) in sorted(best.items())], _FOUND)
    return scan


def find_licenses(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) and licence notice that it contains.

    ``contained`` is the share of the notice's five-word shingles found
    together (0.75 at least; 1 for a licence's name), ``first_word`` and ``last_word`` their place,
    counted from 0 in words of letters and digits; of several places the one
    with the largest share, then the first, is given.  Notices of five words
    and names must match in full.  Given ``templates`` replace the known notices and names.  Null and empty texts have none; null and
    repeated ids are kept; other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        _scanner(templates or TEMPLATES, {} if templates else NAMES), "doc_id long, license string, contained double, first_word long, last_word long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_licenses(read_table(spark, tables_dir, "documents"))

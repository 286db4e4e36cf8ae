"""Find licence notices in documents by their likeness to known texts.

A licence is named in a sentence or stated in a few paragraphs, seldom word for
word, and often with other words around it or inside a comment block. So the
text is put in lower case without punctuation and line ends, and the word pairs
of every stretch of it are compared with those of each template by the Dice
coefficient, 2 * shared / (pairs of one + pairs of the other). A stretch can
only reach the threshold if it and the text as a whole share enough of the
template's pairs, which rules out most templates before any comparison, and if
the two sizes are near enough, which ends the stretch. Neither changes the
result.

Short notices differ in little but the name, so a stretch is only compared with
a short template if it holds a word pair that no other licence's templates have.

Templates of related licences resemble the same stretch. Of matches that
overlap, the one that explains most counts: its shared pairs less half of those
that only one side has.

Defined cases: a null or empty text has no licence; ties go to the template
listed first; a mere reservation of rights stands beside many licences, so it
is a document's licence only if there is no other; repeated rows are scanned
each; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import slices

LEAST_DICE = 0.8
#: The most word pairs of a template that counts as short.
SHORT = 6
RESERVED = "LicenseRef-Proprietary"

_GNU_NOTICE = ("This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
               "{name} as published by the Free Software Foundation, {version}")
_OR_LATER = "either version {} of the License, or (at your option) any later version."
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")


def _gnu_notices() -> Iterator[tuple[str, str]]:
    """The standard file notices of the GNU licences, for one version and for later ones too."""
    for prefix, name, work, version in (
            ("GPL-2.0", "General Public License", "program", "2"),
            ("GPL-3.0", "General Public License", "program", "3"),
            ("LGPL-2.0", "Library General Public License", "library", "2"),
            ("LGPL-2.1", "Lesser General Public License", "library", "2.1"),
            ("LGPL-3.0", "Lesser General Public License", "program", "3"),
            ("AGPL-3.0", "Affero General Public License", "program", "3")):
        yield f"{prefix}-or-later", _GNU_NOTICE.format(work=work, name=name, version=_OR_LATER.format(version))
        yield f"{prefix}-only", _GNU_NOTICE.format(work=work, name=name, version=f"version {version} of the License.")
        yield f"{prefix}-or-later", f"Licensed under the GNU {name}, version {version} or later."
        yield f"{prefix}-only", f"Licensed under the GNU {name}, version {version}."


#: The names by which short notices call a licence, by SPDX identifier.
SHORT_NAMES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("MIT", "MIT License")),
    ("Apache-2.0", ("Apache 2.0", "Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License")),
    ("ISC", ("ISC License",)),
    ("BSD-2-Clause", ("BSD 2-Clause License", "2-Clause BSD License")),
    ("BSD-3-Clause", ("BSD 3-Clause License", "3-Clause BSD License")),
    ("GPL-2.0-only", ("GPL v2", "GPLv2", "GNU GPL v2")),
    ("GPL-3.0-only", ("GPL v3", "GPLv3", "GNU GPL v3")),
    ("LGPL-2.1-only", ("LGPL v2.1", "LGPLv2.1")),
    ("LGPL-3.0-only", ("LGPL v3", "LGPLv3")),
    ("AGPL-3.0-only", ("AGPL v3", "AGPLv3")),
    ("MPL-2.0", ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, Version 2.0")),
    ("BSL-1.0", ("Boost Software License", "Boost Software License, Version 1.0")),
    ("EPL-2.0", ("EPL 2.0", "Eclipse Public License 2.0", "Eclipse Public License, Version 2.0")),
    ("EUPL-1.2", ("EUPL", "EUPL 1.2", "European Union Public Licence 1.2")),
    ("Zlib", ("zlib License",)),
    ("Unlicense", ("Unlicense",)),
    ("CC0-1.0", ("CC0 1.0",)),
)
#: Identifiers that occur in SPDX tags besides those of the notices below.
TAGGED_ONLY = ("0BSD", "Artistic-2.0", "CDDL-1.0", "EPL-1.0", "OFL-1.1", "WTFPL")


def _short_notices() -> Iterator[tuple[str, str]]:
    """One sentence for each usual verb and name."""
    for identifier, names in SHORT_NAMES:
        for name in names:
            for verb in ("Licensed", "Released", "Available", "Distributed"):
                yield identifier, f"{verb} under the {name}."
                yield identifier, f"{verb} under {name}."


def with_tags(notices: Iterable[tuple[str, str]]) -> tuple[tuple[str, str], ...]:
    """``notices`` and the SPDX tag of each of their identifiers."""
    notices = tuple(notices)
    named = dict.fromkeys([name for name, _ in notices if name != RESERVED] + list(TAGGED_ONLY))
    # Older tags leave out "only".
    return notices + tuple((name, f"SPDX-License-Identifier: {tag}")
                           for name in named for tag in dict.fromkeys((name, name.removesuffix("-only"))))


#: Notices and short licence texts by SPDX identifier.
TEMPLATES: tuple[tuple[str, str], ...] = with_tags((
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE "
                     "file."),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} 3. {_BSD_NAMES}"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met:"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    *_gnu_notices(),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                     "License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
                     "License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                        "International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                        "International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                "software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, "
                "display, distribute, execute, and transmit the Software"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    *_short_notices(),
    (RESERVED, "All rights reserved."),
))

_WORD = re.compile(r"[^\W_]+")

Pair = tuple[str, str]


def word_pairs(text: str) -> set[Pair]:
    """The pairs of neighbouring words in lower case, without punctuation."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:]))


def main_licence(found: dict[str, float]) -> str | None:
    """The likest of the identifiers found; a reservation of rights only if it is alone."""
    return max(found, key=lambda name: (name != RESERVED, found[name]), default=None)


class LicenceScanner:
    """Compares stretches of text with templates given as identifier and text."""

    def __init__(self, templates: Iterable[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE):
        self.templates = [(name, word_pairs(text)) for name, text in templates]
        users: dict[Pair, set[str]] = {}
        for name, pairs in self.templates:
            for pair in pairs:
                users.setdefault(pair, set()).add(name)
        #: For each short template the pairs that tell its licence from all others.
        self.telling = [{pair for pair in pairs if len(users[pair]) == 1} if len(pairs) <= SHORT else set()
                        for _, pairs in self.templates]
        self.least = least
        self.ratio = least / (2 - least) - 1e-9  # the margin covers rounding
        self.known = frozenset().union(*[pairs for _, pairs in self.templates])

    def compare(self, pairs: set[Pair]) -> tuple[str, float] | None:
        """The likest template that reaches the threshold."""
        found = None
        for (name, template), telling in zip(self.templates, self.telling):
            if telling and telling.isdisjoint(pairs):
                continue
            # Even if the smaller set lies wholly in the larger, Dice is 2 * small / (small + large).
            if min(len(pairs), len(template)) < self.ratio * max(len(pairs), len(template)):
                continue
            dice = 2 * len(pairs & template) / (len(pairs) + len(template))
            if dice >= self.least and (found is None or dice > found[1]):
                found = name, dice
        return found

    def stretches(self, pairs: list[Pair], template: set[Pair], telling: set[Pair]) -> Iterator[tuple[float, int, int]]:
        """How much it explains, start and end of the likest stretch from each pair of ``template`` in a text."""
        most = len(template) / self.ratio
        for start, first in enumerate(pairs):
            if first not in template:
                continue
            seen, shared, best = set(), 0, None
            for at in range(start, len(pairs)):
                pair = pairs[at]
                if pair in seen:
                    if pair == first:
                        break  # the stretch that begins here has the same pairs
                    continue
                seen.add(pair)
                if len(seen) > most:
                    break
                if pair in template:
                    shared += 1
                    size = len(seen) + len(template)
                    dice = 2 * shared / size
                    if dice >= self.least and (best is None or dice > best[0]) and not (telling and telling.isdisjoint(seen)):
                        best = dice, 2 * shared - size / 2, at + 1
            if best:
                yield best[1], start, best[2]

    def scan(self, text: str | None) -> dict[str, float]:
        """The identifiers found anywhere in the text, with their best likeness."""
        words = _WORD.findall((text or "").lower())
        present = self.known.intersection(zip(words, words[1:]))
        likely = [(template, telling) for (_, template), telling in zip(self.templates, self.telling)
                  if len(present & template) >= max(1, self.ratio * len(template))
                  and not (telling and telling.isdisjoint(present))]
        if not likely:
            return {}
        pairs = list(zip(words, words[1:]))
        matches = sorted((match for own in likely for match in self.stretches(pairs, *own)),
                         key=lambda match: -match[0])
        found: dict[str, float] = {}
        taken = bytearray(len(pairs))
        for _, start, end in matches:
            if not any(taken[start:end]):
                taken[start:end] = b"\1" * (end - start)
                name, dice = self.compare(set(pairs[start:end]))
                found[name] = max(dice, found.get(name, 0.0))
        return found


def licences(docs: DataFrame, scanner: LicenceScanner | None = None, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """``doc_id``, the likest ``licence`` with its ``score``, and all ``licences`` found, of every text."""
    scanner = scanner or LicenceScanner()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            found = [scanner.scan(text) for text in rows["text"]]
            best = [main_licence(names) for names in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array(rows["doc_id"], pa.int64()), "licence": pa.array(best, pa.string()),
                "score": pa.array([names.get(b) for names, b in zip(found, best)], pa.float64()),
                "licences": pa.array([sorted(names) for names in found], pa.list_(pa.string()))})

    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                       F.col(text_column).cast("string").alias("text")).mapInArrow(
        scan, "doc_id bigint, licence string, score double, licences array<string>")

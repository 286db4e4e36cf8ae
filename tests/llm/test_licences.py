"""Notices are found in spite of small changes; other texts have none."""

from __future__ import annotations

from invented_texts import ODD_TEXTS, documents, prose
from pyspark.sql import functions as F

from meterline.llm import licences


def test_finds_the_likest_template(spark):
    notices = {i: text for i, (_, text) in enumerate(licences.TEMPLATES)}
    texts = {i: f"{prose(i)}\n\n{text.upper() if i % 2 else text.replace(' ', chr(10), 3)}\n\n{prose(i + 50)}"
             for i, text in notices.items()}
    docs = documents(spark, texts).withColumn("licence", F.lit("clash"))
    found = {row["doc_id"]: row for row in licences.licences(docs).collect()}
    assert {i: row["licence"] for i, row in found.items()} == {i: name for i, (name, _) in enumerate(licences.TEMPLATES)}
    assert all(0.8 <= row["score"] <= 1 for row in found.values())


def test_notices_among_other_words():
    scanner = licences.LicenceScanner()
    gpl = max((text for name, text in licences.TEMPLATES if name == "GPL-3.0-or-later"), key=len).split()
    lines = [" ".join(gpl[i:i + 9]) for i in range(0, len(gpl), 9)]
    comment = "\n".join(f" * {line}" for line in ["Sorts parcels by weight.", "", *lines, "", prose(3)])
    assert scanner.scan("Copyright 2020 Acme Inc. All rights reserved.") == {"LicenseRef-Proprietary": 1}
    assert scanner.scan("We wrote it in a week. Released under the MIT License. Have fun.") == {"MIT": 1}
    assert scanner.scan(comment) == {"GPL-3.0-or-later": 1}
    both = scanner.scan("Copyright 2020 Acme Inc. All rights reserved. Released under the MIT License.")
    assert set(both) == {"MIT", "LicenseRef-Proprietary"} and licences.main_licence(both) == "MIT"


def test_related_licences_keep_their_own_names():
    scanner = licences.LicenceScanner()
    start = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation; either version"
    later = "of the License, or (at your option) any later version."
    clauses = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:\n\n* Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer.\n\n* Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution.\n\n")
    names = ("* Neither the name of Acme nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    texts = {
        "GPL-2.0-or-later": f"This program {start} General Public License {by} 2 {later}",
        "GPL-2.0-only": f"This program {start} General Public License version 2 as published by the Free Software "
                        "Foundation.",
        "GPL-3.0-or-later": f"This file {start} General Public License {by} 3 {later}",
        "AGPL-3.0-or-later": f"This program {start} Affero General Public License {by} 3 {later}",
        "LGPL-2.1-or-later": f"This library {start} Lesser General Public License {by} 2.1 {later}",
        "LGPL-3.0-or-later": f"This library {start} Lesser General Public License {by} 3 {later}",
        "BSD-2-Clause": clauses + end, "BSD-3-Clause": clauses + names + end,
        "CC-BY-NC-SA-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
                           "International License."}
    assert {name: list(scanner.scan(text)) for name, text in texts.items()} == {name: [name] for name in texts}


def test_tags_and_short_notices():
    scanner = licences.LicenceScanner()
    texts = {
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT", "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "/* SPDX-License-Identifier: BSD-3-Clause */": "BSD-3-Clause", "SPDX-License-Identifier: EPL-1.0": "EPL-1.0",
        "The code is licensed under MIT.": "MIT", "It is available under the Apache License 2.0 and free.": "Apache-2.0",
        "The tool was released under the GPL v3 last year.": "GPL-3.0-only", "Released under the GPL v2.": "GPL-2.0-only", "SPDX-License-Identifier: LGPL-2.1": "LGPL-2.1-only",
        "Distributed under the Boost Software License, Version 1.0. (See the file LICENSE_1_0.txt)": "BSL-1.0",
        "This work is made available under the Eclipse Public License 2.0.": "EPL-2.0",
        "Licensed under the EUPL, with thanks.": "EUPL-1.2"}
    assert {text: licences.main_licence(scanner.scan(text)) for text in texts} == texts
    for text in ("SPDX-License-Identifier: Acme-1.0", "He was released under the new rules, under license.",
                 "The MIT published the study.", "Licensed under the law of 1984.", "She is available under the number below.",
                 "Released under the GPL."):
        assert scanner.scan(text) == {}, text


def test_size_bounds_change_nothing():
    scanner = licences.LicenceScanner()
    for i, (_, text) in enumerate(licences.TEMPLATES):
        words = text.split()
        for cut in range(2, len(words) + 1):
            pairs = licences.word_pairs(" ".join(words[:cut]))
            dice = [(2 * len(pairs & own) / max(1, len(pairs) + len(own)), name) for name, own in scanner.templates]
            dice = [found for found, telling in zip(dice, scanner.telling) if not telling or telling & pairs]
            best = max((score for score, _ in dice), default=0)
            match = scanner.compare(pairs)
            assert (match is None) == (best < scanner.least)
            assert match is None or match == next((name, score) for score, name in dice if score == best)


def test_texts_without_a_notice(spark):
    texts = dict(enumerate(ODD_TEXTS)) | {20: prose(1, 20_000), 21: "He read the license of the version that we had."}
    assert licences.licences(documents(spark, texts)).where("licence is not null").count() == 0
    assert licences.licences(documents(spark, {})).count() == 0

"""Tests for licence notice matching and directory-based inheritance, on synthetic projects."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from marketloom.llm.licence_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from marketloom.llm.licences import UNRECOGNISED, scan_licences
from tests.llm.corpora import CLASHING_COLUMNS, to_multiset, generate_text

MIT_TEXT = "MIT License\n\nCopyright (c) 2020 Someone\n\n" + TEMPLATES[2][1].replace(
    ", ", ",\n"
)
GPL_HEADER = """\
# Copyright 2021 Someone. All rights reserved.
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
import os
"""
APACHE_NOTICE = "This tool is licensed under the Apache License, Version 2.0."

# (path, text, expected licence, path of the file that declares the licence)
FILES = [
    ("one/LICENSE", MIT_TEXT, "MIT", "one/LICENSE"),
    ("one/a.py", generate_text(1, 30), "MIT", "one/LICENSE"),
    ("one/a.py", generate_text(1, 30), "MIT", "one/LICENSE"),
    ("/one//deep/er/b.py", None, "MIT", "one/LICENSE"),
    ("one/license.py", "", "MIT", "one/LICENSE"),
    ("one/deep/gpl.py", GPL_HEADER, "GPL-2.0", "one/deep/gpl.py"),
    (
        "one/deep/talk.txt",
        "My driving licence ran out under the old rules.",
        "MIT",
        "one/LICENSE",
    ),
    ("one/lib/COPYING.md", APACHE_NOTICE, "Apache-2.0", "one/lib/COPYING.md"),
    ("one/lib/x/c.py", "", "Apache-2.0", "one/lib/COPYING.md"),
    ("one/library/d.py", "", "MIT", "one/LICENSE"),
    ("one/odd/LICENSE", "Ask before you use this.", UNRECOGNISED, "one/odd/LICENSE"),
    ("one/odd/e.py", "", UNRECOGNISED, "one/odd/LICENSE"),
    ("two/LICENSE-MIT", "Released under the MIT License.", "MIT", "two/LICENSE-MIT"),
    ("two/LICENSE-ISC", "Licensed under the ISC License.", "ISC", "two/LICENSE-ISC"),
    ("two/f.py", "", "ISC", "two/LICENSE-ISC"),
    (
        "three/g",
        f"{generate_text(2, 100_000)}. Licensed under CC BY-SA 4.0.",
        "CC-BY-SA-4.0",
        "three/g",
    ),
    (
        "three/h.txt",
        "Some words.\nAll rights reserved.",
        ALL_RIGHTS_RESERVED,
        "three/h.txt",
    ),
    (
        "three/tag.c",
        "/* SPDX-License-Identifier: LGPL-2.1 */",
        "LGPL-2.1",
        "three/tag.c",
    ),
    ("three/other.c", "// SPDX-License-Identifier: Zlib", None, None),
    ("three/i.txt", generate_text(3, 30), None, None),
    (None, APACHE_NOTICE, "Apache-2.0", None),
    (None, None, None, None),
    ("", "", None, None),
]


def scan(spark, rows):
    files_df = spark.createDataFrame(rows, "doc_id bigint, path string, text string")
    extra_columns = dict.fromkeys(
        [*CLASHING_COLUMNS, "directory", "licence", "own"], lit("clash")
    )
    return scan_licences(files_df.withColumns(extra_columns)).collect()


def dense_similarity(passage):
    def count_terms(text):
        words = re.findall("[a-z0-9]+", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    templates = [count_terms(template_text) for _, template_text in TEMPLATES]
    vocabulary = list(sum(templates, count_terms(passage)))
    doc_freqs = [
        max(sum(term in template for template in templates), 1) for term in vocabulary
    ]
    idf = [
        1 + math.log((1 + len(templates)) / (1 + doc_freq)) for doc_freq in doc_freqs
    ]

    def to_unit_vector(counts):
        vector = [
            counts[term] and (1 + math.log(counts[term])) * w
            for term, w in zip(vocabulary, idf)
        ]
        norm = math.hypot(*vector)
        return [weight / norm for weight in vector]

    passage_vector = to_unit_vector(count_terms(passage))
    return max(
        sum(a * b for a, b in zip(passage_vector, to_unit_vector(template)))
        for template in templates
    )


def test_files_declare_or_inherit_licence(spark):
    results = scan(spark, [(None, path, text) for path, text, *_ in FILES])
    expected = [
        (path, name, source, name and source != path) for path, _, name, source in FILES
    ]
    actual = ((row.path, row.licence, row.stated_in, row.inherited) for row in results)
    assert to_multiset(actual) == to_multiset(expected)
    (similarity,) = {row.similarity for row in results if row.licence == "Apache-2.0"}
    assert similarity == pytest.approx(dense_similarity(APACHE_NOTICE))


def test_each_template_matches_its_own_licence(spark):
    results = scan(
        spark, [(n, f"{n}/LICENSE", text) for n, (_, text) in enumerate(TEMPLATES)]
    )
    expected = [(name, 1) for name, _ in TEMPLATES]
    assert [(row.licence, row.similarity) for row in sorted(results)] == expected


def test_empty_input_returns_no_licences(spark):
    assert scan(spark, []) == []

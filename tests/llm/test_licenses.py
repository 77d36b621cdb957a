"""Licence notices in small made-up texts."""

import random

from silverline.llm import licenses

SCHEMA = "doc_id long, text string, license string, n int"


def test_every_template_is_found_anywhere_and_nothing_else(spark):
    rng = random.Random(7)
    fill = lambda n: " ".join(f"x{rng.randrange(10**6)}" for _ in range(n))
    rows, expected = [], set()
    for i in range(300):
        name, text = licenses.TEMPLATES[i % len(licenses.TEMPLATES)]
        rows.append((i, f"{fill(rng.randrange(60))}\n{text.upper() if i % 3 else text} {fill(rng.randrange(60))}", "x", 1))
        expected.add((i, name))
    near = " ".join(licenses.TEMPLATES[1][1].replace("charge", "cost").split())  # a changed word leaves over 80 % of the shingles
    rows += [(1000, near, None, 1), (1001, "the license under which all seats are reserved", None, 1), (1002, None, None, 1), (1003, "", None, 1),
             (1004, "rights reserved all", None, 1), (1004, "rights reserved all", None, 1)]
    found = {(r.doc_id, r.license) for r in licenses.license_notices(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected | {(1000, "MIT")}


def test_versions_and_variants_are_told_apart(spark):
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as " \
          "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    texts = [
        ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        ("This work is licensed under the GNU General Public License, version 2. This work is licensed under the GNU General Public "
         "License, version 3.", {"GPL-2.0", "GPL-3.0"}),
        (gnu.format("General", "2"), {"GPL-2.0"}), (gnu.format("Lesser General", "2.1"), {"LGPL-2.1"}),
        (gnu.format("Affero General", "3"), {"AGPL-3.0"}),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", {"CC-BY-SA-4.0"}),
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-2.0"}),
        ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
         "provided that the above copyright notice and this permission notice appear in all copies.", {"ISC"}),
    ]
    docs = spark.createDataFrame([(i, text, None, 1) for i, (text, _) in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.license) for r in licenses.license_notices(docs).collect()}
    assert found == {(i, name) for i, (_, names) in enumerate(texts) for name in names}


def test_empty_table(spark):
    assert licenses.license_notices(spark.createDataFrame([], SCHEMA)).count() == 0

"""Licence notices in documents: MinHash bands over overlapping windows retrieve templates, exact containment confirms.

All of it is DataFrame expressions over one document at a time; only the matches are shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.common import let
from silverline.plans.tables import table

WIDTH = 5  # words to a shingle; a template with fewer words is one shingle
PERCENT = 80  # of a template's shingles that must occur in the window
BANDS = 40  # of one MinHash value each

# Public licence statements, by SPDX identifier where there is one. Short licences stand with their granting clause, long
# ones with their usual notices and the heading of their full text.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("BSD-2-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                     "following disclaimer in the documentation and/or other materials provided with the distribution. "
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 (the \"License\"); you may not use this file except in compliance with the "
                "License. You may obtain a copy of the License at"),
    ("Artistic-2.0", "The Artistic License 2.0"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License v 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License v 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("all rights reserved", "All rights reserved."),
]
for _name, _title, _version, _date in [
    ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]:
    TEMPLATES += [
        (_name, f"This work is licensed under the GNU {_title} Public License, version {_version}."),
        (_name, f"licensed under the GNU {_title} Public License v{_version}"),
        (_name, f"it under the terms of the GNU {_title} Public License as published by the Free Software Foundation, either "
                f"version {_version} of the License, or (at your option) any later version."),
        (_name, f"GNU {_title} Public License Version {_version}, {_date}"),
    ]
for _code, _title in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                      ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]:
    for _version, _port in [("4.0", "International"), ("3.0", "Unported")]:
        TEMPLATES += [
            (f"CC-{_code}-{_version}", f"Licensed under CC {_code} {_version}."),
            (f"CC-{_code}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_port} License."),
        ]
    TEMPLATES.append((f"CC-{_code}-4.0", f"Creative Commons {_title} 4.0 International Public License"))
TEMPLATES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in TEMPLATES} - {"BSD", "all rights reserved"})]


def _words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _cues(words: list[str]) -> set[str]:
    """Words of which every match holds one: without them too few of the template's shingles are left."""
    width = min(WIDTH, len(words))
    shingles = [set(words[i:i + width]) for i in range(len(words) - width + 1)]
    cues: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if 100 * sum(bool(s & cues) for s in shingles) > (100 - PERCENT) * len(shingles):
            break
        cues.add(word)
    return cues


def _differences(templates: list[tuple[str, list[str]]]) -> list[list[list[list[str]]]]:
    """For each template, the shingles that set it apart from each other licence's template that holds half of it or more."""
    runs = [{tuple(words[i:i + WIDTH]) for i in range(max(len(words) - WIDTH, 0) + 1)} for _, words in templates]
    return [[sorted(map(list, own - other)) for (rival, _), other in zip(templates, runs)
             if rival != name and own - other and 2 * len(own & other) >= len(own)]
            for (name, _), own in zip(templates, runs)]


def _shingles(words: Column, width: Column) -> Column:
    """Hashes of the distinct runs of ``width`` words."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.size(words) - width + 1),
                                        lambda i: F.xxhash64(F.slice(words, i, width))))


def _bands(shingles: Column) -> Column:
    """For each band, the smallest of the shingles' hashes under the band's own function."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda band: F.xxhash64(
        band, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, band)))))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Find licence notices in ``docs(doc_id, text)``: ``doc_id, license, matches, contained, first_word``.

    One row per document and licence found: how many windows match, the best share of a template's shingles, and the
    number of the first matching window's first word. Words are runs of letters and digits in any case. For a template
    of n words the windows have n / 4 words more and overlap by n words, so each occurrence lies in one whole. In the
    hardest case, a template of five words, a window then shares a third of its shingles, and the bands miss it once in
    ten million times. Where licences differ in a few words, such as a version, a match needs some of the words that tell
    them apart. Null and blank texts have no notices. Rows that share a doc_id are one document. Other columns
    are ignored.
    """
    known = [(name, words := _words(text), len(words), min(WIDTH, len(words)), sorted(_cues(words)))
             for name, text in templates or TEMPLATES]
    cues = sorted({cue for *_, own in known for cue in own})
    apart = _differences([(name, words) for name, words, *_ in known])
    spark = docs.sparkSession
    wanted = (spark.createDataFrame([(*row, runs) for row, runs in zip(known, apart)], "license string, words array<string>, "
                                    "n int, width int, cues array<string>, apart array<array<array<string>>>")
              .withColumn("template", _shingles(F.col("words"), F.col("width")))
              .withColumn("apart", F.transform("apart", lambda runs: F.transform(runs, lambda run: F.xxhash64(run))))
              .select("license", "n", "template", "apart", _bands(F.col("template")).alias("template_bands")))

    lengths: dict[int, set[str]] = {}
    for _, _, n, _, own in known:
        lengths.setdefault(n, set()).update(own)
    sizes = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(n + math.ceil(n / 4)).alias("size"), F.array(*map(F.lit, sorted(own))).alias("cues"))
                      for n, own in sorted(lengths.items())))

    text = F.lower("text")
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def windows(words: Column) -> Column:
        """Windows of every size that hold a cue."""
        def of_size(s: Column) -> Column:
            starts = F.sequence(F.lit(1), F.greatest(F.size(words) - s["n"] + 1, F.lit(1)), s["size"] - s["n"] + 1)
            cut = F.transform(starts, lambda at: F.struct(s["n"].alias("n"), at.alias("at"), F.slice(words, at, s["size"]).alias("words")))
            return F.filter(cut, lambda w: (F.size(w["words"]) >= s["n"]) & F.arrays_overlap(w["words"], s["cues"]))
        held = F.filter(sizes, lambda s: F.arrays_overlap(words, s["cues"]))
        return F.flatten(F.transform(held, of_size))

    found = (docs.where(text.rlike("|".join(cues)))
             .select("doc_id", F.explode(let(words, windows)).alias("window")).select("doc_id", "window.*")
             .withColumn("shingles", _shingles(F.col("words"), F.least(F.col("n"), F.lit(WIDTH))))
             .select("doc_id", "n", "at", "shingles", _bands(F.col("shingles")).alias("bands")))
    contained = F.size(F.array_intersect("shingles", "template")) / F.size("template")
    return (found.join(wanted, "n").where(F.arrays_overlap("bands", "template_bands"))
            .withColumn("contained", contained).where(100 * F.col("contained") >= PERCENT)
            .where(F.forall("apart", lambda runs: F.arrays_overlap(runs, F.col("shingles"))))
            .groupBy("doc_id", "license").agg(F.countDistinct("n", "at").alias("matches"), F.max("contained").alias("contained"),
                                              (F.min("at") - 1).alias("first_word")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the whole texts of ``documents``."""
    return license_notices(table(spark, tables_dir, "documents"))

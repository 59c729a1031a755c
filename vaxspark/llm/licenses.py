"""License notices in documents, with Spark's own functions only.

Every text is covered by windows of ``WINDOW`` word shingles, ``STEP`` apart.
A window's MinHash signature holds its smallest shingle hash under each of
``BANDS`` orders, each a band of its own, and a template's windows get the
same bands. Two windows of Jaccard similarity J share a band with probability
1 - (1 - J) ** BANDS. Wherever a copy of a template lies, J is above 0.55 for
some window, so it is met with a probability of about 0.9997 or more. Templates of
up to ``SHORT`` shingles would fill too little of a window: they are met by
windows of one shingle, with certainty. The match is then verified exactly: the
share of the template's shingles that stand in the document must reach
``containment``.

Words are runs of ASCII letters and digits, lower-cased. Null and empty texts
and templates of fewer words than a shingle match nothing. Repeated rows of a
document are scanned one by one and reported once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaxspark.llm.work import stored

SHINGLE = 3
WINDOW = 8
STEP = 4
BANDS = 10
SHORT = 4
MAX_BROADCAST_ROWS = 1_000_000

# What public licenses are declared by: notices, names with their version, SPDX
# lines, and passages of the full texts that related licenses don't share. " ... "
# stands for any words. Templates are so short that another version or a
# related license falls below the usual containment.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "under the MIT License",
        "The MIT License (MIT)",
        "MIT License Copyright (c)",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "License shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU General Public License, version 3",
        "GNU General Public License v3",
        "GNU GPL version 3",
        "under the GNU GPLv3",
        "SPDX-License-Identifier: GPL-3.0",
        "the GNU General Public ... either version 3 of",
        "The GNU General Public License is a free",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "creativecommons.org/licenses/by-nc/4.0",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "CC BY 4.0", "Creative Commons Attribution 4.0", "creativecommons.org/licenses/by/4.0"],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "creativecommons.org/licenses/by-sa/4.0",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "BSD 3-Clause License",
        "3-Clause BSD License",
        "SPDX-License-Identifier: BSD-3-Clause",
        "contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as a table (license, text)."""
    return spark.createDataFrame([(name, text) for name, texts in sorted(NOTICES.items()) for text in texts], "license string, text string")


def _shingles(text: Column) -> Column:
    """Hashes of all word shingles of a text, in order."""
    words = F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")
    starts = lambda w: F.when(F.size(w) >= SHINGLE, F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)))
    # The one-element array gives the words a name without computing them again.
    hashed = F.transform(F.array(words), lambda w: F.transform(starts(w), lambda i: F.xxhash64(*(F.element_at(w, i + k) for k in range(SHINGLE)))))
    return F.coalesce(hashed[0], F.array().cast("array<bigint>"))


def _bands(shingles: Column, step: int) -> Column:
    """The bands of all windows of a text. The largest hash is the smallest one
    in the reverse order, so every hash function gives two bands."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(shingles) - WINDOW + step), F.lit(step))

    def extremes(hashed: Column) -> Column:
        ends = lambda h: (F.transform(starts, lambda i: end(F.slice(h, i, WINDOW))) for end in (F.array_min, F.array_max))
        return F.transform(F.array(hashed), lambda h: F.concat(*ends(h)))[0]

    rehashed = (F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k))) for k in range(1, BANDS // 2))
    return F.concat(extremes(shingles), *map(extremes, rehashed))


def scan_licenses(docs: DataFrame, templates: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, license, containment) for every template (license, text) that a
    document (doc_id, text) holds. A license may have several templates; the
    best one counts."""
    pieces = F.flatten(F.transform(F.split(F.col("text").cast("string"), r" \.\.\. "), _shingles))
    known = stored(templates.select("license", F.array_distinct(pieces).alias("template")).where("size(template) > 0"), "templates")
    template = F.col("template")
    bands = known.select("license", "template", F.explode(F.array_distinct(F.when(F.size(template) <= SHORT, template).otherwise(_bands(template, 1)))).alias("band"))
    if bands.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        bands = F.broadcast(bands)
    rows = docs.select("doc_id", _shingles(F.col("text").cast("string")).alias("shingles"))
    shingles = F.col("shingles")
    # A band counts once for each text, however often the text repeats it.
    windows = rows.select("doc_id", "shingles", F.explode(F.array_distinct(F.concat(shingles, _bands(shingles, STEP)))).alias("band"))
    share = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    found = windows.join(bands, "band").select("doc_id", "license", share.alias("containment"))
    return found.where(F.col("containment") >= containment).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"))

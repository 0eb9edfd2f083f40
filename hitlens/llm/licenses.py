"""Which licence covers each file: its own notice, or that of the nearest folder above.

Passages that speak of a licence are compared with templates by the cosine of
sparse TF-IDF vectors. A full licence text is known by passages of its own, so
short templates name long files too. Files without a notice take the licence of
the licence file in the nearest folder on their path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlens.session import stored

MIN_SIMILARITY = 0.5
LICENSE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)(?:[.-][^/]*)?$"
SPEAKS_OF_LICENSE = r"(?i)licen[cs]e|spdx|permission is hereby granted|redistribution and use in source|neither the name of"
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"
"""Lines without letters and digits divide paragraphs, also inside comments."""

TERM = r"[a-z]+(?:-[a-z]+)*|\d+(?:\.\d+)*"

# Notices and characteristic passages of common public licences, by SPDX name.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "AGPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "BSD-3-Clause": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Released under the BSD License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "CC-BY-NC-4.0": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "GFDL-1.3": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later version published by the Free Software Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
    ],
    "GPL-1.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version.",
    ],
    "GPL-2.0": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
    ],
    "GPL-3.0": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "LGPL-2.0": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "LGPL-3.0": [
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License, supplemented by the additional permissions listed below.",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "Released under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
}


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def notice_licenses(notices: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(notice, license, similarity): the template nearest to each distinct notice.

    ``notices`` has notice and copies, the number of texts that hold it; inverse
    document frequencies count them all. Equal notices are compared once.
    """
    spark = notices.sparkSession
    # Numbers stand for the notices, whose text would otherwise go along with each of its terms.
    notices = stored(notices.withColumn("number", F.monotonically_increasing_id()), "distinct_notices")
    known = spark.createDataFrame(
        [(name, text) for name, texts in TEMPLATES.items() for text in texts], "license string, template string"
    )
    documents = notices.select(F.col("notice").alias("text"), "copies").union(
        known.select("template", F.lit(1).cast("long"))
    )
    total = documents.agg(F.sum("copies")).first()[0]
    frequency = documents.select("copies", F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    idf = frequency.groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.sum("copies"))) + 1).alias("idf"))

    def vectors(df: DataFrame, keys: list[str], text: str) -> DataFrame:
        terms = df.select(*keys, F.explode(_terms(F.col(text))).alias("term"))
        weights = terms.groupBy(*keys, "term").count().join(idf, "term").withColumn("w", F.col("count") * F.col("idf"))
        lengths = weights.groupBy(*keys).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
        return weights.join(lengths, keys).select(*keys, "term", (F.col("w") / F.col("length")).alias("w"))

    left = vectors(notices, ["number"], "notice").withColumnRenamed("w", "v")
    right = vectors(known, ["license", "template"], "template")
    cosine = left.join(right, "term").groupBy("number", "license", "template").agg(F.sum(F.col("v") * F.col("w")).alias("similarity"))
    best = cosine.groupBy("number").agg(F.max(F.struct("similarity", "license")).alias("best"))
    near = best.select("number", "best.license", "best.similarity").where(F.col("similarity") >= min_similarity)
    return near.join(notices, "number").select("notice", "license", "similarity")


def folder_of(path: Column) -> Column:
    """The folder part of a path; empty for a path without one."""
    return F.when(path.contains("/"), F.regexp_replace(path, "/[^/]*$", "")).otherwise(F.lit(""))


def notices(text: Column) -> Column:
    """The paragraphs, lines and sentences of a text that speak of a licence, each once."""
    speaks = lambda parts: F.filter(parts, lambda x: x.rlike(SPEAKS_OF_LICENSE))
    paragraphs = speaks(F.split(text, PARAGRAPH_END))
    smaller = lambda end: F.flatten(F.transform(paragraphs, lambda p: speaks(F.split(p, end))))
    found = F.array_distinct(F.concat(paragraphs, smaller("\n"), smaller(r"(?<=[.!?;])\s")))
    return F.when(text.rlike(SPEAKS_OF_LICENSE), found).otherwise(F.array().cast("array<string>"))


def file_licenses(files: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """(doc_id, path, license, similarity, found_in) for every row of ``files`` (doc_id, path, text).

    A file has the licence of its passage that comes nearest to a template.
    ``found_in`` is the path that holds the notice: the file's own, or that of
    the licence file in the nearest folder above; a folder with several takes
    the first by name. Files that no notice covers have nulls there. Null and
    empty texts have no notice; null paths inherit none. Repeated rows get equal
    results.
    """
    read = files.select("doc_id", "path", notices(F.col("text")).alias("notices"))
    read = stored(read.withColumn("row", F.monotonically_increasing_id()), "license_notices")
    passages = read.select("row", F.explode("notices").alias("notice"))
    distinct = passages.groupBy("notice").agg(F.count(F.lit(1)).alias("copies"))
    known = stored(notice_licenses(distinct, min_similarity), "known_notices")
    nearest_template = F.max(F.struct("similarity", "license"))
    # The longer BSD licence holds all of the shorter one.
    longer_bsd = F.max(F.when(F.col("license") == "BSD-3-Clause", F.struct("similarity", "license")))
    own = (
        passages.join(known, "notice")
        .groupBy("row")
        .agg(nearest_template.alias("best"), longer_bsd.alias("longer"))
        .select("row", F.when(F.col("best.license") == "BSD-2-Clause", F.coalesce("longer", "best")).otherwise(F.col("best")).alias("own"))
    )
    named = stored(read.drop("notices").join(own, "row", "left").select("doc_id", "path", "own.license", "own.similarity"), "licensed_files")

    by_folder = (
        named.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
        .groupBy(folder_of(F.col("path")).alias("above"))
        .agg(F.min(F.struct("path", "license", "similarity")).alias("from_above"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    looking = F.col("license").isNull() & F.col("path").isNotNull()
    folders = named.where(looking).select(folder_of(F.col("path")).alias("folder")).distinct()
    nearest = (
        folders.select("folder", F.explode(above).alias("above"))
        .join(by_folder, "above")
        .groupBy("folder")
        .agg(F.max_by("from_above", F.char_length("above")).alias("from_above"))
    )
    # Only files without a licence look for a folder, so that the others need no join.
    inherited = (
        named.where(looking)
        .select("doc_id", "path", folder_of(F.col("path")).alias("folder"))
        .join(nearest, "folder", "left")
        .select("doc_id", "path", "from_above.license", "from_above.similarity", F.col("from_above.path").alias("found_in"))
    )
    found_in = F.when(F.col("license").isNotNull(), F.col("path")).alias("found_in")
    return named.where(~looking).select("doc_id", "path", "license", "similarity", found_in).unionByName(inherited)

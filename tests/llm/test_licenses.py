from __future__ import annotations

import math
import re
from collections import Counter

from hitlens.llm.licenses import TEMPLATES, TERM, file_licenses, notice_licenses


def test_own_notices_win_over_the_nearest_folder_s(spark):
    files = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.txt", "plain"),
        (3, "a/b/y.txt", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (4, "a/b/c/d/COPYING", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License, version 3."),
        (5, "a/b/c/d/e/z.txt", None),
        (6, "other/q.txt", "a driving licence is not a licence of this text"),
        (7, None, ""),
        (8, "top.txt", "plain"),
        (2, "a/b/c/x.txt", "plain"),
    ]
    docs = spark.createDataFrame(files, "doc_id long, path string, text string").selectExpr("*", "1 as license", "2 as notice")
    out = sorted((r.doc_id, r.license, r.found_in) for r in file_licenses(docs).collect())
    assert out == [
        (1, "MIT", "a/LICENSE"),
        (2, "MIT", "a/LICENSE"),
        (2, "MIT", "a/LICENSE"),
        (3, "Apache-2.0", "a/b/y.txt"),
        (4, "GPL-3.0", "a/b/c/d/COPYING"),
        (5, "GPL-3.0", "a/b/c/d/COPYING"),
        (6, None, None),
        (7, None, None),
        (8, None, None),
    ]
    assert file_licenses(docs.limit(0)).count() == 0


MIT_FILE = """The MIT License (MIT)

Copyright (c) 2020 Example Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY.
"""

BSD_FILE = """Copyright (c) The Example Project. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
{}
THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.
"""
BSD_CLAUSE = """3. Neither the name of the Project nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""

MPL_END = """Mozilla Public License Version 2.0
==================================

1.1. "Contributor" means each individual or legal entity that creates Covered Software.

You may add additional accurate notices of copyright ownership. A license is granted under this License.

Exhibit A - Source Code Form License Notice
-------------------------------------------

  This Source Code Form is subject to the terms of the Mozilla Public
  License, v. 2.0. If a copy of the MPL was not distributed with this
  file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

APACHE_HEADER = """#!/bin/sh
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
echo done
"""


def test_license_files_and_headers_are_named_rightly(spark):
    prose = "The archive was opened in the spring, after years of work by many hands. It is licensed under the Apache License, Version 2.0. Readers from all over the country have come to see the letters since then."
    files = {
        "a/LICENSE": (MIT_FILE, "MIT"), "b/LICENSE": (BSD_FILE.format(BSD_CLAUSE), "BSD-3-Clause"), "c/LICENSE": (BSD_FILE.format(""), "BSD-2-Clause"),
        "d/COPYING": (MPL_END, "MPL-2.0"), "e/run.sh": (APACHE_HEADER, "Apache-2.0"), "f/x.txt": (prose, "Apache-2.0"),
        "g/x.txt": ("He lost his driving licence in May and sold the car.", None), "b/src/x.c": ("int x;", "BSD-3-Clause"),
    }
    docs = spark.createDataFrame([(i, p, text) for i, (p, (text, _)) in enumerate(files.items())], "doc_id long, path string, text string")
    assert {r.path: r.license for r in file_licenses(docs).collect()} == {p: name for p, (_, name) in files.items()}


def test_similarities_match_a_plain_cosine(spark):
    texts = ["Released under the MIT license today.", "licensed under cc by 4.0", "A license of the license.", "no such terms"]
    copies = {t: 1 + i for i, t in enumerate(texts)}
    templates = [(name, t) for name, group in TEMPLATES.items() for t in group]
    terms = lambda t: Counter(re.findall(TERM, t.lower()))
    total, seen = sum(copies.values()) + len(templates), Counter()
    for text, n in [*copies.items(), *((t, 1) for _, t in templates)]:
        seen.update({term: n for term in terms(text)})

    def vector(text: str) -> dict[str, float]:
        weights = {t: n * (math.log((1 + total) / (1 + seen[t])) + 1) for t, n in terms(text).items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        return {t: w / length for t, w in weights.items()}

    expected = {}
    for text in texts:
        own = vector(text)
        best = max((sum(w * own.get(t, 0) for t, w in vector(template).items()), name) for name, template in templates)
        if best[0] >= 0.3:
            expected[text] = (best[1], round(best[0], 9))
    found = notice_licenses(spark.createDataFrame(list(copies.items()), "notice string, copies long"), 0.3)
    assert {r.notice: (r.license, round(r.similarity, 9)) for r in found.collect()} == expected and len(expected) > 1

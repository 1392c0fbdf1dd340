"""BSD texts as they are usually written, with the names of their holders."""

from __future__ import annotations

from lendlens.llm.licences import find_licences

# Made-up holders in the usual licence text.
HEAD = """Copyright (c) 2020, Example Inc.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
AUTHOR = """3. The name of the author may not be used to endorse or promote products
   derived from this software without specific prior written permission.
"""


def test_bsd_texts(spark):
    texts = {
        HEAD: ["BSD-2-Clause"],
        HEAD + NAMES.format("the copyright holder"): ["BSD-3-Clause"],
        HEAD + NAMES.format("Example Inc."): ["BSD-3-Clause"],
        HEAD + NAMES.format("the University of Example, Department of Made-up Names,"): ["BSD-3-Clause"],
        "".join(f" * {line}\n" for line in (HEAD + AUTHOR).splitlines()): ["BSD-3-Clause"],
        "(c) Example Inc. All rights reserved.": ["all-rights-reserved"],
        "Licensed under the MIT License. For the logo, all rights reserved.": ["MIT", "all-rights-reserved"],
        "All rights reserved. Licensed under the Apache License, Version 2.0": ["Apache-2.0", "all-rights-reserved"],
        "All rights reserved. All rights reserved. " + "word " * 50000: ["all-rights-reserved"],
    }
    rows = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id int, text string, sentences string")
    found = {r.doc_id: r.licences for r in find_licences(rows).collect()}
    assert found == dict(enumerate(texts.values()))


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id int, text string")).count() == 0

"""Licences that a text states or quotes, recognised by their sentences.

A text is normalised to its words (lower-cased, only letters and digits), so line
breaks, indentation and comment marks don't matter. Known licence sentences are
searched in it, which gives the text's sequence of sentence identifiers. A licence applies if its rule, an ordered sequence of
identifiers, stands in it without another licence sentence between.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of common licences and licence notices, by identifier.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "mit-statement": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "gpl3-statement": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl2-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation; either version 2 of the License, or (at your option) "
                  "any later version",
    "gpl3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                  "any later version",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "All rights reserved",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                     "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                     "copies",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the "
                   "software and accompanying documentation covered by this license (the \"Software\") to use, "
                   "reproduce, display, distribute, execute, and transmit the Software",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial "
                  "applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "epl2-terms": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                  "License 2.0",
    "cc0-waiver": "To the extent possible under law, the author(s) have dedicated all copyright and related and "
                  "neighboring rights to this software to the public domain worldwide",
}

# Sentences that name a holder, as patterns over normalised words.
_ENDORSE = "be used to endorse or promote products derived from this software without specific prior written permission"
HOLDER_SENTENCES = {
    "bsd-names": f"neither the names? of (?:[^ ]+ ){{1,20}}?nor the names of (?:its|their|the|any) (?:[^ ]+ ){{0,5}}?may {_ENDORSE}",
    "bsd-author": f"the names? of (?:[^ ]+ ){{1,20}}?may not {_ENDORSE}",
}

# Names by which short statements refer to a licence, as patterns over normalised words.
_V = "(?:version |v ?)?"
_GNU = {"GPL": "(?:gnu )?(?:general public license|gpl)",
        "LGPL": "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        "AGPL": "(?:gnu )?(?:affero general public license|agpl)"}
_GNU_VERSIONS = (("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0"))
NAMES = {
    "MIT": "(?:mit|expat)(?: license)?", "ISC": "isc(?: license)?",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?",
    "Apache-2.0": f"apache (?:software )?(?:license )?{_V}2(?: 0)?(?: license)?",
    "MPL-2.0": f"(?:mozilla public license|mpl) {_V}2(?: 0)?",
    "EPL-1.0": f"(?:eclipse public license|epl) {_V}1(?: 0)?", "EPL-2.0": f"(?:eclipse public license|epl) {_V}2(?: 0)?",
    "BSL-1.0": f"(?:boost software license|bsl)(?: {_V}1 0)?", "Zlib": "zlib(?: license)?", "Unlicense": "unlicense",
    "CC0-1.0": "(?:creative commons (?:zero|cc0)|cc0|cc zero)(?: 1 0)?(?: universal)?",
}
for _kind, _version in _GNU_VERSIONS:
    _number = _version.replace(".0", "(?: 0)?").replace(".", " ")
    _name = f"(?:{_GNU[_kind]} ?(?:license )?{_V}{_number}|{_V}{_number} of the {_GNU[_kind]})"
    _only = "(?: of the license)?(?: as published by the free software foundation)?(?: only)?"
    NAMES[f"{_kind}-{_version}-or-later"] = (
        f"(?:{_name}(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)(?: version)?|"
        f"{_GNU[_kind]} as published by the free software foundation (?:either )?{_V}{_number} of the license or "
        f"at your option any later version)")
    NAMES[f"{_kind}-{_version}-only"] = (
        f"(?:{_name}{_only}|{_GNU[_kind]} as published by the free software foundation {_V}{_number} of the license)")
for _part, _words in {"BY": "attribution", "BY-SA": "attribution share ?alike", "BY-ND": "attribution no ?deriv(?:ative)?s",
                      "BY-NC": "attribution non ?commercial", "BY-NC-SA": "attribution non ?commercial share ?alike",
                      "BY-NC-ND": "attribution non ?commercial no ?deriv(?:ative)?s"}.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_part}-{_version}"] = (
            f"(?:cc|creative commons) (?:{_part.lower().replace('-', ' ')}|{_words}) (?:license )?{_V}"
            f"{_version.replace('.', ' ')}(?: international| unported| generic)?")
# What leads to the name in a statement.
_UNDER = ("(?:(?:licen[cs]ed|released|distributed|redistribute it and or modify it|available|published|provided|covered|shared) "
          "(?:under|by) (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?|"
          "spdx license identifier |licen[cs]e )")

# Each licence's sentences in order; a licence may have several rules.
RULES = (
    ("MIT", ("mit-grant", "mit-notice")), ("MIT", ("mit-statement",)), ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-comply")), ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-only", ("gpl3-statement",)), ("GPL-3.0-or-later", ("gpl-free", "gpl3-later")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-later")),
    ("MPL-2.0", ("mpl-terms",)), ("CC-BY-4.0", ("cc-by",)), ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)), ("Unlicense", ("unlicense",)), ("all-rights-reserved", ("reserved",)),
    ("ISC", ("isc-grant-and",)), ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSL-1.0", ("boost-grant",)), ("Zlib", ("zlib-grant",)), ("EPL-2.0", ("epl2-terms",)), ("CC0-1.0", ("cc0-waiver",)),
    ("GPL-3.0-or-later", ("gpl3-later",)), ("GPL-2.0-or-later", ("gpl2-later",)),
    *((licence, (f"named-{licence}",)) for licence in NAMES),
)
# "All rights reserved" is part of the usual BSD text where it stands right before it.
HEADED = ("reserved bsd-grant", "bsd-grant")
# A licence that another one contains, where the longer rule decides.
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"}

# Each known sentence has one of these, or both of the others, so other texts needn't be searched.
_HINT = r"(?i)licen[cs]e|permission|permitted|redistribut|reserved|unencumbered|copyright|free software"

_LEADS = r"(?i)\b(?:under|by)\b"
_SHORT_NAMES = r"(?i)\b(?:[al]?gpl|gnu|cc|creative|mit|expat|bsd|freebsd|apache|mpl|epl|isc|bsl|zlib|mozilla|eclipse)"


def normalised(text: str) -> str:
    """A known sentence as ``normalised_words`` would give it."""
    return re.sub(r"[\W_]+", " ", text.lower()).strip()


def normalised_words(text: Column) -> Column:
    """``text`` as lower-case runs of letters and digits, each between single spaces."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), F.lit(r"[^\p{L}\p{N}]+"), F.lit(" ")), F.lit(" "))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``sentences`` (identifiers in text order) and ``licences`` (sorted).

    Both arrays are empty for a text without licence sentences, or a null text. A
    sentence after "not" doesn't count. Other columns of ``docs`` are ignored.
    """
    # Where one sentence begins with another, the longer one counts.
    known = sorted(((normalised(text), name) for name, text in SENTENCES.items()), key=lambda k: -len(k[0]))
    named = [(pattern, name) for name, pattern in HOLDER_SENTENCES.items()]
    named += [(_UNDER + pattern, f"named-{licence}") for licence, pattern in NAMES.items()]
    # A statement of one version is another one if later versions follow.
    alone = lambda text: "(?! or (?:at your option )?(?:any )?later)" if text.endswith("license version 3") else ""
    any_known = f"(?<= )(?<! not )(?:{'|'.join(f'{text}{alone(text)}(?= )' for text, _ in known + named)})"
    none = F.array().cast("array<string>")
    text = F.col(text_col)
    hinted = text.rlike(_HINT) | text.rlike(_LEADS) & text.rlike(_SHORT_NAMES)
    found = F.when(hinted, F.regexp_extract_all(
        normalised_words(F.col(text_col)), F.lit(any_known), F.lit(0)))

    def name_of(match: Column) -> Column:
        tests = [(match == text, name) for text, name in known] + [(match.rlike(f"^(?:{p})$"), name) for p, name in named]
        return F.coalesce(*[F.when(test, F.lit(name)) for test, name in tests])

    rows = docs.select(F.col(id_col), F.coalesce(F.transform(found, name_of), none).alias("sentences"))
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    line = F.replace(line, *map(F.lit, HEADED))
    rules = [F.when(line.contains(f" {' '.join(rule)} "), F.lit(licence)) for licence, rule in RULES]
    licences = F.array_sort(F.array_distinct(F.array_compact(F.array(*rules))))
    for part, whole in CONTAINED.items():
        licences = F.when(F.array_contains(licences, whole), F.array_remove(licences, part)).otherwise(licences)
    return rows.withColumn("licences", licences)

"""Licence statements in texts, recognised sentence by sentence.

A text's sentences are normalised (lower case, letters, digits and single
blanks) and looked up among sentences that licences are known by. A sentence may
be wrapped over lines, with comment marks; a blank line ends it. The text is
then a sequence of sentence identifiers, and ordered rules say which sequences
make a licence. Earlier rules win: a sentence that one of them used is not used
again.

Null texts and texts without a known sentence have no licence.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A sentence or, if it is wrapped, its part on one line. The point of "v. 2.0" ends nothing.
SENTENCE = re.compile(r"[^\n.!?;:]+(?:(?:[.!?;:](?!\s|$)|(?<=\b[vV])\.(?=[\W_]*[0-9]))[^\n.!?;:]*)*")
WRAP = re.compile(r"\n[ \t]*[;!:]*")
LIST_MARK = re.compile(r"[\W_]*(?:[0-9]{1,2}|[A-Za-z])\)\s+")
NOT_PLAIN = re.compile(r"[\W_]+")

#: Known sentences, by identifier.
SENTENCES = {
    "mit-name": "MIT License",
    "mit-line": "Licensed under the MIT License",
    "mit-released": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "apache-line": "Licensed under the Apache License, Version 2.0",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-terms": "you may not use this file except in compliance with the License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-line": "Licensed under the BSD License",
    "gpl-free": "This program is free software",
    "gpl-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version",
    "gpl-3-line": "Licensed under the GNU General Public License v3.0",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "apache-short": "Licensed under Apache 2.0",
    "apache-short-the": "Licensed under the Apache 2.0 License",
    "lgpl-free": "This library is free software",
    "lgpl-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version",
    "lgpl-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl-3": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "epl-2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "boost": "Distributed under the Boost Software License, Version 1.0",
    "zlib": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "spdx": "SPDX-License-Identifier",
    "reserved": "All rights reserved",
}
#: Identifiers that may follow "SPDX-License-Identifier:".
SPDX = (
    "0BSD AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 "
    "CC0-1.0 EPL-2.0 EUPL-1.2 GPL-2.0 GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC "
    "LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 MS-PL OFL-1.1 PostgreSQL Unlicense "
    "WTFPL Zlib"
).split()
SENTENCES |= {f"id-{name}": name for name in SPDX}
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
for _kind in CREATIVE_COMMONS:
    for _version in ("3.0", "4.0"):
        SENTENCES[f"cc-{_kind}-{_version}".lower()] = f"Licensed under CC {_kind} {_version}"

#: Licences and the sentences that make them, in this order within a text; the first rule that fits comes first.
RULES = [
    *((name, ("spdx", f"id-{name}")) for name in SPDX),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-3")),
    ("GPL-2.0-or-later", ("gpl-free", "gpl-2")),
    ("LGPL-2.1-or-later", ("lgpl-free", "lgpl-2.1")),
    ("LGPL-3.0-or-later", ("lgpl-free", "lgpl-3")),
    ("LGPL-3.0-or-later", ("gpl-free", "lgpl-3")),
    ("AGPL-3.0-or-later", ("gpl-free", "agpl-3")),
    ("Zlib", ("zlib", "zlib-grant")),
    ("Apache-2.0", ("apache-notice", "apache-terms")),
    ("Apache-2.0", ("apache-line",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-short",)),
    ("Apache-2.0", ("apache-short-the",)),
    ("EPL-2.0", ("epl-2",)),
    ("BSL-1.0", ("boost",)),
    ("MIT", ("mit-line",)),
    ("MIT", ("mit-released",)),
    ("MIT", ("mit-name",)),
    ("BSD", ("bsd-line",)),
    ("GPL-3.0", ("gpl-3-line",)),
    ("GPL-3.0", ("gpl-3-work",)),
    ("MPL-2.0", ("mpl-2",)),
    ("ISC", ("isc-grant",)),
    ("Unlicense", ("unlicense",)),
    *((f"CC-{i[3:].upper()}", (i,)) for i in SENTENCES if i.startswith("cc-")),
    ("Proprietary", ("reserved",)),
]


NEAR = 2000  # characters at most between one sentence of a rule and the next


def normalised(sentence: str) -> str:
    return NOT_PLAIN.sub(" ", sentence.lower()).strip()


KNOWN = {normalised(sentence): identifier for identifier, sentence in SENTENCES.items()}
FIRST_WORDS = re.compile(r"[\W_]*(?:" + "|".join(sorted({re.escape(k.split()[0]) for k in KNOWN})) + ")", re.IGNORECASE)
BEGINNINGS = {" ".join(k.split()[:n]) for k in KNOWN for n in range(1, len(k.split()) + 1)}


def _known_sentence(text: str, part: re.Match) -> tuple[str, int] | None:
    """The longest known sentence that begins with a part, and its end."""
    mark = LIST_MARK.match(part[0])
    words, found = normalised(part[0][mark.end() if mark else 0 :]), None
    while words in BEGINNINGS:
        if words in KNOWN:
            found = KNOWN[words], part.end()
        wrap = WRAP.match(text, part.end())
        part = wrap and SENTENCE.match(text, wrap.end())
        more = normalised(part[0]) if part else ""
        if not more:
            break
        words += " " + more
    return found


def _in_order(places: dict[str, list[tuple[int, int]]], rule: tuple[str, ...]) -> list[tuple[int, int]]:
    """Where a rule's sentences follow each other closely; what is used is taken out of ``places``.

    Every sentence is looked at once: a later match never needs one that an earlier match has passed.
    """
    found, used, at = [], [set() for _ in rule], [0] * len(rule)
    for first, (start, end) in enumerate(places[rule[0]]):
        chosen = [first]
        for k, identifier in enumerate(rule[1:], 1):
            own = places[identifier]
            while at[k] < len(own) and own[at[k]][0] < end:
                at[k] += 1
            if at[k] == len(own) or own[at[k]][0] - end > NEAR:
                break
            chosen.append(at[k])
            end = own[at[k]][1]
        if len(chosen) == len(rule):
            found.append((start, end))
            for k, i in enumerate(chosen):
                used[k].add(i)
                at[k] = max(at[k], i + 1)
    for taken, identifier in zip(used, rule, strict=True):
        places[identifier] = [p for i, p in enumerate(places[identifier]) if i not in taken]
    return found


def recognise(text: str | None) -> list[tuple[str, int, int]]:
    """Licences of a whole text, each with the start of its first and the end of its last sentence."""
    found, done = [], 0
    for m in SENTENCE.finditer(text or ""):
        if m.start() < done or not (FIRST_WORDS.match(m[0]) or LIST_MARK.match(m[0])):
            continue
        if known := _known_sentence(text, m):
            identifier, done = known
            found.append((identifier, m.start() + len(m[0]) - len(m[0].lstrip()), done))
    licences, places = [], {}
    for identifier, start, end in found:
        places.setdefault(identifier, []).append((start, end))
    for licence, rule in RULES:
        if all(identifier in places for identifier in rule):
            licences += [(licence, start, end) for start, end in _in_order(places, rule)]
    # "All rights reserved" right before a BSD grant is part of that notice.
    bsd = [start for licence, start, _ in licences if licence.startswith("BSD-")]
    opening = lambda end: any(end <= start and not normalised(text[end:start]) for start in bsd)
    licences = [x for x in licences if x[0] != "Proprietary" or not opening(x[2])]
    return sorted(licences, key=lambda x: (x[1], x[2], x[0]))


def licences(text: Column) -> Column:
    """Licences stated in a text column, in order, with their places in code points."""

    @F.pandas_udf("array<struct<licence:string,start:int,end:int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("licence", "start", "end")
        for texts in batches:
            yield pd.Series([[dict(zip(names, x, strict=True)) for x in recognise(t)] for t in texts])

    return find(text)

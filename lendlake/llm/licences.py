"""Licence notices in texts, recognised sentence by sentence.

A text becomes a sequence of known sentences: it is cut at line and sentence
ends, each sentence is normalised (lower case, words only, years and names of
copyright holders dropped) and looked up in a table of licence sentences.  Where one
known sentence begins another, the longer one counts.  Rules
then say which sequences make up a licence: the sentences of a rule must follow
each other in order, with at most ``GAP`` other sentences in between.  Of rules
that end in the same place the longest counts.

Everyday notices ("Distributed under the MIT License.") are put together from openings
and names.  A notice that names several licences declares each of them, and so does an
SPDX expression.  A sentence that only mentions a licence is no notice.

Defined cases: null and empty texts match nothing, and very long ones are read whole.
Each repeated notice gives a row of its own, and so does each repeated document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tables import map_batches

GAP = 3

# Licence sentences by identifier, as their licences word them.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-licensed": "Licensed under the MIT License.",
    "mit-title": "MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc0-notice": "This work is dedicated to the public domain under CC0 1.0.",
    "rights-reserved": "All rights reserved.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "cc0-title": "CC0 1.0 Universal",
    "library-free": "This library is free software;",
    "library-hope": "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorsement-any": "Neither the name of the copyright holder nor the names of contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-endorsement-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "unlicense-grant": "This is free and unencumbered software released into the public domain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "epl2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
}

# Licences and the sentences, in order, that declare them.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-compliance"]),
    ("Apache-2.0", ["apache-header", "apache-compliance", "apache-copy"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms", "gpl-hope"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl2-header"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("all-rights-reserved", ["rights-reserved"]),
    ("Apache-2.0", ["apache-title"]),
    ("CC0-1.0", ["cc0-title"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising"]),
    *((licence, ["bsd-grant", "bsd-source", "bsd-binary", *more, endorsement])
      for licence, more in (("BSD-4-Clause", ["bsd-advertising"]), ("BSD-3-Clause", []))
      for endorsement in ("bsd-endorsement", "bsd-endorsement-any", "bsd-endorsement-author")),
    ("ISC", ["isc-grant-and"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-title"]),
    ("BSL-1.0", ["boost-notice"]),
    ("EPL-2.0", ["epl2-header"]),
]

# The GNU licences share their wording: prefix of the sentences, identifier, name and version.
GNU = [
    ("gpl1", "GPL-1.0", "GNU General Public License", "1"),
    ("gpl2", "GPL-2.0", "GNU General Public License", "2"),
    ("gpl3", "GPL-3.0", "GNU General Public License", "3"),
    ("lgpl2", "LGPL-2.0", "GNU Library General Public License", "2"),
    ("lgpl21", "LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl3", "LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("agpl3", "AGPL-3.0", "GNU Affero General Public License", "3"),
]
for key, identifier, title, version in GNU:
    terms = f"you can redistribute it and/or modify it under the terms of the {title}"
    published = "as published by the Free Software Foundation"
    SENTENCES |= {
        f"{key}-notice": f"This work is licensed under the {title}, version {version}.",
        f"{key}-terms": f"{terms} {published}, either version {version} of the License, or (at your option) any later version.",
        f"{key}-terms-short": f"{terms} {published}, either version {version}, or (at your option) any later version.",
        f"{key}-only": f"{terms} {published}, version {version} of the License.",
        f"{key}-only-short": f"{terms} {published}, version {version}.",
        f"{key}-only-named": f"{terms} version {version} {published}.",
    }
    RULES.append((f"{identifier}-only", [f"{key}-notice"]))
    for wording in ("terms", "terms-short", "only", "only-short", "only-named"):
        licence = f"{identifier}-{'or-later' if wording.startswith('terms') else 'only'}"
        RULES.append((licence, [f"{key}-{wording}"]))
        for work in ("gpl", "library"):
            RULES += [(licence, [f"{work}-free", f"{key}-{wording}"]),
                      (licence, [f"{work}-free", f"{key}-{wording}", f"{work}-hope"])]

# Short notices, as project descriptions word them.
NAMES = {
    "MIT": ["MIT", "MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC", "ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
    **{f"{identifier}-only": [f"{title} v{version}", f"{title}, version {version}", f"{identifier.split('-')[0]}v{version}"] for _, identifier, title, version in GNU},
    **{f"CC-{kind}-4.0": [f"Creative Commons {title} 4.0 International License", f"CC {kind} 4.0"] for kind, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
WORKS = ["", *(f"{start} {work} is " for start in ("This", "The") for work in ("project", "software", "work", "code", "library", "program", "package"))]
OPENINGS = [f"{work}{done} under {article}" for work in WORKS for done in ("licensed", "released", "distributed", "available", "published")
            for article in ("", "the ", "a ", "the terms of the ", "the terms of ")]

SENTENCE = re.compile(r"(?:[^\n.;:!?]|[.;:!?](?!\s|$))+")
WORDS = re.compile(r"\w+").findall
FOUND = "doc_id long, licence string, start long, end long, sentences array<string>"


# Where licence sentences name the copyright holder, also while the name is still
# being read, and the years and holder before a reservation of rights.
HOLDER = re.compile(r"(?<=^neither the name of)(?: \w+)+?(?= nor\b|$)"
                    r"|(?<=^the name of)(?: \w+)+?(?= may not be used\b|$)"
                    r"|^(?:c )?copyright(?: \w+)+? (?=all rights reserved$)")


# The words that may end a name, by what stands before it.
AFTER_HOLDER = {"neither the name of": " nor ", "the name of": " may "}


def plain_words(sentence: str) -> str:
    return " ".join(WORDS(sentence.lower()))


def normalised(sentence: str) -> str:
    return HOLDER.sub("", plain_words(sentence))


KNOWN = {normalised(s): name for name, s in SENTENCES.items()}
for licence, titles in NAMES.items():
    for number, notice in enumerate(f"{opening}{title}." for title in titles for opening in OPENINGS):
        name = f"{licence.lower()}-short-{number}"
        if KNOWN.setdefault(normalised(notice), name) == name:
            SENTENCES[name] = notice
            RULES.append((licence, [name]))


LICENCE_OF = {plain_words(title): licence for licence, titles in NAMES.items() for title in titles}
# Longer names first, as shorter ones begin them.
ANY_NAME = "|".join(sorted(LICENCE_OF, key=len, reverse=True))
SEVERAL = re.compile(rf"(?:{'|'.join(sorted({plain_words(w) for w in WORKS if w}, key=len, reverse=True))})? ?(?:dual |dually |double )?"
                     r"(?:licensed|released|distributed|available|published) under (?:both |either )?(?:the terms of )?"
                     rf"((?:(?:the |a |and |or )*(?:{ANY_NAME}))(?: (?:and |or )+(?:the |a )?(?:{ANY_NAME}))+)").fullmatch
# The tag and its expression, up to the end of the line or of the comment.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t()]+[\w.+-]+)*)|SPDX-License-Identifier:[ \t]*(\([\w.+() \t-]+\))")
SPDX_PART = re.compile(r"(?<![\w.+-])(?!(?:AND|OR|WITH)\b)[\w.+-]+(?: +WITH +[\w.+-]+)?")


def named_together(text: str) -> Iterator[tuple[str, int, int, list[str]]]:
    """Licences that one notice or one SPDX expression declares together."""
    for tag in SPDX.finditer(text):
        for part in SPDX_PART.findall(tag[1] or tag[2]):
            yield part, *tag.span(), ["spdx"]
    if " under " in text:
        for piece in SENTENCE.finditer(text):
            if " under " in piece[0] and (several := SEVERAL(plain_words(piece[0]))):
                start = piece.end() - len(piece[0].lstrip())
                for name in re.findall(rf"\b(?:{ANY_NAME})\b", several[1]):
                    yield LICENCE_OF[name], start, piece.end(), ["several-licences"]


def known_sentences(text: str) -> list[tuple[int, int, str, int, int]]:
    """First and last piece, identifier and span of each licence sentence of ``text``.  A long
    sentence may run over several lines, so a line that is not known itself is
    tried together with the next ones."""
    spans = [m.span() for m in SENTENCE.finditer(text)]
    found, at = [], 0
    while at < len(spans):
        start, words, name, last, closing = spans[at][0], [], None, at, ""
        for n in range(at, len(spans)):
            if n > at and text.count("\n", spans[n - 1][1], spans[n][0]) > 1:
                break       # no sentence runs over an empty line
            words.append(plain_words(text[slice(*spans[n])]))
            if closing not in f" {words[-1]} ":
                continue    # the name of a copyright holder goes on
            sentence = HOLDER.sub("", " ".join(words).strip())
            closing = AFTER_HOLDER.get(sentence, "")
            if sentence in KNOWN:
                name, last = KNOWN[sentence], n
            if sentence not in BEGINNINGS:
                break
        if name is not None:
            end = spans[last][1]
            found.append((at, last, name, start + len(text[start:end]) - len(text[start:end].lstrip()), end))
        at = last + 1
    return found


# Every beginning, in whole words, of a known sentence.
BEGINNINGS = {" ".join(words[:n]) for words in map(str.split, KNOWN) for n in range(1, len(words))}
# The rules by their first sentence.
RULES_FROM = {first: [r for r in RULES if r[1][0] == first] for first in SENTENCES}


def matches(text: str | None) -> list[tuple[str, int, int, list[str]]]:
    """Licence, span and sentences of each rule that ``text`` satisfies."""
    known, found, at = known_sentences(text or ""), [], 0
    while at < len(known):
        best: tuple[str, list[int]] | None = None
        for licence, rule in RULES_FROM.get(known[at][2], ()):
            taken = [at]
            for wanted in rule[1:]:
                near = (n for n in range(taken[-1] + 1, len(known)) if known[n][0] - known[taken[-1]][1] <= GAP + 1)
                following = next((n for n in near if known[n][2] == wanted), None)
                if following is None:
                    taken = []
                    break
                taken.append(following)
            if taken and (best is None or len(taken) > len(best[1])):
                best = licence, taken
        if best:
            licence, taken = best
            found.append((licence, known[taken[0]][3], known[taken[-1]][4], [known[n][2] for n in taken]))
            at = taken[-1]
        at += 1
    return sorted([*found, *named_together(text or "")], key=lambda match: match[1])


def licence_notices(docs: DataFrame) -> DataFrame:
    """One row for each notice: doc_id, licence, its span in the text (in
    characters, end excluded) and the sentences that declare it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for match in matches(text)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=["doc_id", "licence", "start", "end", "sentences"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run, FOUND)

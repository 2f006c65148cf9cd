"""Licences named in a text, recognised sentence by sentence.

A text's sentences are brought into a plain form: words in lower case, without
punctuation, line breaks and comment marks.  A table maps the known ones to identifiers,
so a text becomes a short sequence of identifiers, against which the licence rules are tried in order:
longer notices come before the single sentences that they contain.

A sentence starts and ends at punctuation or at a line's edge, and never goes
on past a blank line.  A machine-readable tag names its licences itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf

from coachline.functions.workers import ship_with_job
from coachline.llm.tables import read

ship_with_job(__name__)

#: Identifiers of licence sentences and their wordings; # stands for a version or year, * for a name of up to twelve words.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "The MIT License", "MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ],
    "mit-notice": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software",
    ],
    "mit-no-attribution": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so",
    ],
    "0bsd-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "isc-grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "bsd-grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "bsd-source": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
    ],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ],
    "bsd-names": [
        "Neither the name of * nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        "Neither the name * nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
        "The name of * may not be used to endorse or promote products derived from this software without specific prior "
        "written permission",
    ],
    "apache-name": ["Licensed under the Apache License, Version #", "Apache License, Version #", "Apache License #", "Apache License Version #, January 2004"],
    "apache-use": [
        "Licensed under the Apache License, Version # (the License)",
        "you may not use this file except in compliance with the License",
    ],
    "apache-copy": ["You may obtain a copy of the License at"],
    "gpl-name": [
        "This work is licensed under the GNU General Public License, version #",
        "Licensed under the GNU General Public License, version #",
        "GNU General Public License, version #",
    ],
    "gpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License version # as "
        "published by the Free Software Foundation",
    ],
    "lgpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation",
    ],
    "agpl-grant": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation",
    ],
    "gnu-version": [
        "either version # of the License, or (at your option) any later version", "version # of the License",
        "either version # of the License, or any later version",
    ],
    "gpl-title": ["GNU General Public License Version #, * #"],
    "lgpl-title": ["GNU Lesser General Public License Version #, * #", "GNU Lesser General Public License, version #"],
    "agpl-title": ["GNU Affero General Public License Version #, * #", "GNU Affero General Public License, version #"],
    "mpl-notice": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. #", "Mozilla Public License Version #",
        "Mozilla Public License, version #",
    ],
    "epl-notice": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License #",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v#",
        "Eclipse Public License - v #",
    ],
    "eupl-notice": ["Licensed under the EUPL, Version #", "European Union Public Licence v. #"],
    "cddl-notice": ["Common Development and Distribution License Version #", "Common Development and Distribution License (CDDL) Version #"],
    "boost-name": ["Boost Software License - Version #", "Distributed under the Boost Software License, Version #"],
    "zlib-grant": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ],
    "artistic-name": ["The Artistic License #", "Artistic License #"],
    "wtfpl-name": ["Do What The Fuck You Want To Public License"],
    "postgresql-grant": [
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, "
        "and without a written agreement is hereby granted",
    ],
    "psf-name": ["Python Software Foundation License Version #"],
    "ofl-name": ["SIL Open Font License Version #", "This Font Software is licensed under the SIL Open Font License, Version #"],
    "ms-pl-name": ["Microsoft Public License"],
    "cc0-name": ["CC0 # Universal", "Creative Commons Zero v# Universal", "Creative Commons CC0 # Universal"],
    "cc-by": ["Licensed under CC BY #", "This work is licensed under CC BY #",
        "This work is licensed under a Creative Commons Attribution # International License", "Creative Commons Attribution # International",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA #", "This work is licensed under CC BY-SA #",
        "This work is licensed under a Creative Commons Attribution-ShareAlike # International License", "Creative Commons Attribution-ShareAlike # International",
    ],
    "cc-by-nc": ["Licensed under CC BY-NC #", "This work is licensed under CC BY-NC #",
        "This work is licensed under a Creative Commons Attribution-NonCommercial # International License", "Creative Commons Attribution-NonCommercial # International",
    ],
    "cc-by-nd": ["Licensed under CC BY-ND #", "This work is licensed under CC BY-ND #",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives # International License", "Creative Commons Attribution-NoDerivatives # International",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC BY-NC-SA #",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike # International License",
    ],
    "public-domain": ["This is free and unencumbered software released into the public domain", "This work is in the public domain"],
    "reserved": ["All rights reserved"],
}

#: Licence rules in the order in which they are tried: a name, and the sentences that it takes one after the other.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache", ["apache-use", "apache-use", "apache-copy"]),
    ("LGPL", ["lgpl-grant", "gnu-version"]),
    ("AGPL", ["agpl-grant", "gnu-version"]),
    ("GPL", ["gpl-grant", "gnu-version"]),
    ("GPL", ["gpl-grant"]),
    ("ISC", ["isc-grant"]),
    ("MIT-0", ["mit-no-attribution"]),
    ("0BSD", ["0bsd-grant"]),
    ("LGPL", ["lgpl-title"]),
    ("AGPL", ["agpl-title"]),
    ("GPL", ["gpl-title"]),
    ("MPL", ["mpl-notice"]),
    ("EPL", ["epl-notice"]),
    ("EUPL", ["eupl-notice"]),
    ("CDDL", ["cddl-notice"]),
    ("BSL", ["boost-name"]),
    ("Zlib", ["zlib-grant"]),
    ("Artistic", ["artistic-name"]),
    ("WTFPL", ["wtfpl-name"]),
    ("PostgreSQL", ["postgresql-grant"]),
    ("PSF", ["psf-name"]),
    ("OFL", ["ofl-name"]),
    ("MS-PL", ["ms-pl-name"]),
    ("CC0", ["cc0-name"]),
    ("Apache", ["apache-use"]),
    ("Apache", ["apache-name"]),
    ("GPL", ["gpl-name"]),
    ("MIT", ["mit-name"]),
    ("CC-BY", ["cc-by"]),
    ("CC-BY-SA", ["cc-by-sa"]),
    ("CC-BY-NC", ["cc-by-nc"]),
    ("CC-BY-ND", ["cc-by-nd"]),
    ("CC-BY-NC-SA", ["cc-by-nc-sa"]),
    ("public domain", ["public-domain"]),
    ("all rights reserved", ["reserved"]),
]

FOUND = "licences array<string>, sentence_ids array<string>"
WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")
NUMBER = re.compile(r"\d+(?:\.\d+)*")
BLANK_LINE = re.compile(r"\n[^\w\n]*\n")
#: What may stand between two sentences.
EDGE = re.compile(r"[.;:!?,()\"\r\n]|\s-\s|\Z")
TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() -]+)")
#: What ends a sentence for certain; long wordings hold some, short ones must not go on past it.
STOP = re.compile(r"[.:!?]\s")
SHORT, LONGEST_NAME = 4, 12


def plain(text: str) -> list[str]:
    return re.findall(r"\d+(?:\.\d+)*|[^\W\d_]+|[#*]", text.lower())


class Sentences:
    """The table of known sentences, by their first two words."""

    def __init__(self) -> None:
        self.starts: dict[tuple[str, str], list[tuple[str, list[str]]]] = {}
        for name, wordings in SENTENCES.items():
            for words in map(plain, wordings):
                self.starts.setdefault(tuple(words[:2]), []).append((name, words))
        for known in self.starts.values():
            known.sort(key=lambda x: -len(x[1]))
        heads = sorted({a if b in "#*" else rf"{a}[\W_]*{b}\b" for a, b in self.starts}, key=len, reverse=True)
        #: Where a known sentence may start.
        self.head = re.compile(rf"(?:\A|[\r\n.;:!?,(\"]|\s-\s)[^\w\r\n]*({'|'.join(heads)})", re.IGNORECASE)
        self.reach = max(len(words) for known in self.starts.values() for _, words in known) + 2 * LONGEST_NAME

    def find(self, text: str) -> list[tuple[str, str]]:
        """Identifier and first number of each known sentence, in order."""
        found, at = [], 0
        while hit := self.head.search(text, at):
            at = hit.end(1)
            words, ends = self.words_from(text, hit.start(1))
            second = words[1] if len(words) > 1 else ""
            known = [x for b in (second, "#", "*") for x in self.starts.get((words[0], b), ())]
            for name, wording in known:
                size = fits(wording, words, ends)
                if size and not (size <= SHORT and STOP.search(text, hit.start(1), ends[size - 1][0])):
                    found.append((name, next((w for w, k in zip(words[:size], wording) if k == "#"), "")))
                    at = max(at, ends[size - 1][0])
                    break
        return found

    def words_from(self, text: str, start: int) -> tuple[list[str], list[tuple[int, bool]]]:
        """The words of a paragraph from ``start``, and where each ends and whether a sentence may end there."""
        words, spans = [], []
        for word in WORD.finditer(text, start):
            if spans and BLANK_LINE.search(text, spans[-1][1], word.start()) or len(words) == self.reach:
                break
            words.append(word[0].lower())
            spans.append(word.span())
        after = [s[0] for s in spans[1:]] + [min(len(text), spans[-1][1] + 20)]
        last = len(spans) - 1
        ends = [(s[1], k == last and len(words) < self.reach or bool(EDGE.search(text[s[1] : a] + "x"))) for k, (s, a) in enumerate(zip(spans, after))]
        return words, ends


def fits(wording: list[str], words: list[str], ends: list[tuple[int, bool]], k: int = 0, at: int = 0) -> int:
    """How many words a known sentence takes from the start of ``words``; 0 if it is another one."""
    while k < len(wording):
        if at >= len(words):
            return 0
        if wording[k] == "*":
            tries = (fits(wording, words, ends, k + 1, at + n) for n in range(1, LONGEST_NAME + 1))
            return next((size for size in tries if size), 0)
        if wording[k] != words[at] and not (wording[k] == "#" and NUMBER.fullmatch(words[at])):
            return 0
        k, at = k + 1, at + 1
    return at if ends[at - 1][1] else 0


def match_rules(found: list[tuple[str, str]]) -> list[str]:
    """The licences that the rules find in a sequence of sentences; the first rule that fits at a place counts."""
    names, at = [], 0
    while at < len(found):
        ids = [name for name, _ in found[at:]]
        licence, size = next(((n, len(rule)) for n, rule in RULES if ids[: len(rule)] == rule), (None, 1))
        if licence:
            version = next((v for _, v in found[at : at + size] if v), "")
            names.append(f"{licence}-{version}" if version else licence)
        at += size
    return names


def recognise(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    sentences = Sentences()
    for column in columns:
        licences, ids = [], []
        for text in column.to_pylist():
            found = sentences.find(text or "")
            tags = [part for tag in TAG.findall(text or "") for part in re.findall(r"[\w.+-]+", tag) if part not in ("AND", "OR", "WITH")]
            licences.append(list(dict.fromkeys(match_rules(found) + tags)))
            ids.append([name for name, _ in found])
        kind = pa.list_(pa.string())
        yield pa.StructArray.from_arrays([pa.array(licences, kind), pa.array(ids, kind)], names=["licences", "sentence_ids"])


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``licences``, in order and each once, and the ``sentence_ids`` that name them.

    Both are empty for null and empty texts and where no known sentence
    occurs; columns of these names are replaced.
    """
    found = docs.withColumn("_found", arrow_udf(recognise, FOUND, ArrowUDFType.SCALAR_ITER)(text))
    return found.withColumns({c: F.col("_found")[c] for c in ("licences", "sentence_ids")}).drop("_found")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document's whole text names, and the sentences that say so."""
    return find_licences(read(spark, root, "documents").select("doc_id", "text")).drop("text")

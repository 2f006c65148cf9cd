"""Licences in made-up texts around real notices."""

import textwrap

from coachline.llm import licences


def notice(*names):
    return "\n".join(licences.SENTENCES[n][0].replace("#", "2.0").replace("*", "the copyright holder") + "." for n in names)


def wrapped(mark, *names):
    """A notice as files hold it: lines of 70 characters behind a comment mark, blank ones between sentences."""
    lines = [textwrap.wrap(licences.SENTENCES[n][0].replace("#", "3").replace("*", "Example Corporation, Inc.") + ".", 70) + [""] for n in names]
    return "\n".join(mark + line for sentence in lines for line in sentence)


CASES = [
    (wrapped("", "mit-grant", "mit-notice"), ["MIT"]),
    (wrapped(" * ", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ["BSD-3-Clause"]),
    (wrapped("# ", "isc-grant"), ["ISC"]),
    (wrapped("// ", "gpl-grant", "gnu-version").replace("\n", "\r\n"), ["GPL-3"]),
    ("A heading\nReleased under the\nMIT License\nand more", ["MIT"]),
    ("School: MIT. License: none. All rights\n\nreserved", []),
    (None, []),
    ("", []),
    ("A licence is needed. No rights!", []),
    ("Some text.\nReleased under the MIT  license.\nMore.", ["MIT"]),
    ("LICENSED UNDER CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all rights reserved"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3"]),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    ('Licensed under the Apache License, Version 2.0 (the "License");\n you may not use this file except in compliance '
     "with the License.\nYou may obtain a copy of the License at\n\n http://example.org", ["Apache-2.0"]),
    ("The MIT License\n\nx\n" + notice("mit-grant", "mit-notice"), ["MIT"]),
    (notice("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ["BSD-3-Clause"]),
    (notice("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-2-Clause"]),
    (notice("bsd-source", "reserved", "reserved"), ["all rights reserved"]),
    ("so it goes. " * 50_000 + "All rights reserved", ["all rights reserved"]),
]


#: Notices as they stand at the top of files.
NOTICES = {
    "GPL-2": "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version.",
    "GPL-3": "    This program is free software: you can redistribute it and/or modify\n    it under the terms of the GNU General Public License as published by\n    the Free Software Foundation, either version 3 of the License, or\n    (at your option) any later version.",
    "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
    "Apache-2.0": "                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are\nmet:\n\n   * Redistributions of source code must retain the above copyright\nnotice, this list of conditions and the following disclaimer.\n   * Redistributions in binary form must reproduce the above\ncopyright notice, this list of conditions and the following disclaimer\nin the documentation and/or other materials provided with the\ndistribution.\n   * Neither the name of Example Inc. nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0\nwhich is available at",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.\n(See accompanying file",
    "Zlib": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:",
    "CC0-1.0": "CC0 1.0 Universal\n\nStatement of Purpose",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted.",
    "OFL-1.1": "This Font Software is licensed under the SIL Open Font License, Version 1.1.\nThis license is copied below",
    "PostgreSQL": "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that",
    "MIT": "MIT License\n\nCopyright (c) 2020 Example\n\nSome words.",
    "public domain": "This is free and unencumbered software released into the public domain.",
    "GPL-2.0-only": "// SPDX-License-Identifier: GPL-2.0-only\nint main() {}",
}
CASES += [(text, [name]) for name, text in NOTICES.items()]
CASES += [("# SPDX-License-Identifier: (MIT OR Apache-2.0)", ["MIT", "Apache-2.0"]), ("He has a license - version 7, and GNU is not Unix.", [])]


def test_cases(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in enumerate(CASES)], "n int, text string, licences string")
    got = licences.find_licences(docs)
    assert {r.n: r.licences for r in got.collect()} == {k: want for k, (_, want) in enumerate(CASES)}


def test_documents_of_the_table(spark, sf001):
    got = {r.doc_id: r.licences for r in licences.document_licences(spark, sf001).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for line, name in (("Released under the MIT License.", "MIT"), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0")):
        assert {k for k, t in texts.items() if line in t.split("\n")} == {k for k, found in got.items() if name in found}

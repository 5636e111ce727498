"""Recognition of known licence texts and notices by canonical digests.

A text's canonical form has no case, punctuation or copyright statements, and
one spelling per word.  Whole texts, and each of their lines and paragraphs, are
looked up by the digest of that form in a table of known licences: the standard
texts in the folder ``licence_texts``, short licences, file headers and notices.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.words import slices
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

#: Words that licence texts spell in two ways, and the spelling kept.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact", "authorisation": "authorization",
    "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled", "capitalisations": "capitalizations", "catalogue": "catalog",
    "categorise": "categorize", "centre": "center", "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill",
    "fulfilment": "fulfillment", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licenced": "licensed", "maximise": "maximize", "modelled": "modeled", "modelling": "modeling", "offence": "offense",
    "optimise": "optimize", "organisation": "organization", "organise": "organize", "owner": "holder", "practise": "practice",
    "programme": "program", "realise": "realize", "recognise": "recognize", "signalling": "signaling", "utilisation": "utilization",
    "whilst": "while", "wilful": "willful", "https": "http",
}
WORDS = re.compile(r"[^\W_]+")

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: (licence, text): full licence texts, and the short notices that stand for one.
KNOWN = (
    ("MIT", MIT), ("MIT", "MIT License\n" + MIT), ("MIT", "The MIT License (MIT)\n" + MIT), ("ISC", ISC), ("ISC", "ISC License\n" + ISC),
    ("BSD-2-Clause", BSD_START + BSD_END), ("BSD-2-Clause", "BSD 2-Clause License\n" + BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_THIRD + BSD_END), ("BSD-3-Clause", "BSD 3-Clause License\n" + BSD_START + BSD_THIRD + BSD_END),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."), ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."), ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."), ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."), ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)

APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    "http://www.apache.org/licenses/LICENSE-2.0",
    'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
)
FOUNDATION_HEADER = (
    'Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    *APACHE_HEADER[1:],
)
MPL_HEADER = ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",)


def gnu_headers() -> Iterator[tuple[str, tuple[str, ...]]]:
    """(licence, paragraphs) of the file headers that the GNU licences recommend."""
    for short, name, versions in (("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3"))):
        for version in versions:
            for thing in ("program", "library", "file", "software"):
                for terms in (f"either version {version} of the License, or (at your option) any later version.", f"version {version} of the License.", f"version {version}."):
                    yield f"{short}-{version if '.' in version else version + '.0'}", (
                        f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, {terms}",
                        f"This {thing} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public License for more details.",
                        f"You should have received a copy of the GNU {name} Public License along with this {thing}. If not, see <https://www.gnu.org/licenses/>.")


def known_texts() -> Iterator[tuple[str, str]]:
    """(licence, text) of everything that is recognised; of headers also their first paragraphs alone."""
    yield from KNOWN
    for name, header in (("Apache-2.0", APACHE_HEADER), ("Apache-2.0", FOUNDATION_HEADER), ("MPL-2.0", MPL_HEADER), *gnu_headers()):
        yield from ((name, " ".join(header[:n])) for n in range(1, len(header) + 1))
    for file in files("macropanel.llm").joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt").split("_")[0], file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        # Line breaks may have become spaces, and what follows the terms is often left out.
        for part in {text, terms, terms + end}:
            yield from ((name, part), (name, " ".join(part.split())))


#: First words of licences and notices: where one begins, a copyright holder's name before it ends.
STARTS = (*(text for _, text in KNOWN), APACHE_HEADER[0], FOUNDATION_HEADER[0], *MPL_HEADER, *(header[0] for _, header in gnu_headers()), "Everyone is permitted to copy")
OPENINGS = "|".join(sorted({r"[\W_]+".join(WORDS.findall(text)[:3]) for text in STARTS}))
#: A copyright mark: at a line's start by itself, inside a line or in small letters only with a year or sign.
MARK = r"""(?:^[\W_]*(?:(?-i:Copyright|COPYRIGHT)\b(?!\W+(?:also\b|notice|holder|owner|law|licen[sc]e|interest|and\b|or\b|in\b|on\b|to\b|(?-i:the)\b|protection|treaty|permission|statement|disclaimer))
        |(?-i:copyright)\s+(?=\(c\)|©|by\b|.{0,80}?\b(?:19|20)[0-9]{2}\b)|©|\(c\)\s+(?:[0-9]{4}|(?-i:[A-Z])[\w.'&-]*,?(?:\s+(?-i:[A-Z])[\w.'&-]*,?)*\s*$))
    |(?:\bcopyright\s*(?:\(c\)|©)?|©|\(c\))\s*[\[{<(]?(?:[0-9]{4}|yyyy|year)\b)"""
#: Its holder: up to a known text, to a sentence's end that more than a few words follow, or to the line's end.
HOLDER = rf"""(?:.{{0,200}}?(?:(?=\b(?:{OPENINGS})\b)|(?<!\b[A-Z])(?<!\bInc)(?<!\bLtd)(?<!\bCo)(?<!\bCorp)\.(?=\s+(?:\S+\s+){{7}})|\.(?=\s+(?:\S+\s+){{15}})|$))?"""
SIGNS = re.compile(r"copyright|©|\(c\)|all rights reserved", re.IGNORECASE)
COPYRIGHT = re.compile(rf"{MARK}{HOLDER}(?:[\W_]*all\ rights\ reserved\b)?|^[\W_]*all\ rights\ reserved[\W_]*$", re.IGNORECASE | re.VERBOSE)


def canonical_parts(line: str) -> list[str]:
    """Canonical forms of what stands before, between and after a line's copyright statements."""
    parts = (" ".join([SPELLINGS.get(word, word) for word in WORDS.findall(part.lower())]) for part in (COPYRIGHT.split(line) if SIGNS.search(line) else [line]))
    return [x for x in parts if x]


def digest(canonical: str) -> bytes:
    return hashlib.blake2b(canonical.encode("utf-8", "surrogatepass"), digest_size=16).digest()


def text_digests(text: str) -> tuple[bytes | None, list[bytes]]:
    """Digest of the whole text's canonical form (none if it has no words) and of each distinct line's and paragraph's."""
    lines = [canonical_parts(line) for line in text.splitlines()]
    parts = [part for line in lines for part in line]
    paragraphs = [" ".join(part for line in run for part in line) for filled, run in groupby(lines, bool) if filled]
    return digest(" ".join(parts)) if parts else None, list({digest(x): None for x in (*parts, *paragraphs)})


def known_licences(spark: SparkSession) -> DataFrame:
    rows = {text_digests(text)[0]: name for name, text in known_texts()}
    return spark.createDataFrame([(bytearray(d), name) for d, name in rows.items()], "digest binary, licence string")


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``digest`` of the whole text (hex), its ``licence`` if
    known, and ``notices``: licences whose whole known text is one of its lines or paragraphs.

    Null and empty texts, and those of copyright statements only, have no digest and
    match nothing; ids that repeat share their notices; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "licences")
    known = known_licences(docs.sparkSession) if known is None else known.dropDuplicates(["digest"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = [text_digests(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([f[0] for f in found], pa.binary()),
                                                  pa.array([f[1] for f in found], pa.list_(pa.binary()))], ["id", "digest", "lines"])

    given = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    digests = scratch.keep(given.mapInArrow(scan, f"id {kind}, digest binary, lines array<binary>"), "digests")
    notices = (digests.select("id", F.explode("lines").alias("digest")).join(known, "digest")
               .groupBy(F.col("id").alias("of")).agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    return (digests.select("id", "digest").join(known, "digest", "left").join(notices, F.col("id") == F.col("of"), "left")
            .select(F.col("id").alias(id_column), F.lower(F.hex("digest")).alias("digest"), "licence",
                    F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence of every document that is a licence text, and the licence notices inside the others."""
    return scan_licences(read_table(spark, root, "documents"))

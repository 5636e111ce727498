"""Licence digests: spelling, case and copyright lines don't matter, other words do."""

from __future__ import annotations

import re
import textwrap
from importlib.resources import files

from macropanel.llm.licences import APACHE_HEADER, ISC, MIT, scan_licences


def test_known_texts_and_notices_are_found(documents):
    texts = [
        "Copyright (c) 2020 Some Body\n\n" + MIT.upper().replace(",", " ,"), ISC.replace("software", "program", 1),
        "A story.\nreleased under the MIT licence\nThe end.", None, "", "Copyright 1999 Nobody", "MIT License\n(c) 2001 A\n" + MIT, MIT + " Also pay me.",
    ]
    got = {r.doc_id: r for r in scan_licences(documents(texts)).collect()}
    assert [got[i].licence for i in range(len(texts))] == ["MIT", None, None, None, None, None, "MIT", None]
    assert [got[i].notices for i in range(2, 6)] == [["MIT"], [], [], []]
    assert got[0].digest and got[3].digest is None and got[5].digest is None


def test_repeated_ids_and_empty_table(documents):
    docs = documents(["Licensed under CC BY 4.0.", "other"], ids=[4, 4])
    assert [r.notices for r in scan_licences(docs).collect()] == [["CC-BY-4.0"]] * 2
    assert scan_licences(docs.limit(0)).count() == 0


def test_standard_texts_are_found_however_their_lines_break(documents):
    names, texts = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"], []
    for name in names:
        text = files("macropanel.llm").joinpath("licence_texts", f"{name}.txt").read_text("utf-8")
        wrap = lambda part: part if re.search(r"opyright \(", part) else textwrap.fill(" ".join(part.split()), 97, break_on_hyphens=False)
        texts += [text, " ".join(text.split()), "\n\n".join(map(wrap, re.split(r"\n\s*\n", text)))]
    got = {r.doc_id: r.licence for r in scan_licences(documents(texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [name for name in names for _ in range(3)]


def test_file_headers_are_notices(documents):
    """The files and holders are made up for the test."""
    apache = "\n#\n".join("\n".join(f"# {line}" for line in textwrap.wrap(part, 70)) for part in APACHE_HEADER)
    gnu = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 */
int main;"""
    got = {r.doc_id: r.notices for r in scan_licences(documents([f"# Copyright 2020 A B\n#\n{apache}\nimport os", gnu])).collect()}
    assert got == {0: ["Apache-2.0"], 1: ["GPL-2.0"]}


def test_only_the_copyright_statement_is_left_out_of_a_line(documents):
    """The holders are made up for the test."""
    line = " ".join(MIT.split())
    texts = [f"Copyright (c) 2020 A B {line}", f"MIT License Copyright (c) 2020 A B {line}", "Copyright 2020 A B. Licensed under the MIT License.\nA story.",
             "Copyright 2020 Ann Bee. This story has more words than any holder's name could have."]
    got = {r.doc_id: r for r in scan_licences(documents(texts)).collect()}
    assert [got[i].licence for i in range(4)] == ["MIT", "MIT", None, None]
    assert got[2].notices == ["MIT"] and got[3].digest

"""Spans of personal data against plain regular expressions.  All values are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from macropanel.llm.personal_data import find_personal_data, spell, without_personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text: str) -> str:
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


TEXTS = [
    None, "", "é\U0001f600 a.b+c@mail.example.com, x@y.zz%q@r.st a@b.c@d.e @@ a@b", "a@b.c_d@e.f a@b.c..d@e.f",
    "1.2.3.4 300.1.1.1 1.2.3.4.5.6.7.8 001.02.3.255 9.9.9 1.2.3.4.5 .1.2.3.256", "4111 1111 1111 1111 and 4111-1111-1111-1112 and 4 4111111111111111",
    "41111111111111111111 4111111111111111 4111  1111 1111 1111", "+1 (988) 555-2485 +1 22 +49 30 1234567890123456 ++44 20 7946 0958.",
    "4111111111111111+1 202 555 0143 7 5.5.5.5-4111111111111111", "1" * 900 + " " + "1 " * 2_000 + "1." * 4_000 + " 4111111111111111" * 300, "a" * 2_000_000, "1" * 2_000_000 + "@",
]


def test_spans_equal_plain_expressions(documents):
    docs = documents(TEXTS)
    got = {r.doc_id: r.spans for r in find_personal_data(docs).select("row.doc_id", spell(F.col("spans")).alias("spans")).collect()}
    assert got == {i: expected(t or "") if len(t or "") < 100_000 else "" for i, t in enumerate(TEXTS)}
    clean = {r.doc_id: r.text for r in without_personal_data(docs.withColumn("spans", F.lit(1))).collect()}
    assert clean[0] is None and clean[3].startswith("[email]") and clean[7].startswith("[phone] ")
    assert without_personal_data(docs.limit(0)).count() == 0


def test_a_name_that_stands_for_an_address_goes(documents):
    fill = ["report", "meeting", "budget", "harvest", "garden", "window"]
    texts = [f"The {w} was sent by Zorblat kim@corp.example.com after the {w} closed" for w in fill]
    texts += [f"Nobody but Zorblat knows the {w}" for w in fill[:2]] + [f"the plain {w} number {i} was sent after" for i, w in enumerate(fill * 80)]
    texts += ["A copied note by Quimby jo@corp.example.com stays"] * 9
    rows = {r.doc_id: r.text for r in without_personal_data(documents(texts)).collect()}
    assert rows[0] == "The report was sent by [term] [email] after the report closed"
    assert rows[6] == "Nobody but [term] knows the report"
    assert all(rows[i] == texts[i] for i in range(8, 8 + 480))
    assert rows[len(texts) - 1] == "A copied note by Quimby [email] stays"


def test_a_name_far_from_the_address_goes(documents):
    fill = ["report", "meeting", "budget", "harvest", "garden", "window"]
    far = " and then the plain text went on" * 4
    texts = [f"Zorblat wrote{far} of the {w} to kim@corp.example.com about the {w} again" for w in fill]
    texts += [f"the plain {w} number {i} went on and then wrote of text to about again" for i, w in enumerate(fill * 80)]
    rows = {r.doc_id: r.text for r in without_personal_data(documents(texts)).collect()}
    assert rows[0] == texts[0].replace("Zorblat", "[term]").replace("kim@corp.example.com", "[email]")
    assert all(rows[i] == texts[i] for i in range(6, len(texts)))


def test_a_name_beside_a_frequent_address_goes_in_tables_of_any_size(documents):
    fill = ["report", "meeting", "budget", "harvest", "garden", "window"]
    for times in (1, 20):
        texts = [f"The {w} {'x' * i} was sent by Zorblat kim@corp.example.com after the {w} closed" for i, w in enumerate(fill * times)]
        texts += [f"The plain {w} {'y' * i} was sent after" for i, w in enumerate(fill * 2 * times)]
        rows = {r.doc_id: r.text for r in without_personal_data(documents(texts)).collect()}
        assert rows[0] == "The report  was sent by [term] [email] after the report closed"
        assert all(rows[i] == texts[i] for i in range(6 * times, len(texts)))

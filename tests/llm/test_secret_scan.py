"""Secret scans against plain regular expressions, and reruns over a kept ledger.  All credentials are made up for the tests."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from macropanel.llm.secret_scan import RULES, find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def expected(text: str | None) -> list:
    text = text or ""
    out = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    out += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    out += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(out)]


def corpus() -> list:
    rng = random.Random(4)
    parts = ["token=", "Token : '", "API_KEY=", "apikey\"=", "secret", "passwd:", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "ſecret=", "toKen=",
             "a.b-c_d=e/f+g", " ", "\n", "x", "=", "token=token:", "abcdefghijklmnop", "漢字"]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 30))) for _ in range(600)] + [None, "", " ", "token=" + "a" * 300_000]


def test_findings_equal_plain_search(documents):
    texts = corpus()
    texts += texts[:50] + ["token=made-up-secret-1"] * 40
    base = {"assign", "access", "hex"}
    got = {r.doc_id: [tuple(s) for s in r.secrets if s.kind in base] for r in find_secrets(documents(texts), path_column="doc_id").collect()}
    assert len(got) == len(texts)
    assert all(got[i] == expected(t) for i, t in enumerate(texts))


def test_other_kinds(documents):
    key = "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n"
    texts = [f"see {key}", "postgres://me:made-up@db/x", "https://example.com/a:b@c", "BEGIN PRIVATE KEY"]
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(documents(texts), path_column="doc_id").collect()}
    assert got == {0: [("private_key", 4, 4 + len(key))], 1: [("url_login", 0, 22)], 2: [], 3: []}


def test_ledger_scans_each_text_once_per_rule(spark, documents, scratch):
    ledger = str(scratch / "secret-ledger")
    rows = lambda: sorted((bytes(r.blob), sorted(v.split(":")[0] for v in r.rules)) for r in spark.read.parquet(ledger).collect())
    first = find_secrets(documents(["token=abcdefghijkl", "plain", "plain"]), ledger, RULES[:2], "doc_id").collect()
    assert len(rows()) == 2 and {tuple(v) for _, v in rows()} == {("access", "assign")}
    files = documents(["plain", "token=abcdefghijkl", "new 0123456789abcdef", None])
    assert find_secrets(files, ledger, RULES[:2], "doc_id").count() == 4
    assert len(rows()) == 4  # the new text and the empty one
    both = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(files, ledger, RULES[:3], "doc_id").collect()}
    assert [v for _, v in rows()].count(["hex"]) == 4  # each known text is scanned with the new rule alone
    assert both == {0: [], 1: [("assign", 0, 18)], 2: [("hex", 4, 20)], 3: []}
    assert sorted(r.doc_id for r in first if r.secrets) == [0]
    stricter = [replace(RULES[0], least=20)]
    assert all(not r.secrets for r in find_secrets(files, ledger, stricter, "doc_id").collect())


def test_odd_tables(spark, documents):
    docs = documents(["secret: abcdefghijklmnop"])
    assert find_secrets(docs.limit(0), path_column="doc_id").count() == 0
    odd = spark.createDataFrame([(None, "secret: abcdefghijklmnop", 1, "x"), (None, "secret: abcdefghijklmnop", 1, "x"), ("p", None, 2, "y")],
                                "path string, text string, blob int, secrets string")
    got = find_secrets(odd)
    assert got.columns == ["path", "secrets"]
    assert sorted((r.path or "", len(r.secrets)) for r in got.collect()) == [("", 1), ("", 1), ("p", 0)]

"""Periodic runs and collapsed texts against a direct search of every period."""

from __future__ import annotations

import random

from macropanel.llm.periodic_runs import collapse_runs


def expected(text: str | None) -> tuple[list, str]:
    words = (text or "").split()
    n, runs = len(words), {}
    for q in range(1, n // 3 + 1):
        at = 0
        while at < n - q:
            end = at
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(24, 3 * q):
                runs.setdefault((at, end + q), q)  # a longer period of the same stretch isn't its smallest
            at = end + 1
    gone = {i for (s, e), q in runs.items() for i in range(s + q, e)}
    return sorted((s, e - s, q) for (s, e), q in runs.items()), " ".join(w for i, w in enumerate(words) if i not in gone)


def corpus() -> list:
    """Random words over small and large vocabularies, with periodic stretches of many periods, some broken or side by side."""
    rng = random.Random(9)
    texts: list = []
    for _ in range(400):
        words: list = []
        for _ in range(rng.randrange(1, 5)):
            words += rng.choices([f"w{i}" for i in range(rng.choice([2, 3, 500]))], k=rng.randrange(40))
            unit = rng.choices(["a", "b", "é", "d"], k=rng.choice([1, 2, 3, 5, 7, 8, 9, 15, 16, 17, 31, 40, 64]))
            times = rng.uniform(2, 6)
            words += (unit * 7)[:int(len(unit) * times)]
            if rng.random() < 0.3 and words:
                words[rng.randrange(len(words))] = "x"
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + [None, "", "  ", "same " * 1500, "same " * 24, "same " * 23, "a b " * 700 + "a", "a b c " * 8, texts[0], "plain text"]


def test_runs_equal_direct_search(documents):
    texts = corpus()
    got = {r.doc_id: r for r in collapse_runs(documents(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        runs, kept = expected(text)
        assert [(r.start, r.length, r.period) for r in got[i].runs] == runs, i
        assert got[i].kept_text == kept, i


def test_odd_tables(spark, documents):
    assert collapse_runs(documents(["a"]).limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "la " * 30, 1, "x"), (None, "la " * 30, 1, "x"), (1, "la " * 30, 2, "y"), (1, None, 2, "y")],
                                "doc_id int, text string, period int, runs string")
    got = collapse_runs(odd)
    assert got.columns == ["doc_id", "runs", "kept_text"]
    assert sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.kept_text) for r in got.collect()) == [
        (0, [(0, 30, 1)], "la"), (0, [(0, 30, 1)], "la"), (1, [], ""), (1, [(0, 30, 1)], "la")]

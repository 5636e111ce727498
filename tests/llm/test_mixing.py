"""Source mixing: targets by repeated resharing, budgets met, reruns equal."""

from __future__ import annotations

from collections import defaultdict

from macropanel.llm.mixing import mix_sources, mixed_documents


def expected_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, target = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= 2 * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_each_source_meets_its_target(documents):
    texts = [("w " * (1 + i * 37 % 50), f"s{i % 7}") for i in range(400)]
    texts += [("hot word " * 30, "s1")] * 200 + [(None, "s2"), ("", None), ("a b\x0bc", None), ("", "void"), ("long " * 30_000, "s3")]
    docs = documents(texts)
    rows = mix_sources(docs).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size = len((texts[r.row.doc_id][0] or "").split())
        assert r.size == size and 0 <= r.taken <= 2 * size
        sizes[r.source] += size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(rows) == len(texts)
    want = expected_targets(sizes)
    for s in sizes:
        assert abs(target[s] - want[s]) < 1e-6 and abs(taken[s] - want[s]) <= 1
    again = {r.row.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()}
    assert again == {r.row.doc_id: r.taken for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())


def test_repeated_ids_and_empty_tables(documents):
    docs = documents(["one two three"] * 90 + ["four"], ids=[5] * 90 + [6])
    assert sum(r.taken for r in mix_sources(docs).collect()) in range(315, 410)
    assert mix_sources(docs.limit(0)).count() == 0

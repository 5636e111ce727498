"""Connected components against a union-find over random links."""

from __future__ import annotations

import random

from macropanel.llm.components import connected_components
from macropanel.session import Scratch


def test_components_equal_union_find(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 180)] + [(rng.randrange(1000), rng.randrange(1000)) for _ in range(400)]
    links += [(2000, 2000 + i) for i in range(1, 50)] + [(7, 7)]
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        if a != b:
            parent[max(root(a), root(b))] = min(root(a), root(b))
    for links_per_task in (100, 250_000):
        table = spark.createDataFrame(links, "a long, b long").repartition(7)
        got = connected_components(table, Scratch(spark, "test"), links_per_task=links_per_task).collect()
        assert len(got) == len({r.node for r in got})
        assert {r.node: r.component for r in got} == {x: root(x) for x in list(parent)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), Scratch(spark, "test")).count() == 0

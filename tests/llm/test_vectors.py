"""Vector operators against brute force on small tables with odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from macropanel.llm.near_vectors import Links, block_pairs, cover_tree, near_duplicate_vectors
from macropanel.llm.top_products import top_products


def table(spark, seed=3, n=700):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 16))
    rows = [centres[i % 12] + rng.normal(size=16) * (0.2 if i % 3 else 1.5) for i in range(n)]
    rows += [rows[5]] * 40 + [rows[7] * 3, np.zeros(16)]
    values = [v.astype("f4").tolist() for v in rows]
    values += [None, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0], [1.0, 2.1]]
    data = [(i, v, i) for i, v in enumerate(values)]
    return data, spark.createDataFrame(data, "vec_id long, embedding array<float>, label int").repartition(5)


def good(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


def test_near_duplicates_equal_brute_force(spark):
    data, vectors = table(spark)
    unit = {i: np.array(v, "f8") / np.linalg.norm(np.array(v, "f8")) for i, v, _ in data if good(v) and any(v)}
    near = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    got = {r.vec_id: r for r in near_duplicate_vectors(vectors).collect()}
    assert len(got) == len(data)
    for i, *_ in data:
        reached, todo = {i}, [i]
        while todo:
            for j in near.get(todo.pop(), ()):
                if j not in reached:
                    reached.add(j)
                    todo.append(j)
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(near.get(i, ())), min(reached), min(reached) == i), i


def test_loosely_related_vectors_are_not_compared_pair_by_pair(monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(600, 64)) + 1.3  # cosines around 0.6
    vectors[7] = vectors[3] * 2
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    place, nodes, top = cover_tree(units)
    tree = {"ids": place, "weights": np.ones(600), "vectors": units[place], "nodes": nodes, "top": top}
    looked_at = []
    step = Links._step
    monkeypatch.setattr(Links, "_step", lambda links, i, j: looked_at.append(len(i)) or step(links, i, j))
    links = Links(tree, tree, 0.9)
    links.walk()
    assert links.weight[0].tolist() == (units[place] @ units[place].T >= 0.9).sum(1).tolist()
    assert sum(looked_at) < 2 * len(units)


def test_top_products_equal_brute_force(spark):
    data, vectors = table(spark)
    whole = {i: np.floor(256 * np.array(v, "f8")).astype(np.int64) for i, v, _ in data if good(v)}
    got: dict = {}
    for r in top_products(vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    asked = [i for i in whole if i % 50 == 0]
    assert sorted(got) == asked
    for i in asked:
        best = sorted(((-int(whole[i] @ v), j) for j, v in whole.items() if j != i and len(v) == len(whole[i])))[:5]
        assert got[i] == {k: (j, -s) for k, (s, j) in enumerate(best, 1)}


def test_repeated_rows_each_get_their_result(spark):
    _, vectors = table(spark, n=20)
    want = sorted((r.vec_id, r.component_id) for r in near_duplicate_vectors(vectors).collect())
    rows = near_duplicate_vectors(vectors.union(vectors)).collect()
    assert sorted((r.vec_id, r.component_id) for r in rows) == sorted(want * 2)
    assert all(r.n_links % 2 == 1 or r.n_links == 0 for r in rows)


def test_empty_tables(spark):
    _, vectors = table(spark, n=20)
    assert near_duplicate_vectors(vectors.limit(0)).count() == 0
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_pairs_of_blocks_are_read_in_place(spark):
    trees = spark.createDataFrame([(n, n % 2, bytes(8)) for n in range(9)], "block long, dim int, vectors binary").repartition(3)
    pairs = block_pairs(trees)
    want = {(a, b) for a in range(9) for b in range(a, 9) if (b - a) % 2 == 0}
    found = [(r.one.block, r.two.block) for r in pairs.collect()]
    assert len(found) == len(want) and set(found) == want
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "CartesianProduct" in plan and "SortMergeJoin" not in plan  # a keyed join would copy each tree once per partner

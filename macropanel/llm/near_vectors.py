"""Near duplicates among vectors: exact pairs over a cosine threshold by cover trees.

Vectors are scaled to length one, where a cosine threshold is a distance.
Equal vectors count as one with a weight.  Each block of vectors gets nested
levels of centres with halving radii: a level's centres are farther apart than
its radius and cover every vector within it.  Two trees are walked together
from the coarsest level down.  A pair of nodes whose centres are farther apart
than both covering radii and the threshold allow is dropped; a pair that is
wholly within the threshold is linked without looking at its members; only the
rest is compared vector by vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.components import connected_components
from macropanel.llm.vector_blocks import matrix, pack_blocks, usable
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

BLOCK_ROWS = 4096
# Wider nodes tell nothing apart: two of radius 1 reach each other anywhere on the unit sphere.
RADII = (0.5, 0.25, 0.125)
SLACK = 1e-7
PAIRS = 1 << 16
MOST_EDGES = 1 << 20
NODE = np.dtype([("centre", "<i4"), ("low", "<i4"), ("high", "<i4"), ("first", "<i4"), ("last", "<i4"), ("reach", "<f8")])


def cover_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(order of the rows, nodes, number of top nodes) of a tree over unit vectors.

    A node covers rows low:high of the new order, all within ``reach`` of its
    centre; its children are the nodes first:last, with half the radius.
    """
    nodes: list[list] = []
    order: list[np.ndarray] = []
    placed = 0

    def split(rows: np.ndarray, radius: float) -> list[np.ndarray]:
        own = vectors[rows]
        free, groups = np.ones(len(rows), bool), []
        for at in range(0, len(rows), 512):
            near = own[at:at + 512] @ own.T >= 1 - radius * radius / 2
            for i in range(len(near)):
                if free[at + i]:
                    near[i, at + i] = True
                    taken = np.flatnonzero(near[i] & free)
                    free[taken] = False
                    groups.append(np.concatenate(([rows[at + i]], rows[taken[taken != at + i]])))
        return groups

    waiting = [(-1, np.arange(len(vectors)), 0)]
    top = 0
    while waiting:
        parent, rows, level = waiting.pop()
        groups = split(rows, RADII[level])
        first = len(nodes)
        low = placed if parent < 0 else nodes[parent][1]
        for group in groups:
            gap = 1 - vectors[group[1:]] @ vectors[group[0]]
            reach = float(np.sqrt(max(2 * gap.max(initial=0), 0)))
            nodes.append([int(group[0]), low, low + len(group), 0, 0, reach])
            if reach > RADII[-1] and level + 1 < len(RADII):
                waiting.append((len(nodes) - 1, group, level + 1))
            order.append((low, level, group))
            low += len(group)
        if parent < 0:
            top = len(groups)
        else:
            nodes[parent][3:5] = first, first + len(groups)
    place = np.empty(len(vectors), np.int64)
    for low, _, group in sorted(order, key=lambda piece: piece[1]):  # finer groups overwrite coarser ones
        place[low:low + len(group)] = group
    found = np.array([tuple(node) for node in nodes], NODE)
    position = np.empty(len(vectors), np.int64)
    position[place] = np.arange(len(vectors))
    found["centre"] = position[found["centre"]]
    return place, found, top


def spread(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (x, y) with x in low:high and y in other_low:other_high, for each pair of ranges."""
    wide = (other_high - other_low).astype(np.int64)
    sizes = (high - low) * wide
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    wide = np.repeat(wide, sizes)
    return np.repeat(low, sizes) + at // wide, np.repeat(other_low, sizes) + at % wide


class Links:
    """What two blocks have in common: the weight linked to each row, and links that connect the same rows."""

    def __init__(self, a: dict, b: dict, cosine: float):
        self.a, self.b, self.cosine, self.limit = a, b, cosine, np.sqrt(2 - 2 * cosine)
        self.weight = [np.zeros(len(a["vectors"])), np.zeros(len(b["vectors"]))]
        self.edges: list[np.ndarray] = []
        self.total = [np.concatenate(([0], np.cumsum(side["weights"]))) for side in (a, b)]

    def walk(self) -> None:
        """From the pairs of top nodes down.

        One matrix product finds the top nodes that are near enough.  Centres x
        and y are at most r + s apart where x·y + r²/2 + rs + s²/2 >= 1.
        """
        a, b = self.a, self.b
        ca, cb = a["nodes"][:a["top"]], b["nodes"][:b["top"]]
        r, s = ca["reach"], cb["reach"] + self.limit + SLACK
        left = np.column_stack([a["vectors"][ca["centre"]], r * r / 2, r, np.ones(len(r))])
        right = np.column_stack([b["vectors"][cb["centre"]], np.ones(len(s)), s, s * s / 2]).T
        for at in range(0, len(ca), 512):
            i, j = np.divmod(np.flatnonzero(left[at:at + 512] @ right >= 1), len(cb))
            todo = [(i + at, j)]
            while todo:
                i, j = todo.pop()
                if len(i) > PAIRS:
                    todo += [(i[k:k + PAIRS], j[k:k + PAIRS]) for k in range(0, len(i), PAIRS)]
                elif len(i):
                    todo += self._step(i, j)

    def _step(self, i: np.ndarray, j: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        a, b = self.a, self.b
        x, y = a["nodes"][i], b["nodes"][j]
        gap = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", a["vectors"][x["centre"]], b["vectors"][y["centre"]]), 0))
        reach = x["reach"] + y["reach"]
        whole = gap + reach < self.limit - SLACK
        open_ = ~whole & (gap <= reach + self.limit + SLACK)
        self._link_nodes(x[whole], y[whole])
        leaf_x, leaf_y = x["first"] == x["last"], y["first"] == y["last"]
        self._compare(x[open_ & leaf_x & leaf_y], y[open_ & leaf_x & leaf_y])
        down = open_ & ~leaf_x & (leaf_y | (x["reach"] >= y["reach"]))
        other = open_ & ~down & ~leaf_y
        return [spread(x["first"][down], x["last"][down], j[down], j[down] + 1),
                spread(i[other], i[other] + 1, y["first"][other], y["last"][other])]

    def _link_nodes(self, x: np.ndarray, y: np.ndarray) -> None:
        for side, (own, other) in enumerate(((x, y), (y, x))):
            steps = np.zeros(len(self.weight[side]) + 1)
            linked = self.total[1 - side][other["high"]] - self.total[1 - side][other["low"]]
            np.add.at(steps, own["low"], linked)
            np.add.at(steps, own["high"], -linked)
            self.weight[side] += np.rint(np.cumsum(steps)[:-1])
        ids = self.a["ids"], self.b["ids"]
        self.edges.append(np.stack([ids[0][x["centre"]], ids[1][y["centre"]]], 1))
        for side, own in enumerate((x, y)):
            own = own[np.unique(own["low"].astype(np.int64) << 32 | own["high"], return_index=True)[1]]
            member, centre = spread(own["low"], own["high"], own["centre"], own["centre"] + 1)
            self.edges.append(np.stack([ids[side][member], ids[side][centre]], 1))

    def _compare(self, x: np.ndarray, y: np.ndarray) -> None:
        for at in range(0, len(x), 256):
            i, j = spread(x["low"][at:at + 256], x["high"][at:at + 256], y["low"][at:at + 256], y["high"][at:at + 256])
            for k in range(0, len(i), PAIRS):
                p, q = i[k:k + PAIRS], j[k:k + PAIRS]
                near = np.einsum("ij,ij->i", self.a["vectors"][p], self.b["vectors"][q]) >= self.cosine
                p, q = p[near], q[near]
                np.add.at(self.weight[0], p, self.b["weights"][q])
                np.add.at(self.weight[1], q, self.a["weights"][p])
                self.edges.append(np.stack([self.a["ids"][p], self.b["ids"][q]], 1))


def forest(edges: list[np.ndarray]) -> np.ndarray:
    """At most one link per id, to the smallest one that it reaches over ``edges``."""
    ids, flat = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *edges]), return_inverse=True)
    flat = flat.reshape(-1, 2)
    root = np.arange(len(ids))
    while len(flat):
        low = np.minimum(root[flat[:, 0]], root[flat[:, 1]])
        before = root.copy()
        for side in (0, 1):
            np.minimum.at(root, flat[:, side], low)
            np.minimum.at(root, before[flat[:, side]], low)
        root = root[root]
        if (root == before).all():
            break
    moved = root != np.arange(len(ids))
    return np.stack([ids[moved], ids[root[moved]]], 1)


def block_pairs(trees: DataFrame) -> DataFrame:
    """Every pair of trees of one dimension (``one``, ``two``), each with itself too.

    There are many more pairs than trees, so tasks read the written trees they
    need; a shuffle would copy each tree once per partner.
    """
    one, two = trees.select(F.struct("*").alias("one")), trees.select(F.struct("*").alias("two"))
    return one.join(two.hint("shuffle_replicate_nl"), F.expr("one.dim = two.dim and one.block <= two.block"))


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per input row: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one dimension link at a cosine of at least ``cosine``.
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, zero or hold null or non-finite components link with nothing; equal
    vectors link with each other, also where rows repeat; other columns are
    ignored; an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    given = vectors.select(F.col(id_column).alias("id"), F.transform(vector_column, lambda x: x.cast("double")).alias("vector"))
    valid = given.filter(usable("vector") & F.exists("vector", lambda x: x != 0))
    weighted = scratch.keep(valid.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "distinct")
    firsts = weighted.select("vector", F.col("id").alias("first_id"))
    largest = F.array_max(F.transform("vector", F.abs))
    packed = pack_blocks(weighted.select("id", F.concat(F.transform("vector", lambda x: x / largest), F.array(F.col("weight").cast("double"))).alias("vector"))
                         .repartition(F.xxhash64("id")).coalesce(1 + weighted.count() // BLOCK_ROWS), BLOCK_ROWS)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, held = matrix(row)
                units = held[:, :-1] / np.sqrt((held[:, :-1] ** 2).sum(1))[:, None]
                place, nodes, top = cover_tree(units)
                yield pa.RecordBatch.from_pylist([{
                    "block": row["block"], "dim": row["dim"] - 1, "ids": ids[place].tobytes(), "weights": held[place, -1].tobytes(),
                    "vectors": units[place].tobytes(), "nodes": nodes.tobytes(), "top": top}], pa.schema([
                        ("block", pa.int64()), ("dim", pa.int32()), ("ids", pa.binary()), ("weights", pa.binary()),
                        ("vectors", pa.binary()), ("nodes", pa.binary()), ("top", pa.int32())]))

    trees = scratch.keep(packed.mapInArrow(grow, "block long, dim int, ids binary, weights binary, vectors binary, nodes binary, top int"), "trees")

    def unpack(tree: dict) -> dict:
        return {"ids": np.frombuffer(tree["ids"], "<i8"), "weights": np.frombuffer(tree["weights"], "<f8"), "top": tree["top"],
                "nodes": np.frombuffer(tree["nodes"], NODE), "vectors": np.frombuffer(tree["vectors"], "<f8").reshape(-1, tree["dim"])}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights: dict[int, np.ndarray] = {}
        members: dict[int, np.ndarray] = {}
        edges: list[np.ndarray] = []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                links = Links(unpack(row["one"]), unpack(row["two"]), cosine)
                links.walk()
                numbers = row["one"]["block"], row["two"]["block"]
                for side in range(len(set(numbers))):
                    members.setdefault(numbers[side], (links.a, links.b)[side]["ids"])
                    weights[numbers[side]] = weights.get(numbers[side], 0) + links.weight[side]
                edges.append(forest(links.edges))
                if sum(map(len, edges)) > MOST_EDGES:
                    edges = [forest(edges)]
        for number, weight in weights.items():
            found = np.flatnonzero(weight)
            ids = members[number][found]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array(weight[found].astype(np.int64))], ["a", "b", "linked"])
        tree = forest(edges)
        yield pa.RecordBatch.from_arrays([pa.array(tree[:, 0]), pa.array(tree[:, 1]), pa.array(np.zeros(len(tree), np.int64))], ["a", "b", "linked"])

    found = scratch.keep(block_pairs(trees).mapInArrow(compare, "a long, b long, linked long"), "links")
    component = connected_components(found.filter("a <> b"), scratch)
    linked = found.groupBy(F.col("a").alias("first_id")).agg(F.sum("linked").alias("linked"))
    # Rows find their results by vector, not by id, so that repeated rows stay as many as they are.
    per_row = (given.join(firsts, "vector", "left").join(linked, "first_id", "left")
               .join(component.withColumnRenamed("node", "first_id"), "first_id", "left")
               .select("id", "linked", F.coalesce("component", "first_id").alias("component")))
    return (per_row
            .select(F.col("id").alias(id_column), F.coalesce(F.col("linked") - 1, F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings that are near duplicates of each other, and the one to keep."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))

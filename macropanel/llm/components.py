"""Connected components of link tables that are larger than one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.session import Scratch

LINKS_PER_TASK = 250_000


def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace one task's links by links from each node to the smallest it reaches over them."""
    above: dict[int, int] = {}

    def lowest(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = node = above[up]
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            one, two = lowest(a), lowest(b)
            above[max(one, two)] = min(one, two)
    nodes = [node for node in above if above[node] != node]
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array(map(lowest, nodes), pa.int64())})


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components", links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b): the smallest node it can reach.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones.  Paths halve
    in length, so the number of steps follows the logarithm of the longest.
    Each task also contracts the links it holds, which saves most steps.
    Each step is a written table, from which a lost executor's work restarts.
    """
    links = scratch.keep(links.select("a", "b").filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().mapInArrow(contract, "a long, b long"), f"{name}_0")
    seen, step = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen, step = now, step + 1
        tasks = 2 + now[0] // links_per_task
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")).coalesce(tasks)
        large = both.filter("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).coalesce(tasks)
        lowest = large.groupBy("a").agg(F.min("b").alias("low")).coalesce(tasks)
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                                                  F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
                 .select("link.*").filter("a <> b").coalesce(tasks).distinct().coalesce(tasks))
        links = scratch.keep(small.mapInArrow(contract, "a long, b long"), f"{name}_{step}")
        scratch.drop(f"{name}_{step - 1}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())

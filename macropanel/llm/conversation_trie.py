"""The tree of shared conversation openings: which turns many conversations begin with, and what storing them once saves.

Every opening of every conversation gets a chained digest.  A count-min sketch
of the digests proves most long openings to belong to one conversation; those
nodes are written down where they are.  Only openings that may be shared are
grouped by digest, without their texts.  Figures of whole subtrees are summed
along the path of each node's first conversation.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.count_min import CountMin
from macropanel.session import Scratch

TURNS = "array<struct<role:string,text:string>>"
PATH = "conv_id long, hashes array<long>, checks array<long>, sizes array<int>"
NODE = ["hash", "check"]
WIDEST = 1 << 24  # cells in a row of the sketch, which tasks hold whole
ID_RANGE = 12  # bits; ids of one range are joined to text before ranges meet
NONE = sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns`` in order of ``turn``, nulls first; null roles and texts become empty."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn", text("role"), text("text"))
    return rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two 64-bit halves of the digest of every opening, from the empty one on, and the length of its last text."""
    for batch in batches:
        digests, sizes, ends = [], [], [0]
        for turns in batch.column("turns").to_pylist():
            last = bytes(16)
            digests.append(last)
            sizes.append(0)
            for turn in turns or ():
                role, text = ((turn and turn[k] or "") for k in ("role", "text"))
                said = text.encode("utf-8", "surrogatepass")
                last = blake2b(last + len(said).to_bytes(8, "little") + said + role.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                digests.append(last)
                sizes.append(len(text))
            ends.append(len(sizes))
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        lists = lambda values, kind: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), lists(halves[:, 0].copy(), pa.int64()), lists(halves[:, 1].copy(), pa.int64()), lists(sizes, pa.int32())],
                                         ["conv_id", "hashes", "checks", "sizes"])


def _screen(sketch: CountMin):
    """Arrow function that adds ``top``: the first opening that is proven to be the conversation's own, or else its last."""

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("hashes")
            bounds = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
            own = np.append(np.flatnonzero(sketch.alone(hashes.flatten().to_numpy())), bounds[-1])
            first = own[np.searchsorted(own, bounds[:-1])]
            yield batch.append_column("top", pa.array((np.minimum(first, bounds[1:] - 1) - bounds[:-1]).astype(np.int32)))

    return screen


def _ancestors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the nodes that a conversation stands for add to every shared opening above or at them."""
    for batch in batches:
        out: dict[str, list] = {"hash": [], "check": [], "leaves": [], "saved": [], "children": []}
        for hashes, checks, own in zip(*(batch.column(c).to_pylist() for c in ("hashes", "checks", "own"))):
            own.sort(key=lambda n: n["depth"])
            shared = [n for n in own if n["n_convs"] > 1]
            leaf = int(len(shared) < len(own) or own[-1]["n_ends"] == own[-1]["n_convs"])
            saves = {n["depth"]: (n["n_convs"] - 1) * n["size"] for n in shared}
            deepest = shared[-1]["depth"] if shared else own[0]["depth"] - 1
            saved = 0
            for depth in range(deepest, -1, -1):
                saved += saves.get(depth, 0)
                out["saved"].append(saved)
                out["children"].append(int(own[0]["depth"] <= depth + 1 <= own[-1]["depth"]))
            out["hash"] += hashes[deepest::-1] if deepest >= 0 else []
            out["check"] += checks[deepest::-1] if deepest >= 0 else []
            out["leaves"] += [leaf] * (deepest + 1)
        yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64()) for k, v in out.items()})


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, comma-joined, from rows sorted by node and range; holds one range at a time."""
    node, digest = None, None

    def row():
        return pa.RecordBatch.from_pydict({"hash": pa.array([node[0]], pa.int64()), "check": pa.array([node[1]], pa.int64()), "ends": [digest.hexdigest()]})

    for batch in batches:
        for hash_, check, ids in zip(*(batch.column(c).to_pylist() for c in ("hash", "check", "ids"))):
            if (hash_, check) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                yield row()
            node, digest = (hash_, check), sha256(ids.encode())
    if node:
        yield row()


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations (``conv_id``, ``turns``), the empty one included.

    A node has the smallest ``conv_id`` that begins so, its ``depth`` in turns,
    its parent's ``parent_conv_id``, the numbers of conversations, children and
    leaves below it, ``saved_tokens`` (characters that its subtree repeats) and
    ``ends_sha256``, a digest of the ids of the conversations that end there.
    Null turns count as empty ones, null ``turns`` as none.  Rows without an id
    are left out; of rows that share one, one counts, the same on every run.
    An empty table has no nodes; other columns are ignored.
    """
    scratch = Scratch(conversations.sparkSession, "conversation_trie")
    given = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turns").cast(TURNS).alias("turns")).filter("conv_id is not null")
    paths = given.mapInArrow(_digests, PATH).groupBy("conv_id").agg(F.min(F.struct("hashes", "checks", "sizes")).alias("p")).select("conv_id", "p.*")
    paths = scratch.keep(paths, "paths")
    openings = paths.agg(F.sum(F.size("hashes"))).first()[0] or 0
    sketch = CountMin(paths.select("hashes"), min(WIDEST, 1 << max(10, (4 * openings).bit_length())))
    screened = scratch.keep(paths.mapInArrow(_screen(sketch), f"{PATH}, top int"), "screened")

    turns = F.size("hashes") - 1
    at = lambda array, depth: F.get(F.col(array), depth)
    shared = screened.select("conv_id", "hashes", "checks", "sizes", turns.alias("turns"), F.explode(F.sequence(F.lit(0), "top")).alias("depth"))
    depth = F.col("depth")
    nodes = shared.select("conv_id", "turns", "depth", at("hashes", depth).alias("hash"), at("checks", depth).alias("check"), at("sizes", depth).alias("size"),
                          at("hashes", depth - 1).alias("above"), at("checks", depth - 1).alias("above_check"))
    nodes = scratch.keep(nodes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"), F.count_if(F.col("turns") == depth).alias("n_ends"),
        F.min("size").alias("size"), F.min("above").alias("above"), F.min("above_check").alias("above_check")), "nodes")

    own = nodes.groupBy("conv_id").agg(F.collect_list(F.struct("depth", "n_convs", "n_ends", "size")).alias("own"))
    below = (screened.join(own, "conv_id").select("hashes", "checks", "own").mapInArrow(_ancestors, "hash long, check long, leaves long, saved long, children long")
             .groupBy(*NODE).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.sum("children").alias("children")))
    ended = screened.filter(turns == F.col("top")).select(at("hashes", turns).alias("hash"), at("checks", turns).alias("check"), "conv_id")
    ends = (ended.groupBy(*NODE, F.shiftright("conv_id", ID_RANGE).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(_joined_ids, "hash long, check long, ends string"))
    parents = nodes.select(F.col("hash").alias("above"), F.col("check").alias("above_check"), F.col("conv_id").alias("parent_conv_id"))
    single = F.col("n_convs") == 1
    figure = lambda own, of_all: F.when(single, own).otherwise(F.col(of_all)).cast("long")
    grouped = (nodes.join(below, NODE, "left").join(ends, NODE, "left").join(parents, ["above", "above_check"], "left").select(
        "conv_id", depth.cast("long").alias("depth"), "parent_conv_id", "n_convs", figure(1 - F.col("n_ends"), "children").alias("n_children"),
        figure(F.lit(1), "leaves").alias("n_leaves"), figure(F.lit(0), "saved").alias("saved_tokens"), F.coalesce("ends", F.lit(NONE)).alias("ends_sha256")))
    tails = screened.filter(turns > F.col("top")).select("conv_id", turns.alias("turns"), F.explode(F.sequence(F.col("top") + 1, turns)).alias("depth"))
    one = lambda n: F.lit(n).cast("long")
    last = F.col("turns") == depth
    alone = tails.select("conv_id", depth.cast("long").alias("depth"), F.col("conv_id").alias("parent_conv_id"), one(1).alias("n_convs"), (~last).cast("long").alias("n_children"),
                         one(1).alias("n_leaves"), one(0).alias("saved_tokens"), F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NONE).alias("ends_sha256"))
    return grouped.union(alone)

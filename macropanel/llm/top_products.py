"""Exact search of the largest inner products, by vector length.

Candidates are dealt to blocks by falling length.  The block of the longest
vectors gives each query a first bar: its k-th best product so far.  By the
Cauchy-Schwarz bound a query needs another block only if its own length times
the block's longest reaches the bar; within the block the bar becomes a cosine
threshold.  A high threshold prunes candidates by the query's largest
coordinate, a low one by length alone, and the survivors' products are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.vector_blocks import matrix, pack_blocks, usable
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

CANDIDATE_ROWS = 8192
QUERY_ROWS = 1024
STEEP = 0.8
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact: floats only while every partial sum fits them."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def near_bar(queries: np.ndarray, bars: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Which candidates can reach some query's bar."""
    lengths = np.sqrt((candidates * candidates).sum(1))
    own = np.sqrt((queries * queries).sum(1))
    needed = np.divide(bars, own, out=np.full(len(own), -np.inf), where=own > 0)
    cosine = needed / max(lengths.max(initial=0), 1e-300)
    if (cosine < STEEP).any():
        return lengths >= needed.min() * (1 - 1e-9)
    keep = np.zeros(len(candidates), bool)
    units = candidates / np.maximum(lengths, 1e-300)[:, None]
    for query, length, t in zip(queries, own, np.minimum(cosine, 1)):
        axis = int(np.abs(query).argmax())
        q = query[axis] / length
        spread = np.sqrt((1 - t * t) * max(0.0, 1 - q * q)) + 1e-9
        keep |= np.abs(units[:, axis] - q * t) <= spread + abs(q) * (1 - t)
    return keep


def best(ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, others: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """For each query the k best of the candidates by product, then by smaller id, at or over its bar."""
    kept = np.flatnonzero(near_bar(queries, bars, vectors))
    others, scores = others[kept], products(queries, vectors[kept])
    for query, bar, row in zip(ids.tolist(), bars, scores):
        row_at = np.flatnonzero((others != query) & (row >= bar))
        if len(row_at) > k:
            least = np.partition(row[row_at], len(row_at) - k)[len(row_at) - k]
            row_at = row_at[row[row_at] >= least]
        row_at = row_at[np.lexsort((others[row_at], -row[row_at]))][:k]
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(row_at), query)), pa.array(others[row_at]), pa.array(row[row_at])], schema=FOUND)


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: float = 256.0,
                 id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the k largest products of floor(scale * component) vectors.

    Every row but the query's own is a candidate; ties go to the smaller id.
    Null vectors and those with null or non-finite components take no part,
    vectors of different dimension are not compared, and an empty table gives
    no rows.  ``is_query`` is the condition that marks the queries.
    """
    scratch = Scratch(vectors.sparkSession, "products")
    whole = (vectors.filter(usable(vector_column))
             .select(F.col(id_column).alias("id"), is_query.alias("asks"),
                     F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    candidates = scratch.keep(pack_blocks(whole.withColumn("length", length).repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
                                          .coalesce(1 + whole.count() // CANDIDATE_ROWS),
                                          CANDIDATE_ROWS), "candidates")
    queries = scratch.keep(pack_blocks(whole.filter("asks").coalesce(4), QUERY_ROWS), "queries")

    def search(with_bars: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    ids, asked = matrix({"ids": row["q_ids"], "vectors": row["q_vectors"], "dim": row["dim"]})
                    others, held = matrix(row)
                    bars = np.full(len(ids), -np.inf)
                    if with_bars:
                        known = dict(zip(row["bar_ids"] or [], row["bars"] or []))
                        bars = np.array([known.get(i, -np.inf) for i in ids.tolist()])
                    need = np.sqrt((asked * asked).sum(1)) * row["high"] * (1 + 1e-9) >= bars
                    if need.any():
                        yield from best(ids[need], asked[need], bars[need], others, held, k)
        return run

    asked = queries.select("dim", F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    longest = candidates.groupBy("dim").agg(F.max_by("block", F.struct("high", "block")).alias("block"))
    first = scratch.keep(asked.join(candidates.join(longest, ["dim", "block"]), "dim").repartition(F.col("q_block"))
                         .mapInArrow(search(False), "query_id long, vec_id long, score long"), "first")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("bar")).filter("bar is not null")
    of_block = (queries.select(F.col("block").alias("q_block"), F.explode("ids").alias("query_id")).join(kth, "query_id")
                .groupBy("q_block").agg(F.collect_list("query_id").alias("bar_ids"), F.collect_list(F.col("bar").cast("double")).alias("bars")))
    rest = (asked.join(of_block, "q_block", "left").join(candidates.join(longest, ["dim", "block"], "left_anti"), "dim")
            .repartition(F.col("q_block"), F.col("block")).mapInArrow(search(True), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return first.union(rest).withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest products for every fiftieth vector, to inspect neighbourhoods of an embedding."""
    return top_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)

"""Removal of long word sequences that documents with smaller ids hold already.

Every document is cut into blocks of half a window.  Any repeated window holds
one whole block of the document that has it first, so the blocks serve as
anchors: each document probes them with all its runs of block length.  Around
the hits the windows themselves are looked up, which extends each hit to the
longest exact repeat, over any number of documents that share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.hash_filter import HashFilter
from macropanel.llm.words import slices, split_words
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

WINDOW = 50
PLACE = "hash long, key long, doc long, at int"


def _places(hashes: np.ndarray, rows: pa.RecordBatch, of: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), rows.column("key").take(pa.array(of)), rows.column("doc").take(pa.array(of)),
                                       pa.array(at.astype(np.int32))], ["hash", "key", "doc", "at"])


def _runs(rows: pa.RecordBatch, k: int):
    """(document, place in it, hash) of all runs of k words."""
    words = split_words(rows.column("text"))
    first, hashes = words.windows(k)
    of = np.searchsorted(words.bounds, first, "right") - 1
    return of, first - words.bounds[of], hashes


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by a space.

    A word goes if one of the runs of ``window`` words around it also stands in
    a document with a smaller id.  Null and empty texts have no words; rows
    without an id lose nothing and count for nobody; of rows that share an id
    none counts as the smaller; an empty table gives no rows.
    """
    block = window // 2
    scratch = Scratch(docs.sparkSession, "repeats")
    text = F.col(text_column).cast("string")
    given = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(id_column, text).alias("key"), text.alias("text"))

    def anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                of, at, hashes = _runs(part, block)
                whole = at % block == 0
                yield _places(hashes[whole], part, of[whole], at[whole])

    numbered = given.filter("doc is not null")
    anchors = scratch.keep(numbered.mapInArrow(anchor, PLACE), "anchors")
    held = HashFilter(anchors.select("hash"))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                of, at, hashes = _runs(part, block)
                hit = held.may_hold(hashes) & (at % block != 0)
                yield _places(hashes[hit], part, of[hit], at[hit])

    of_hash = Window.partitionBy("hash")
    hits = (anchors.union(numbered.mapInArrow(probe, PLACE))
            .withColumn("least", F.min("doc").over(of_hash)).withColumn("most", F.max("doc").over(of_hash)).filter("least < most"))
    hits = scratch.keep(hits.groupBy("key").agg(F.collect_list("at").alias("hits")), "hits")
    scratch.drop("anchors")
    touched = HashFilter(hits.select("key"))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(touched.may_hold(batch.column("key").to_numpy())))

    shared = scratch.keep(numbered.mapInArrow(pick, given.schema).join(hits, "key"), "shared")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                first, hashes = words.windows(window)
                near = np.zeros(len(words.hashes) + 1, np.int64)
                places = part.column("hits")
                at = places.flatten().to_numpy() + np.repeat(words.bounds[:-1], np.diff(places.offsets.to_numpy()))
                of = np.repeat(words.bounds[:-1], np.diff(places.offsets.to_numpy()))
                np.add.at(near, np.maximum(at - (window - block), of), 1)
                np.add.at(near, at + 1, -1)
                around = np.cumsum(near)[first] > 0
                first = first[around]
                of = np.searchsorted(words.bounds, first, "right") - 1
                yield _places(hashes[around], part, of, first - words.bounds[of])

    repeated = (shared.mapInArrow(extend, PLACE).withColumn("least", F.min("doc").over(of_hash)).filter("doc > least")
                .groupBy("key").agg(F.collect_list("at").alias("starts")))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                starts = part.column("starts").to_pylist() if "starts" in part.schema.names else [None] * part.num_rows
                for text, found in zip(part.column("text").to_pylist(), starts):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    total = len(words)
                    if found:
                        change = np.zeros(total + 1, np.int64)
                        np.add.at(change, found, 1)
                        np.add.at(change, np.array(found) + window, -1)
                        words = list(compress(words, np.cumsum(change)[:-1] == 0))
                    out.append((total, total - len(words), b" ".join(words)))
                total, removed, kept = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["doc", "n_words", "n_removed", "kept_text"])

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, known = batch.column("key").to_numpy(), batch.column("doc").is_valid().to_numpy(zero_copy_only=False)
            yield from strip([batch.filter(pa.array(~(touched.may_hold(keys) & known)))])

    result = "doc long, n_words long, n_removed long, kept_text string"
    # Rows that the filter lets through without a hit are in no other branch, so they are joined as well.
    passed = numbered.mapInArrow(pick, given.schema).join(repeated, "key", "left").mapInArrow(strip, result)
    return given.mapInArrow(leave, result).union(passed).withColumnRenamed("doc", id_column)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold; the text is given by its digest."""
    kept = remove_repeats(read_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))

"""Mixing of sources to target weights by hash thresholds, in DataFrame operations only.

Every source gets a budget of words.  Whole rounds over a source are taken
first; the rest comes from the documents with the smallest hashes.  The hash
where the budget ends is found by histograms: words are summed by source and
hash bucket, and only the bucket in which the budget ends is summed again in
finer buckets.  The mix is then a plain comparison per document, without a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.session import Scratch
from macropanel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
GAPS = r"[\x20\x09-\x0D]"
HASH_BITS = 60
BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target: ``share`` of all words dealt out by weight.

    Sources take the weights in turn, in code point order with null last.  A
    target stops at ``most`` times the source's size and the excess goes to the
    others by weight.  Ordered by the level at which each source fills up, the
    common level is the highest one that the words left over allow.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (per_source
                .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
                .withColumn("cap", F.col("source_size") * float(most)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = Window.orderBy((F.col("cap") / F.col("weight")).desc(), F.col("source").desc_nulls_first())
    everything = Window.partitionBy()
    left = (F.sum("source_size").over(everything) * float(share)
            - F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, 0)) + F.col("cap"))
    level = left / F.sum("weight").over(rest.rowsBetween(Window.unboundedPreceding, 0))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def hash_cuts(sizes: DataFrame, targets: DataFrame, scratch: Scratch) -> DataFrame:
    """Per source: ``rounds`` over all its documents, then those with a hash below
    ``cut``; documents at ``cut`` itself share the last ``rest`` of their ``words``."""
    budget = F.round("target").cast("long")
    rounds = F.expr("coalesce(cast(round(target) as bigint) div nullif(source_size, 0), 0L)")
    cuts = targets.select("*", rounds.alias("rounds"), (budget - rounds * F.col("source_size")).alias("rest"))
    above = None
    for shift in (HASH_BITS - BUCKET_BITS, HASH_BITS - 2 * BUCKET_BITS, 0):
        inside = sizes
        if above is not None:
            ended = cuts.select(F.col("source").alias("of"), "cut")
            inside = sizes.join(ended, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", above) == F.col("cut")))
        summed = inside.groupBy(F.col("source").alias("of"), F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("in_bucket"))
        before = F.sum("in_bucket").over(Window.partitionBy("of").orderBy("bucket")) - F.col("in_bucket")
        found = (cuts.drop("cut", "words").join(summed.withColumn("before", before), F.col("source").eqNullSafe(F.col("of")))
                 .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("in_bucket")))
                 .select("source", "source_size", "target", "rounds", (F.col("rest") - F.col("before")).alias("rest"),
                         F.col("bucket").alias("cut"), F.col("in_bucket").alias("words")))
        cuts, above = scratch.keep(found, f"cuts_{shift}"), shift
    return cuts


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` as the column ``row`` with ``source``, ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from the row, repeats
    included: whole texts, except that the document where a source's budget
    ends gives its first words.  Null and empty texts have size 0 and give
    nothing; rows that share an id share its fate; an empty table gives no
    rows.  Reruns take the same documents, whatever the partitioning.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    sized = docs.select(F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                        F.shiftrightunsigned(F.xxhash64(id_column), 64 - HASH_BITS).alias("hash"))
    sizes = scratch.keep(sized.select("source", "size", "hash"), "sizes")
    targets = scratch.keep(source_targets(sizes, weights, share, most), "targets")
    cuts = hash_cuts(sizes, targets, scratch)
    wanted = scratch.keep(targets.join(cuts.select(F.col("source").alias("of"), "rounds", "rest", "cut", "words"),
                                       F.col("source").eqNullSafe(F.col("of")), "left")
                          .select(F.col("source").alias("of"), "source_size", "target", "rounds", "rest", "cut", "words"), "wanted")
    scratch.drop("sizes", "targets")
    part = (F.when(F.col("hash") < F.col("cut"), F.col("size"))
            .when(F.col("hash") == F.col("cut"), F.expr("size * rest div nullif(words, 0)")).otherwise(F.lit(0)))
    return (sized.join(wanted, F.col("source").eqNullSafe(F.col("of")))
            .select("row", "source", "size", "source_size", "target",
                    F.coalesce(F.col("rounds") * F.col("size") + part, F.lit(0)).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as taken, the last copy cut to the words taken of it."""
    text = options.get("text_column", "text")
    mixed = mix_sources(docs, **options)
    rest = F.expr("taken % nullif(size, 0)")
    start = F.concat(F.lit(f"^{GAPS}*+(?:{WORD}+{GAPS}*+){{"), F.col("words_left").cast("string"), F.lit("}+"))
    copies = (mixed.filter(F.col("taken") > 0)
              .select("row", F.explode(F.concat(F.expr("array_repeat(0L, cast(taken div nullif(size, 0) as int))"),
                                                F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<bigint>")))).alias("words_left")))
    cut = F.when(F.col("words_left") > 0, F.call_function("regexp_extract", F.col(f"row.{text}"), start, F.lit(0))).otherwise(F.col(f"row.{text}"))
    return copies.select(*(cut.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a training mix takes of every document, given the wanted weight of each source."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "source", "text"))
    return mixed.select("row.doc_id", "source", "size", "source_size", "target", "taken")

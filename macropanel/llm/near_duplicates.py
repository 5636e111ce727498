"""Similarity join of documents on the Jaccard similarity of their word n-grams.

Sets x and y with similarity 4/5 or more differ in at most (|x| + |y|) / 9
n-grams, which is a quarter of the smaller.  Hashes deal the n-grams of each set
into more buckets than that, so one bucket at least holds the same in both, and
what a bucket holds is what a set is found by.  A bucket has two or three n-grams,
and those with rare ones are taken first: texts that merely share a passage seldom
agree in a whole one, and a passage of thousands of texts makes no candidates.

Documents with equal sets count as one.  Each first meets the partner with which
it shares most buckets, then twice one of another group.  By then most groups
are whole, and all candidates between different groups are compared, so that
groups of thousands of copies don't cost all their pairs.  Texts that were
edited too much to be similar to anything hold many n-grams that no other
candidate has; they leave the large groups before any pairs are made.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm.components import connected_components
from macropanel.llm.hash_filter import HashFilter
from macropanel.llm.words import BASE, mix, slices, split_words
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

SHINGLE = 5
COUNTER_BITS = 20
COUNTER_SLICES = 16
FREQUENT = 4
#: Documents that share a bucket's content with this many others are first searched for n-grams of their own; it changes the cost, not the result.
LARGE = 50
#: Rounds of joining groups before all candidates left are compared; it changes the cost, not the result.
MERGES = 2


def shingle_sets(texts: pa.Array, k: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the distinct k-word shingles of text d, ascending, are hashes[bounds[d]:bounds[d + 1]].

    A text of fewer than k words has its whole word sequence as its only one.
    """
    words = split_words(texts, lower=True)
    first, hashes = words.windows(k)
    of = np.searchsorted(words.bounds, first, "right") - 1
    for short in range(1, k):
        few = np.flatnonzero(words.counts == short)
        if len(few):
            total = np.zeros(len(few), np.uint64)
            for i in range(short):
                total = mix(total * np.uint64(BASE) + words.hashes[words.bounds[few] + i] + np.uint64(short))
            of, hashes = np.concatenate([of, few]), np.concatenate([hashes, total])
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    of, hashes = of[new], hashes[new]
    return np.searchsorted(of, np.arange(len(texts) + 1)), hashes


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def signatures(bounds: np.ndarray, hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature): similar sets of more than three n-grams share at least one signature.

    Sets of 2**j to 2**(j + 1) - 1 n-grams use the same buckets; those that a
    smaller set may be similar to use its buckets too.  In a common order, those
    with most n-grams that aren't ``frequent`` first, only buckets that differ can
    come before the first equal one, so a set needs no more than one bucket above
    the most that may differ.  A set with too few filled buckets is also found by
    single n-grams.
    """
    sizes = np.diff(bounds)
    level = np.frexp(sizes)[1] - 1
    lower = np.frexp((4 * sizes + 4) // 5)[1] - 1
    own, more = np.flatnonzero(sizes > 3), np.flatnonzero((sizes > 4) & (lower < level))
    of, level = np.concatenate([own, more]), np.concatenate([level[own], lower[more]])
    differ = np.concatenate([sizes[own] // 4, 2 * sizes[more] // 9])
    count = sizes[of]
    turn = np.repeat(np.arange(len(of)), count)
    at = np.arange(len(turn)) + np.repeat(bounds[of] - np.cumsum(count) + count, count)
    grams, frequent = hashes[at], frequent[at]
    buckets = ((2 << level) // 3 + 1).astype(np.uint64)
    bucket = (grams >> np.uint64(32)) * buckets[turn] >> np.uint64(32)  # ascending in a set, as its hashes are
    first = np.flatnonzero(np.diff(turn, prepend=-1).astype(bool) | np.diff(bucket, prepend=np.uint64(0)).astype(bool))
    if not len(first):
        return of, hashes[:0]
    held, holder = np.diff(first, append=len(turn)), turn[first]
    seed = mix(level.astype(np.uint64) + np.uint64(BASE))
    content = mix(np.add.reduceat(mix(grams), first) + seed[holder])
    filled = np.bincount(holder, minlength=len(of))
    rare = np.add.reduceat((~frequent).astype(np.int64), first)
    order = np.lexsort((bucket[first], -held, -rare, holder))
    chosen = order[np.arange(len(order)) - (np.cumsum(filled) - filled)[holder] <= differ[holder]]
    single = np.flatnonzero((filled <= differ)[turn])
    single = single[np.lexsort((grams[single], frequent[single], turn[single]))]
    place = np.arange(len(single)) - np.searchsorted(turn[single], turn[single])
    single = single[place <= differ[turn[single]]]
    return np.concatenate([of[holder[chosen]], of[turn[single]]]), np.concatenate([content[chosen], mix(grams[single] ^ seed[turn[single]])])


def profiles(bounds: np.ndarray, hashes: np.ndarray) -> list[bytes | None]:
    """How many n-grams of each set fall into each of about n/4 hash buckets (none if a bucket overflows a byte)."""
    sizes = np.diff(bounds)
    buckets = 1 << np.ceil(np.log2(np.maximum(sizes / 4, 1))).astype(np.int64)
    ends = np.cumsum(buckets)
    place = np.repeat(ends - buckets, sizes) + (hashes.view(np.int64) & np.repeat(buckets - 1, sizes))
    counts = np.bincount(place, minlength=int(ends[-1]) if len(ends) else 0)
    return [None if own.max(initial=0) > 255 else own.astype(np.uint8).tobytes() for own in np.split(counts, ends[:-1])]


def _may_be_similar(one: bytes | None, two: bytes | None, total: int) -> bool:
    """Whether the overlap that two profiles allow at most is enough for sets of ``total`` n-grams together."""
    if one is None or two is None:
        return True
    x, y = (np.frombuffer(side, np.uint8).astype(np.int64) for side in (one, two))
    few = min(len(x), len(y))
    common = int(np.minimum(x.reshape(-1, few).sum(0), y.reshape(-1, few).sum(0)).sum())
    return 100 * common >= 80 * (total - common)


def possible_pairs(pairs: DataFrame, profile: DataFrame) -> DataFrame:
    """Drop the rows of ``pairs`` (a, b, count) that can't be similar by their profiles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("one", "two", "total")]
            yield batch.select(["a", "b", "count"]).filter(pa.array([_may_be_similar(*row) for row in zip(*columns)], pa.bool_()))

    return (pairs.join(profile.select(F.col("doc").alias("a"), F.col("profile").alias("one"), F.col("n").alias("n1")), "a")
            .join(profile.select(F.col("doc").alias("b"), F.col("profile").alias("two"), F.col("n").alias("n2")), "b")
            .select("a", "b", "count", "one", "two", (F.col("n1") + F.col("n2")).alias("total"))
            .mapInArrow(compare, "a long, b long, count long"))


def sets_of(docs: DataFrame, given: DataFrame) -> DataFrame:
    """(doc, grams): the n-gram sets of the documents in ``docs`` (column doc), and of a few others that a filter lets through."""
    wanted = HashFilter(docs.distinct().select(F.xxhash64("doc")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column("key").to_numpy())))
            for part in slices(batch):
                bounds, hashes = shingle_sets(part.column("text"))
                grams = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("doc"), grams], ["doc", "grams"])

    return given.mapInArrow(collect, "doc long, grams array<long>")


def similar_pairs(pairs: DataFrame, given: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(a, b, near) for the written table ``pairs``: whether the sets overlap in four fifths of their union,
    that is in at least 4/9 of their sizes' sum.

    Only the documents in ``pairs`` have their sets built and moved.
    """
    sets = scratch.keep(sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc")), given), f"{name}_sets")
    compared = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("grams").alias("one")), "a")
                .join(sets.select(F.col("doc").alias("b"), F.col("grams").alias("two")), "b")
                .select("a", "b", F.expr("9 * size(array_intersect(one, two)) >= 4 * (size(one) + size(two))").alias("near")))
    compared = scratch.keep(compared, name)
    scratch.drop(f"{name}_sets")
    return compared


def without_loners(found: DataFrame, given: DataFrame, scratch: Scratch) -> DataFrame:
    """(sig, doc, n, common) of the written table ``found`` (sig, doc, n, members), where ``common`` is the most
    n-grams that the document can share with another one of that signature.

    In signatures of many members only n-grams that two of their documents hold
    count, and documents with less than four fifths of such n-grams are left out.
    """
    large = f"members > {LARGE}"
    crowd = scratch.keep(found.filter(large).select("doc").distinct(), "crowd")
    grams = sets_of(crowd, given).join(crowd, "doc", "left_semi").select("doc", F.explode("grams").alias("gram"))
    common = (grams.groupBy("gram").agg(F.min("doc").alias("one"), F.max("doc").alias("two")).filter("one < two").select("gram"))
    common = grams.join(common, "gram", "left_semi").distinct().groupBy("doc").agg(F.count(F.lit(1)).cast("int").alias("common"))
    few = found.filter(large).join(scratch.keep(common, "common"), "doc").filter("5 * common >= 4 * n")
    return found.filter(f"not {large}").withColumn("common", F.col("n")).unionByName(few).select("sig", "doc", "n", "common")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Words are lower-cased in A-Z.  Null texts and texts without words have no
    shingles and link with nothing; ids should be unique (rows that share one
    count as one document); an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    given = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(F.col(id_column).cast("long")).alias("key"), F.col(text_column).cast("string").alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A digest of every set, and at the end how often the task met each counter's n-grams."""
        schema = pa.schema([("doc", pa.int64()), ("n", pa.int64()), ("d1", pa.int64()), ("d2", pa.int64()), ("profile", pa.binary()), ("slice", pa.int32()), ("counts", pa.binary())])
        seen = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for part in slices(batch):
                bounds, hashes = shingle_sets(part.column("text"))
                seen += np.bincount(_counter(hashes), minlength=len(seen))
                sums = []
                for values in (hashes, mix(hashes ^ np.uint64(BASE))):
                    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
                empty = [pa.nulls(part.num_rows, pa.int32()), pa.nulls(part.num_rows, pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(np.diff(bounds)), *sums, pa.array(profiles(bounds, hashes), pa.binary()), *empty], schema=schema)
        if seen.any():
            packed = [{"slice": i, "counts": zlib.compress(x.tobytes(), 1)} for i, x in enumerate(np.split(seen, COUNTER_SLICES))]
            yield pa.RecordBatch.from_pylist(packed, schema)

    summary = scratch.keep(given.mapInArrow(summarise, "doc long, n long, d1 long, d2 long, profile binary, slice int, counts binary"), "summary")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                total[number] = total.get(number, 0) + np.frombuffer(zlib.decompress(counts), np.int64)
        for number, counts in total.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})

    seen = np.zeros((COUNTER_SLICES, (1 << COUNTER_BITS) // COUNTER_SLICES), np.int64)
    counted = summary.filter("slice is not null").select("slice", "counts").repartition(COUNTER_SLICES, "slice")
    for row in counted.mapInArrow(add_up, "slice int, counts binary").collect():  # 8 MB, whatever the corpus
        seen[row.slice] = np.frombuffer(row.counts, np.int64)
    # One flag per counter: a fixed 1 MB, whatever the corpus.
    crowded = docs.sparkSession.sparkContext.broadcast(seen.ravel() > FREQUENT * max(seen.mean(), 2))

    sized = summary.filter("slice is null").select("doc", "n", "d1", "d2")
    classes = scratch.keep(sized.filter("n > 0").groupBy("n", "d1", "d2").agg(F.min("doc").alias("class")), "classes")
    first = HashFilter(classes.select(F.xxhash64("class")))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(first.may_hold(batch.column("key").to_numpy())))
            for part in slices(batch):
                bounds, hashes = shingle_sets(part.column("text"))
                of, found = signatures(bounds, hashes, crowded.value[_counter(hashes)])
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), part.column("doc").take(pa.array(of)), pa.array(np.diff(bounds)[of].astype(np.int32))], ["sig", "doc", "n"])

    by_size, of_sig = Window.partitionBy("sig").orderBy("n", "doc"), Window.partitionBy("sig")
    shared = (given.mapInArrow(index, "sig long, doc long, n int")
              .select("*", F.count(F.lit(1)).over(of_sig).alias("members")).filter("members > 1"))
    shared = without_loners(scratch.keep(shared, "found"), given, scratch)
    shared = scratch.keep(shared.withColumn("partner", F.lag(F.struct("n", "doc")).over(by_size)), "shared")
    scratch.drop("found")
    fits = "5 * partner.n >= 4 * n and partner.doc <> doc"
    profile = summary.filter("slice is null").select("doc", "n", "profile")
    met = shared.filter(fits).groupBy(F.col("doc").alias("a"), F.col("partner.doc").alias("b")).count()
    best = possible_pairs(met, profile).groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    compared = similar_pairs(scratch.keep(best, "best"), given, scratch, "compared")
    for turn in range(MERGES + 1):
        groups = connected_components(compared.filter("near"), scratch, f"groups_{turn}")
        grouped = (shared.select("sig", "doc", "n", "common").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                   .withColumn("component", F.coalesce("component", "doc")))
        member = F.struct("component", F.xxhash64("doc", "sig").alias("at"), "doc")
        mixed = scratch.keep(grouped.withColumn("low", F.min(member).over(of_sig)).withColumn("high", F.max("component").over(of_sig))
                             .filter("low.component < high").drop("high"), f"mixed_{turn}")
        if turn == MERGES:
            break
        met = (mixed.filter("component <> low.component").groupBy(F.col("doc").alias("a"), F.col("low.doc").alias("b")).count()
               .join(compared.select("a", "b"), ["a", "b"], "left_anti"))
        best = possible_pairs(met, profile).groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
        more = similar_pairs(scratch.keep(best, f"best_{turn}"), given, scratch, f"compared_{turn}")
        compared = compared.union(more)
        scratch.drop(f"mixed_{turn}", f"best_{turn}")
    mixed = mixed.drop("low")
    others = mixed.select("sig", F.col("doc").alias("b"), F.col("n").alias("m"), F.col("common").alias("most"), F.col("component").alias("other"))
    left = (mixed.join(others, "sig").filter("component <> other and (m < n or m = n and b < doc) and 9 * least(common, most) >= 4 * (n + m)").groupBy(F.col("doc").alias("a"), "b").count()
            .join(compared.select("a", "b"), ["a", "b"], "left_anti"))
    later = similar_pairs(scratch.keep(possible_pairs(left, profile).select("a", "b"), "left"), given, scratch, "later")
    component = connected_components(compared.union(later).filter("near"), scratch)
    scratch.drop("shared", f"mixed_{turn}", "left")
    classed = classes.join(component, F.col("class") == F.col("node"), "left").select("n", "d1", "d2", F.coalesce("component", "class").alias("component"))
    return (sized.join(classed, ["n", "d1", "d2"], "left")
            .select(F.col("doc").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id")))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept: the one with the smallest id."""
    gone = Scratch(docs.sparkSession, "distinct").keep(near_duplicates(docs).filter("component_id <> doc_id").select("doc_id"), "gone")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word runs."""
    return near_duplicates(read_table(spark, root, "documents"))

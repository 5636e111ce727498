"""Runs of words that repeat periodically at least three times over, and texts without the repeats.

Periods are sought by octaves.  For periods from b to 2b-1 a text is cut into
tiles of b words, each solved by itself: it reads the words from one tile
before its boundary to three after it.  The Z-function at the boundary says how
far the text there agrees with itself one period later.  A periodic stretch
fills at least one tile, so only the tiles where it begins and where it ends
give a fragment.  Fragments meet by document and period, which joins each
beginning to its end however many tiles lie between.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.words import Words, mix, slices, split_words
from macropanel.session import Scratch

SHORTEST = 24
TIMES = 3
SMALLEST_TILE = 8  # a stretch of SHORTEST words agrees with itself for 2 * SMALLEST_TILE - 1 words at least, whatever its period
RUNS = "array<struct<start:int,length:int,period:int>>"
FRAGMENTS = "array<struct<period:int,at:int>>"


class Tiles:
    """Equality of stretches of a run of documents, by hashes of all stretches whose length is a power of two."""

    def __init__(self, words: Words):
        self.size = len(words.hashes)
        self.hashes = [words.hashes]
        self.document = np.repeat(np.arange(len(words.counts)), words.counts)
        self.first, self.last = (np.repeat(b, words.counts) for b in (words.bounds[:-1], words.bounds[1:]))

    def grow(self) -> None:
        """Add the hashes of stretches twice as long as the longest so far."""
        half, n = self.hashes[-1], 1 << len(self.hashes) - 1
        whole = np.zeros(self.size, np.uint64)
        if self.size > n:
            whole[:-n] = mix(half[:-n] * np.uint64(0x9E3779B97F4A7C15) + half[n:])
        self.hashes.append(whole)

    def agree(self, a: np.ndarray, b: np.ndarray, level: int) -> np.ndarray:
        """Whether 2**level words from a on equal those from b on, b > a; never across the end of a document."""
        n, inside = 1 << level, b + (1 << level) <= self.last[a]
        out = np.zeros(len(a), bool)
        out[inside] = self.hashes[level][a[inside]] == self.hashes[level][b[inside]]
        return out

    def forward(self, a: np.ndarray, period: np.ndarray, level: int) -> np.ndarray:
        """Values of the Z-function: how many words from a on recur one period later, below 2**level."""
        length = np.zeros(len(a), np.int64)
        for k in range(level - 1, -1, -1):
            length += self.agree(a + length, a + length + period, k).astype(np.int64) << k
        return length

    def backward(self, a: np.ndarray, period: np.ndarray, level: int) -> np.ndarray:
        """The same for the words before a, read backwards."""
        length = np.zeros(len(a), np.int64)
        for k in range(level - 1, -1, -1):
            at = a - length - (1 << k)
            inside = at >= self.first[a]
            length[inside] += self.agree(at[inside], (at + period)[inside], k).astype(np.int64) << k
        return length

    def primitive(self, a: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from a on are not themselves a shorter stretch repeated."""
        out = np.ones(len(a), bool)
        left = period.copy()
        factor = 2
        while len(left) and factor * factor <= left.max():
            divides = left % factor == 0
            if divides.any():
                out[divides] &= ~self._recurs(a[divides], period[divides], period[divides] // factor)
                while divides.any():
                    left[divides] //= factor
                    divides = left % factor == 0
            factor += 1
        rest = left > 1
        out[rest] &= ~self._recurs(a[rest], period[rest], period[rest] // left[rest])
        return out

    def _recurs(self, a: np.ndarray, period: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from a on have the period ``shorter``: two overlapping stretches cover them."""
        length = period - shorter
        level = np.frexp(length.astype(float))[1] - 1
        out = np.zeros(len(a), bool)
        for k in np.unique(level).tolist():
            of = level == k
            b, end = a[of], a[of] + length[of] - (1 << k)
            out[of] = self.agree(b, b + shorter[of], k) & self.agree(end, end + shorter[of], k)
        return out


def fragments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(document, period, place, whether it ends there) of the beginnings and ends of periodic stretches."""
    tiles, found = Tiles(words), []
    level, longest = SMALLEST_TILE.bit_length() - 1, int(words.counts.max(initial=0))
    for _ in range(level):
        tiles.grow()
    within = np.arange(tiles.size) - tiles.first
    while longest >= max(SHORTEST, TIMES << level):
        tile = 1 << level
        for octave in (0, tile) if tile == SMALLEST_TILE else (tile,):
            # Every place belongs to one period of the octave: that from the last boundary at least ``octave`` words before it.
            period = within % tile + octave
            place = np.flatnonzero((period > 0) & (period <= within))
            place = place[tiles.hashes[level][place - period[place]] == tiles.hashes[level][place]]
            period = period[place]
            keep = tiles.agree(place - period, place, level)
            place, period = place[keep], period[keep]
            keep = tiles.primitive(place - period, period)
            period, boundary = period[keep], (place - period)[keep]
            before = tiles.backward(boundary, period, level + 1)
            after = np.zeros(len(boundary), np.int64)
            more = boundary + tile + period < tiles.last[boundary]
            after[more] = tiles.forward((boundary + tile)[more], period[more], level + 1)
            for ends, at, length in ((False, boundary - before, before), (True, boundary + tile + after + period, after)):
                own = length < tile  # else the stretch goes on through the whole next tile, which tells where it stops
                found.append((tiles.document[boundary[own]], period[own], (at - tiles.first[boundary])[own], np.full(int(own.sum()), ends)))
        level += 1
        tiles.grow()
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _lists(of: np.ndarray, rows: int, *columns: np.ndarray) -> pa.ListArray:
    """An Arrow list of (period, at) for each of ``rows`` documents."""
    order = np.argsort(of, kind="stable")
    parts = [pa.array(c[order].astype(np.int32)) for c in columns]
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(of[order], np.arange(rows + 1)).astype(np.int32)), pa.StructArray.from_arrays(parts, ["period", "at"]))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the fragments to the rows that have any."""
    for batch in batches:
        for part in slices(batch):
            of, period, at, ends = fragments(split_words(part.column("text")))
            ends = ends.astype(bool)
            held = np.zeros(part.num_rows, bool)
            held[of] = True
            rows = pa.RecordBatch.from_arrays([*part.columns, _lists(of[~ends], part.num_rows, period[~ends], at[~ends]),
                                               _lists(of[ends], part.num_rows, period[ends], at[ends])], [*part.schema.names, "starts", "ends"])
            yield rows.filter(pa.array(held))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave one period of every run; texts without runs keep all words."""
    for batch in batches:
        for part in slices(batch):
            out = []
            for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    for run in runs:
                        change[run["start"] + run["period"]] += 1
                        change[run["start"] + run["length"]] -= 1
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                out.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("runs"), pa.array(out, pa.binary()).cast(pa.string())], ["id", "runs", "kept_text"])


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows without fragments, which need no other task."""
    for batch in batches:
        for part in slices(batch):
            plain = np.ones(part.num_rows, bool)
            plain[fragments(split_words(part.column("text")))[0]] = False
            rows = part.filter(pa.array(plain))
            yield rows.append_column("runs", pa.nulls(rows.num_rows, pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "length", "period")]))))


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: id, ``runs`` by start and period, and ``kept_text``, the words left, joined by a space.

    A run is a stretch of at least 24 words, and three times its smallest
    period, that no word beside it extends.  All of it but its first period
    goes.  Null and empty texts have no words; ids may be null or repeated;
    other columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "periodic_runs")
    text = F.col(text_column).cast("string")
    given = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text).alias("key"), text.alias("text"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in given.schema)
    solved = scratch.keep(given.mapInArrow(_solve, f"{schema}, starts {FRAGMENTS}, ends {FRAGMENTS}"), "solved")
    pieces = solved.select("key", F.inline("starts"), F.lit(False).alias("ends")).union(solved.select("key", F.inline("ends"), F.lit(True).alias("ends")))
    places = lambda ends: F.array_sort(F.collect_set(F.when(F.col("ends") == ends, F.col("at"))))
    stitched = pieces.groupBy("key", "period").agg(places(False).alias("start"), places(True).alias("end"))
    runs = (stitched.select("key", "period", F.inline(F.arrays_zip("start", "end")))
            .select("key", F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period").alias("run"))
            .filter(F.col("run.length") >= F.greatest(F.lit(SHORTEST), TIMES * F.col("run.period")))
            .groupBy("key").agg(F.collect_list("run").alias("runs")))
    by_place = F.array_sort("runs", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"]))
    result = f"id {given.schema['id'].dataType.simpleString()}, runs {RUNS}, kept_text string"
    joined = solved.select("id", "key", "text").join(runs, "key", "left").select("id", "text", by_place.alias("runs")).mapInArrow(_collapse, result)
    left = given.mapInArrow(lambda batches: _collapse(_plain(batches)), result)  # one Python process for both
    return joined.union(left).select(F.col("id").alias(id_column), F.coalesce("runs", F.lit([]).cast(RUNS)).alias("runs"), "kept_text")

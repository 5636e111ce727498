"""Quality scores for documents by co-training two views of them.

One classifier sees what a text looks like, the other only the page's metadata.
Both start from the labelled documents.  In each round a view labels the
unlabelled documents it is surest about, and the other view learns from them.
At the end each view is calibrated on labelled documents kept apart, and a
last small model weighs the two, so that a view that knows little says little.
All unlabelled documents take part in every round: tasks add up what the fits
need of them, and only these sums reach the driver.  Labelled documents beyond
a bound are left out of the fits.  Every document is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.words import raw_text, slices, split_words
from macropanel.session import Scratch
from macropanel.sources.tables import read_table

LABELLED_ROWS = 20_000
ROUNDS = 4
SURE = 0.97
METADATA_BUCKETS = 32
BESIDE = ((2, 4), (4, 4), (4, 5), (5, 4))  # punctuation after a small letter, after its like, before a space, after one
PUNCTUATION = [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]


def content_features(texts: pa.Array) -> np.ndarray:
    """Shares of character kinds, of punctuation beside other kinds, of repeated words and lines, and mean word length, per text."""
    data, offsets = raw_text(texts)
    size = np.maximum(np.diff(offsets), 1)

    def share(hit: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(hit)))[offsets]) / size

    kind = np.zeros(256, np.uint8)
    for code, members in enumerate((range(65, 91), range(97, 123), range(48, 58), PUNCTUATION, (9, 10, 13, 32), range(128, 256)), 1):
        kind[list(members)] = code
    kinds = kind[data]
    before = np.zeros_like(kinds)
    before[1:] = kinds[:-1]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0  # a text's first character follows none
    twice = np.zeros(len(data), bool)
    twice[1:] = (data[1:] == data[:-1]) & (kinds[1:] == 4) & (before[1:] == 4)
    beside = [share((before == one) & (kinds == two)) for one, two in BESIDE]
    words = split_words(texts)
    counts = np.maximum(words.counts, 1)
    of = np.repeat(np.arange(len(texts)), words.counts)
    same = np.zeros(len(of), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((words.hashes, of))
    new = np.ones(len(of), bool)
    new[1:] = (words.hashes[order][1:] != words.hashes[order][:-1]) | (of[order][1:] != of[order][:-1])
    per_text = lambda hit: np.bincount(of, hit, len(texts)) / counts
    return np.column_stack([*(share(kinds == code) for code in range(1, 7)), share(twice), share(data == 10), per_text(same), per_text(new),
                            np.minimum(size / counts, 50) / 10, np.log1p(counts), words.counts == 0, *beside])


def metadata_features(rows: pa.RecordBatch) -> np.ndarray:
    """Source and language as hashed indicators, and the recorded length."""
    out = np.zeros((rows.num_rows, METADATA_BUCKETS + 2))
    for name in ("source", "lang"):
        coded = pc.fill_null(rows.column(name), "").dictionary_encode()
        bucket = np.array([zlib.crc32(f"{name}={value}".encode()) % METADATA_BUCKETS for value in coded.dictionary.to_pylist()], int)
        out[np.arange(rows.num_rows), bucket[coded.indices.to_numpy()]] = 1
    length = pc.fill_null(rows.column("n_chars"), 0).to_numpy(zero_copy_only=False)
    out[:, -2:] = np.column_stack([np.log1p(np.maximum(length, 0)), length <= 0])
    return out


@dataclass
class Logistic:
    """Ridge-penalised logistic regression on standardised columns."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def start(cls, spread: np.ndarray) -> Logistic:
        """A model without knowledge for rows of this ``spread``."""
        (*total, count), (*squares, _) = spread
        mean = np.array(total) / count
        return cls(mean, np.sqrt(np.maximum(np.array(squares) / count - mean ** 2, 0)) + 1e-6, np.zeros(len(mean) + 1))

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Logistic:
        return fit_together([x], [y])[0]

    def slope(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient of the log likelihood, and below it the curvature matrix; those of parts of the rows add up."""
        z = np.column_stack([np.clip((x - self.mean) / self.scale, -20, 20), np.ones(len(x))])
        p = chance(np.clip(z @ self.weights, -30, 30))
        return np.vstack([z.T @ (y - p), (z * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ z])

    def climb(self, slope: np.ndarray, penalty: float = 1.0) -> float:
        """Take one Newton step and return its length."""
        ridge = np.full(len(self.weights), penalty)
        ridge[-1] = 1e-3
        step = np.linalg.solve(slope[1:] + np.diag(ridge), slope[0] - ridge * self.weights)
        longest = np.abs(step).max()
        self.weights = self.weights + step * min(1.0, 5 / max(longest, 1e-9))
        return longest

    def odds(self, x: np.ndarray) -> np.ndarray:
        """Log odds of good quality."""
        z = np.clip((x - self.mean) / self.scale, -20, 20)
        return np.clip(z @ self.weights[:-1] + self.weights[-1], -30, 30)


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-odds))


def spread(x: np.ndarray) -> np.ndarray:
    """Sums and sums of squares of the columns, each followed by the number of rows; those of parts of the rows add up."""
    return np.column_stack([[x.sum(0), (x ** 2).sum(0)], [len(x)] * 2])


#: From a view's number, its rows and their labels to sums over the rows.
Measure = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
#: Applies a measure to rows held elsewhere and returns their sums for each view.
Elsewhere = Callable[[Measure], list[np.ndarray]]


def fit_together(views: list[np.ndarray], labels: list[np.ndarray], elsewhere: Elsewhere | None = None) -> list[Logistic]:
    """One model per view, fitted on the rows given and on those held ``elsewhere``."""

    def total(measure: Measure) -> list[np.ndarray]:
        here = [measure(i, x, y) for i, (x, y) in enumerate(zip(views, labels))]
        return here if elsewhere is None else [a + b for a, b in zip(here, elsewhere(measure))]

    models = [Logistic.start(s) for s in total(lambda i, x, y: spread(x))]
    for _ in range(30):
        if max([m.climb(s) for m, s in zip(models, total(lambda i, x, y: models[i].slope(x, y)))]) < 1e-6:
            break
    return models


@dataclass
class CoTrained:
    """Both views, their calibrations and the model that combines them; no views: everything is kept."""

    views: tuple[Logistic, ...] = ()
    calibrated: tuple[Logistic, ...] = ()
    combined: Logistic | None = None

    @classmethod
    def fit(cls, views: list[np.ndarray], labels: np.ndarray, pool: Callable[[list[Logistic]], Elsewhere]) -> CoTrained:
        """``labels``: 1 good, 0 bad.  A fifth of each kind is kept apart for calibration.

        ``pool`` gives, for two models, the unlabelled rows that each is sure about as the other's rows.
        """
        apart = np.concatenate([np.flatnonzero(labels == kind)[::5] for kind in (0, 1)])
        learn = np.setdiff1d(np.arange(len(labels)), apart)
        if any(len(np.unique(labels[part])) < 2 for part in (apart, learn)):
            return cls()
        known = [x[learn] for x in views], [labels[learn]] * len(views)
        models = fit_together(*known)
        for _ in range(ROUNDS):
            models = fit_together(*known, pool(models))
        odds = [m.odds(x[apart])[:, None] for m, x in zip(models, views)]
        scaled = [Logistic.fit(o, labels[apart]) for o in odds]
        both = np.column_stack([s.odds(o) for s, o in zip(scaled, odds)])
        return cls(tuple(models), tuple(scaled), Logistic.fit(both, labels[apart]))

    def score(self, views: list[np.ndarray]) -> list[np.ndarray]:
        """Chances of good quality by content, by metadata and by both."""
        if self.combined is None:
            return [np.ones(len(views[0]))] * 3
        odds = [s.odds(m.odds(x)[:, None]) for m, s, x in zip(self.views, self.calibrated, views)]
        return [*map(chance, odds), chance(self.combined.odds(np.column_stack(odds)))]


VIEWS = ("content", "metadata")


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def taught_rows(pool: DataFrame, teachers: list[Logistic]) -> Elsewhere:
    """The rows of ``pool`` that one view's teacher is sure about, as rows of the other view."""

    def elsewhere(measure: Measure) -> list[np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                views = [_matrix(batch.column(c)) for c in VIEWS]
                told = [chance(t.odds(x)) for t, x in zip(teachers, views)][::-1]
                sure = [(p >= SURE) | (p <= 1 - SURE) for p in told]
                part = [measure(i, x[s], p[s] >= 0.5) for i, (x, s, p) in enumerate(zip(views, sure, told))]
                sums = part if sums is None else [a + b for a, b in zip(sums, part)]
            if sums is not None:
                yield pa.RecordBatch.from_arrays([_lists(s.reshape(1, -1)) for s in sums], list(VIEWS))

        sums = pool.select(*VIEWS).mapInArrow(add, "content array<double>, metadata array<double>").toArrow()
        return [_matrix(sums.column(c)).sum(0).reshape(-1, len(t.weights)) if sums.num_rows else np.zeros(1) for c, t in zip(VIEWS, teachers)]

    return elsewhere


def train_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> CoTrained:
    """Fit the views on at most ``labelled_rows`` labelled documents, chosen by hash, and on all unlabelled ones."""
    marked = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("label"))
    chosen = marked.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), _lists(content_features(part.column("text"))), _lists(metadata_features(part))],
                                                 ["doc_id", *VIEWS])

    scratch = Scratch(docs.sparkSession, "quality")
    measured = _typed(docs).mapInArrow(measure, "doc_id long, content array<double>, metadata array<double>")
    measured = scratch.keep(measured.join(marked, "doc_id", "left"), "measured")
    # The sample's size is bounded by the parameter, so it may be sent to every task and its features to the driver.
    rows = measured.join(F.broadcast(chosen), "doc_id", "left_semi").toArrow().sort_by("doc_id")
    if not rows.num_rows:
        return CoTrained()
    pool = measured.filter("label is null")
    model = CoTrained.fit([_matrix(rows.column(c)) for c in VIEWS], rows.column("label").to_numpy(), lambda teachers: taught_rows(pool, teachers))
    scratch.drop("measured")
    return model


def _typed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.col("n_chars").cast("long"))


def score_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5, **sample) -> DataFrame:
    """One row per document: chances of good quality by content, metadata and both, and ``kept``.

    Null and empty texts count as texts without words; null metadata is a value
    of its own.  Without labels of both kinds nothing can be learnt and every
    document is kept.  Repeated rows score alike; an empty table gives no rows.
    """
    model = train_quality(docs, labels, **sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chances = model.score([content_features(part.column("text")), metadata_features(part)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, chances), pa.array(chances[-1] >= least)],
                                                 ["doc_id", "p_content", "p_metadata", "p_quality", "kept"])

    return _typed(docs).mapInArrow(score, "doc_id long, p_content double, p_metadata double, p_quality double, kept boolean")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, **sample) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``score_quality`` would keep."""
    model = train_quality(docs, labels, **sample)
    typed = {"text": "string", "source": "string", "lang": "string", "n_chars": "long"}

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                chances = model.score([content_features(part.column("text")), metadata_features(part)])
                yield part.filter(pa.array(chances[-1] >= least))

    return docs.withColumns({c: F.col(c).cast(t) for c, t in typed.items()}).mapInArrow(keep, docs.withColumns({c: F.col(c).cast(t) for c, t in typed.items()}).schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))

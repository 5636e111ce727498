"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, with their columns; the last returns packed pieces.  ``run`` writes each
stage's result to the checkpoint folder and reads it again for the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from macropanel.llm.mixing import mixed_documents
from macropanel.llm.near_duplicates import distinct_documents
from macropanel.llm.packing import pack_documents
from macropanel.llm.personal_data import without_personal_data
from macropanel.llm.quality import good_documents
from macropanel.session import Scratch
from macropanel.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000


def in_small_batches(stage: Stage) -> Stage:
    """Hand texts to Python by the thousand at most: each takes kilobytes, and JVM and Python both hold a batch whole."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
            spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, read_table(spark, root, "labels"))


@in_small_batches
def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return distinct_documents(docs)


@in_small_batches
def remove_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data, and words that reveal it, by their kind."""
    return without_personal_data(docs)


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source to its target weight."""
    return mixed_documents(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise and pack the documents into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("personal data", remove_personal_data),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed training sequences from the ``documents`` and ``labels`` tables of the folder ``root``."""
    scratch, docs = Scratch(spark, "pipeline"), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, root), str(number))
        if number:
            scratch.drop(str(number - 1))
    return docs

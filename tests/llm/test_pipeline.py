"""The corpus pipeline's stages on a small table, each working on what the one before kept."""

from __future__ import annotations

from corpus_pipeline import STAGES
from macropanel.session import Scratch


def test_stages_chain_and_take_effect(spark, small_tables):
    docs = spark.read.parquet(str(small_tables / "documents.parquet"))
    columns, rows, scratch = docs.columns, [docs.count()], Scratch(spark, "test")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, str(small_tables)), str(number))
        rows.append(docs.count())
        assert number == len(STAGES) - 1 or docs.columns == columns
    assert rows[0] > rows[1] > rows[2] == rows[3] and rows[5] > 0
    assert docs.filter("length > 1024 or length < 1").count() == 0

"""Quality scores on held-out labels, and odd tables."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from macropanel.llm.quality import good_documents, metadata_features, score_quality, train_quality


def test_held_out_labels_are_predicted(spark, tables):
    docs, labels = (spark.read.parquet(str(tables / f"{t}.parquet")) for t in ("documents", "labels"))
    seen, unseen = labels.filter("doc_id % 3 > 0"), labels.filter("doc_id % 3 = 0")
    scored = score_quality(docs, seen)
    assert scored.count() == docs.count()
    held = scored.join(unseen, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()
    kept = {r.quality: r.kept for r in held}
    assert kept[1] >= 0.98 and kept[0] <= 0.1
    assert good_documents(docs, seen).count() == scored.filter("kept").count()


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([None, "", "some words", ("x", None), "w" * 5_000_000])
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (2, None, 0)], "doc_id long, quality int, toxic int")
    assert score_quality(docs, labels).filter("kept").count() == 5
    assert score_quality(docs.limit(0), labels).count() == 0
    clashing = docs.withColumn("label", F.lit("own")).withColumn("kept", F.lit(0))
    assert good_documents(clashing, labels).columns == clashing.columns


def test_a_rare_source_among_many_unlabelled_documents_is_learnt(spark):
    """The source's pages come last in the order of hashes, and only their texts tell that they are bad."""
    last = Window.orderBy(F.xxhash64("doc_id").desc())
    rare = F.row_number().over(last) <= 200
    good = F.concat(F.lit("The harvest of year "), F.col("doc_id"), F.lit(" was good, and people were glad."))
    docs = (spark.range(24_000).select(F.col("id").alias("doc_id")).withColumn("rare", rare & (F.col("doc_id") >= 400))
            .withColumn("bad", F.col("rare") | (F.col("doc_id") < 200))
            .select("doc_id", F.when(F.col("bad"), "$$$ !!! $$$ !!!").otherwise(good).alias("text"), F.lit("en").alias("lang"),
                    F.when(F.col("rare"), "rare").otherwise("web").alias("source"), F.lit(50).alias("n_chars")))
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") >= 200).cast("int").alias("quality"))
    pages = docs.filter("doc_id >= 400").dropDuplicates(["source"]).orderBy("source").select("source", "lang", F.col("n_chars").cast("long")).toArrow()
    rare_odds, web_odds = train_quality(docs, labels).views[1].odds(metadata_features(pages.to_batches()[0]))
    assert rare_odds < 0 < web_odds

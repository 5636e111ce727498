"""Stored monthly summaries of every series' values across entities.

A month's summary is a quantile sketch with a digest of the values in it.
Sketches merge, so any range of months is answered without raw values, and an
update sketches only the months whose digest changed.  The table is kept in the
versions of ``plans.merge``: nothing is replaced in place, so an update stopped
halfway changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.plans.merge import read_newest, write_version

#: Size of a sketch: ranks are off by about 0.3% of the values, rarely by 0.5%, for at most 30 KB a series and month.
SKETCH_SIZE = 1000
QUANTILES = (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))
MONTH = ("series_code", "month")
STORED = (*MONTH, "n", "content", "sketch", "year")
PARTITIONS = ("series_code", "year")


def month_number(d: str) -> Column:
    """Months counted without gaps: year * 12 + month - 1."""
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def update_summaries(spark: SparkSession, current: DataFrame, path: str) -> DataFrame:
    """Bring the summaries at ``path`` up to date with the current values; returns them.

    Late and revised values renew the months they describe.  Months and series
    are bounded by the calendar and the catalog, so the list of changed months
    is small enough to send to every task.
    """
    values = current.select("series_code", month_number("obs_date").alias("month"), "entity_id", "obs_date", "value")
    held = values.groupBy(*MONTH).agg(F.count("value").alias("n"), F.bit_xor(F.xxhash64("entity_id", "obs_date", "value")).alias("content"))
    stored = read_newest(spark, path, PARTITIONS)
    changed = held if stored is None else held.join(stored.select(*MONTH, "n", "content"), [*MONTH, "n", "content"], "left_anti")
    changed = spark.createDataFrame(changed.collect(), changed.schema)  # at most one row per series and month
    if changed.isEmpty():
        return stored if stored is not None else changed.select("*", F.lit(None).cast("binary").alias("sketch"), F.lit(0).alias("year"))
    sketched = values.join(F.broadcast(changed.select(*MONTH)), list(MONTH), "left_semi").groupBy(*MONTH).agg(F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
    renewed = sketched.join(F.broadcast(changed), list(MONTH)).withColumn("year", F.floor(F.col("month") / 12).cast("int")).select(*STORED)
    if stored is not None:  # a year is stored whole: its other months go along
        years = changed.select("series_code", F.floor(F.col("month") / 12).cast("int").alias("year")).distinct()
        others = stored.join(F.broadcast(years), list(PARTITIONS), "left_semi").join(F.broadcast(changed.select(*MONTH)), list(MONTH), "left_anti")
        renewed = renewed.unionByName(others.select(*STORED))
    write_version(renewed, path, PARTITIONS)
    return read_newest(spark, path, PARTITIONS)


def rolling_quantiles(summaries: DataFrame, months: int = 12, quantiles: Sequence[tuple[str, float]] = QUANTILES) -> DataFrame:
    """Number and quantiles of each series' values over a month and the ones before it, ``months`` in all.

    Quantiles are values that occurred; only months in which the series has values get a row.
    """
    reached = summaries.select("series_code", F.col("month").alias("own"), "n", "sketch", F.explode(F.sequence("month", F.col("month") + (months - 1))).alias("month"))
    merged = reached.groupBy(*MONTH).agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"), F.max(F.col("own") == F.col("month")).alias("present")).filter("present")
    label = F.format_string("%04d-%02d", F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"))
    return merged.select("series_code", label.alias("month"), "n", *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles])

"""As-of join: beside every row, the latest row of another table up to its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_as_of(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, values: Sequence[str], time_range: Column) -> DataFrame:
    """Left rows with the ``values`` of the right row of equal keys that has the latest ``time`` up to theirs.

    ``time_range`` names the stretch of time that a row lies in, such as its
    year; later stretches must compare greater.  Each task sorts one stretch of
    one key, and the last values of a stretch are carried into the later ones,
    so a key with a long history is split.  No left row is lost or repeated; one
    without an earlier right row, or without keys or time, gets nulls.  Of right
    rows with equal keys and time the one with the greatest values counts.
    """
    keys = list(keys)
    held = F.struct(time, *[F.col(v).alias(f"v{i}") for i, v in enumerate(values)])
    known = right.dropna(subset=[*keys, time]).select(*keys, time_range.alias("__range"), held.alias("__right"))
    rows = left.select(*keys, time_range.alias("__range"), F.struct(*left.columns).alias("__left"))
    # What each stretch ends with, carried over any number of stretches without right rows.
    ranges = rows.select(*keys, "__range").distinct().withColumn("__right", F.lit(None).cast(known.schema["__right"].dataType))
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.unionByName(ranges).groupBy(*keys, "__range").agg(F.max("__right").alias("__last"))
               .select(*keys, "__range", F.max("__last").over(earlier).alias("__right")).filter("__right is not null"))
    # Carried rows and right rows sort before left rows of the same time.
    both = known.unionByName(carried).unionByName(rows, allowMissingColumns=True)
    so_far = (Window.partitionBy(*keys, "__range").orderBy(F.coalesce(F.col(f"__left.{time}"), F.col(f"__right.{time}")), F.col("__left").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("__found", F.max("__right").over(so_far)).filter("__left is not null")
    known_time = F.col(f"__left.{time}").isNotNull()
    return found.select("__left.*", *[F.when(known_time, F.col(f"__found.v{i}")).alias(v) for i, v in enumerate(values)])

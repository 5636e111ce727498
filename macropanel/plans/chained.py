"""Chained price index per zone: members may join, leave or miss a month without moving its level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MEMBER = ("zone_code", "entity_id")


def membership_spans(members: DataFrame) -> DataFrame:
    """The weight of every zone member from one ``valid_from`` up to the next; ``since`` is its first.

    Rows without a weight above 0 don't count; of several from one day the
    largest ``member_id`` does.
    """
    weighted = members.filter((F.col("weight") > 0) & ~F.isnan("weight"))
    days = weighted.groupBy(*MEMBER, F.to_date("valid_from").alias("valid_from")).agg(F.max_by("weight", F.struct("member_id", "weight")).alias("weight"))
    member = Window.partitionBy(*MEMBER)
    return days.select(*MEMBER, "weight", "valid_from", F.lead("valid_from").over(member.orderBy("valid_from")).alias("until"), F.min("valid_from").over(member).alias("since"))


def monthly_prices(current: DataFrame, series_code: str) -> DataFrame:
    """The last price above 0 of each entity and month, and that of the month before (null without one)."""
    month = F.trunc("obs_date", "month").alias("month")
    prices = current.filter((F.col("series_code") == series_code) & (F.col("value") > 0)).groupBy("entity_id", month).agg(F.max_by("value", "obs_date").alias("price"))
    by_month = Window.partitionBy("entity_id").orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return prices.withColumn("earlier", F.when(follows, F.lag("price").over(by_month)))


def chained_zone_prices(current: DataFrame, members: DataFrame, series_code: str = "CPI_ALL") -> DataFrame:
    """Monthly index per zone, 100 at the start of each chain.

    A month's link is the weighted mean price change of the members that are
    priced and weighted in it and in the month before.  Without any, a new chain
    starts.  Zones are summed up per month before the windows, which then see
    one row per zone and month.
    """
    prices, spans = monthly_prices(current, series_code), membership_spans(members)
    inside = (F.col("month") >= F.col("valid_from")) & (F.col("until").isNull() | (F.col("month") < F.col("until")))
    both = F.col("earlier").isNotNull() & (F.col("since") <= F.add_months("month", -1))
    weight = F.when(both, F.col("weight"))
    links = prices.join(spans, "entity_id").filter(inside).groupBy("zone_code", "month").agg(
        F.try_divide(F.sum(weight * F.col("price") / F.col("earlier")), F.sum(weight)).alias("link"), F.count(weight).cast("int").alias("members_used")
    )
    by_month = Window.partitionBy("zone_code").orderBy("month")
    chained = links.withColumn("chain", F.count_if(F.col("link").isNull()).over(by_month).cast("int"))
    along = Window.partitionBy("zone_code", "chain").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return chained.select("zone_code", F.date_format("month", "yyyy-MM").alias("month"), F.product(F.coalesce("link", F.lit(100.0))).over(along).alias("price_index"), "link", "members_used", "chain")


def chain_breaks(chained: DataFrame) -> DataFrame:
    """Months in which a zone's chain starts anew, with the last month and level of the chain before."""
    by_month = Window.partitionBy("zone_code").orderBy("month")
    before = chained.select("zone_code", "month", "chain", "link", F.lag("month").over(by_month).alias("last_month"), F.lag("price_index").over(by_month).alias("last_index"))
    return before.filter("link is null and chain > 1").drop("link")

"""Feed observations: validation, current values and quarterly resampling.

Plan shape at scale: the raw table is read once with column pruning; the
catalog (fixed size) is broadcast; the entity table is joined normally so
adaptive execution broadcasts it only when its runtime size is small, and
splits skewed partitions otherwise.  Copies and revisions collapse in a
partial aggregate before the first shuffle, and data is reduced to quarters
before any window, so a hot series (the daily exchange rate) never sits whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.periods import date_period, period_label
from macropanel.operators.align import fill_own_range
from macropanel.settings import DEFAULT, FEED_FREQUENCIES, RESAMPLE_METHODS, Settings

KEY = ("entity_id", "series_code", "obs_date")
SERIES = ("entity_id", "series_code")


def feed_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows of daily, monthly and quarterly series (small, fixed size)."""
    return catalog.filter(F.col("frequency").isin(*FEED_FREQUENCIES))


def classify(obs: DataFrame, catalog: DataFrame, entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Observations with ``reason``: the first failed check, null when valid.

    Checks, in order: null value, NaN value, series not in the catalog (exact
    code, frequency D/M/Q), unknown entity, date outside the observation span.
    Negative values pass.
    """
    known_series = F.broadcast(feed_catalog(catalog).select("series_code", F.lit(True).alias("__series_ok")))
    known_entity = entities.select("entity_id", F.lit(True).alias("__entity_ok"))
    df = obs.join(known_series, "series_code", "left").join(known_entity, "entity_id", "left")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.isnan("value"), F.lit("nan_value"))
        .when(F.col("__series_ok").isNull(), F.lit("unknown_series"))
        .when(F.col("__entity_ok").isNull(), F.lit("unknown_entity"))
        .when(~F.col("obs_date").between(F.lit(settings.obs_start), F.lit(settings.obs_end)), F.lit("out_of_span"))
    )
    return df.withColumn("reason", reason).drop("__series_ok", "__entity_ok")


def valid_observations(obs: DataFrame, catalog: DataFrame, entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows passing every check of ``classify``.

    Written as plain conjuncts and semi-joins so the value and date checks
    reach the parquet scan (row groups outside the span are skipped) and the
    catalog and entity checks need no extra columns.
    """
    kept = obs.filter(
        F.col("value").isNotNull()
        & ~F.isnan("value")
        & F.col("obs_date").between(F.lit(settings.obs_start), F.lit(settings.obs_end))
    )
    known_series = F.broadcast(feed_catalog(catalog).select("series_code"))
    return kept.join(known_series, "series_code", "left_semi").join(
        entities.select("entity_id"), "entity_id", "left_semi"
    )


def quarantine(obs: DataFrame, catalog: DataFrame, entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every row that fails validation (each copy listed) with its first reason."""
    return (
        classify(obs, catalog, entities, settings)
        .filter(F.col("reason").isNotNull())
        .select("obs_id", "entity_id", "series_code", "obs_date", "reason")
    )


def _winner() -> F.Column:
    """Latest delivery wins: greatest ``loaded_at``, ties to the larger ``obs_id``."""
    return F.max_by(
        F.struct("value", "loaded_at", "obs_id"), F.struct("loaded_at", "obs_id")
    ).alias("__w")


def latest_values(valid: DataFrame, *kept: str) -> DataFrame:
    """One row per (entity, series, date): the winning delivery; ``kept`` names columns that follow from the key.

    ``max_by`` is idempotent on copies and combines partially, so repeated
    rows collapse map-side before the shuffle.
    """
    return valid.groupBy(*KEY, *kept).agg(_winner()).select(
        *KEY, F.col("__w.value").alias("value"), F.col("__w.loaded_at").alias("loaded_at"),
        F.col("__w.obs_id").alias("obs_id"), *kept,
    )


def current_values(valid: DataFrame) -> DataFrame:
    """Current table with ``revisions`` = distinct valid deliveries minus one.

    Two aggregation levels: copies of one delivery collapse first (keyed by
    ``obs_id``, combined map-side), then deliveries of a key are ranked.
    Neither level gathers a group's rows in memory.
    """
    deliveries = valid.groupBy(*KEY, "obs_id").agg(
        F.max("value").alias("value"), F.max("loaded_at").alias("loaded_at")
    )
    return deliveries.groupBy(*KEY).agg(_winner(), F.count(F.lit(1)).alias("n")).select(
        *KEY,
        F.col("__w.value").alias("value"),
        F.col("__w.loaded_at").alias("loaded_at"),
        F.col("__w.obs_id").alias("obs_id"),
        (F.col("n") - 1).cast("int").alias("revisions"),
    )


def clean_current(obs: DataFrame, catalog: DataFrame, entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Winning valid value per (entity, series, date), without revision counts."""
    return latest_values(valid_observations(obs, catalog, entities, settings))


def unknown_method_series(catalog: DataFrame) -> DataFrame:
    """Feed series whose quarterly rule is not one the jobs know (reported as errors)."""
    return feed_catalog(catalog).filter(~F.col("method").isin(*RESAMPLE_METHODS)).select(
        "series_code", "method", F.lit("unknown quarterly method").alias("error")
    )


def mean_by_date(value: str, obs_date: str) -> F.Column:
    """Mean of a quarter's values, added up in date order.

    A quarter has at most one value per date, so the list is short, and a fixed
    order gives the same double whatever the partitioning.
    """
    ordered = F.array_sort(F.collect_list(F.struct(obs_date, value)))
    total = F.aggregate(ordered, F.lit(0.0), lambda done, x: done + F.coalesce(x[value], F.lit(0.0)))
    return F.try_divide(total, F.count(value))


def resample_quarterly(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Quarterly value of each series by its catalog rule.

    ``mean`` averages the quarter's values; ``last`` and ``natif`` take the
    value with the latest date.  Series with another rule are dropped (see
    ``unknown_method_series``).  Output: entity_id, series_code, period,
    value, n_obs.
    """
    rules = F.broadcast(
        feed_catalog(catalog).filter(F.col("method").isin(*RESAMPLE_METHODS)).select("series_code", "method")
    )
    q = current.join(rules, "series_code").withColumn("period", date_period(F.col("obs_date")))
    agg = q.groupBy("entity_id", "series_code", "period", "method").agg(
        mean_by_date("value", "obs_date").alias("__mean"),
        F.max_by("value", "obs_date").alias("__last"),
        F.count(F.lit(1)).cast("int").alias("n_obs"),
    )
    value = F.when(F.col("method") == "mean", F.col("__mean")).otherwise(F.col("__last"))
    return agg.select("entity_id", "series_code", "period", value.alias("value"), "n_obs")


def resample_by_catalog(obs: DataFrame, catalog: DataFrame, entities: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every daily, monthly and quarterly series brought to quarters by its rule."""
    return resample_quarterly(clean_current(obs, catalog, entities, settings), catalog)


def vintage_panel(valid: DataFrame, catalog: DataFrame, vintages: Sequence[date]) -> DataFrame:
    """Quarterly values as they were known at the end of each vintage day, beside today's.

    A value known since one vintage stands until a later delivery replaces it,
    so a quarter is computed only for the vintages that changed it and then
    repeated up to the next change.  The one shuffle is by series and quarter.
    """
    quarter, days = ["entity_id", "series_code", "period"], sorted(set(vintages))
    now = len(days)  # stands for all deliveries, however late
    known = F.array(*[F.lit(d) for d in days])
    rules = feed_catalog(catalog).filter(F.col("method").isin(*RESAMPLE_METHODS)).select("series_code", "method")
    since = F.size(F.filter(known, lambda d: d < F.to_date("loaded_at")))
    dealt = valid.withColumns({"period": date_period(F.col("obs_date")), "since": since}).repartition(*quarter)
    states = dealt.groupBy(*quarter, "obs_date", "since").agg(_winner()).select(*quarter, "obs_date", "since", F.col("__w.value").alias("value"))
    until = F.coalesce(F.lead("since").over(Window.partitionBy(*quarter, "obs_date").orderBy("since")), F.lit(now + 1))
    changes = F.collect_set("since").over(Window.partitionBy(*quarter))
    states = states.select("*", until.alias("until"), changes.alias("changes"))
    standing = F.filter("changes", lambda c: (c >= F.col("since")) & (c < F.col("until")))
    values = states.withColumn("at", F.explode(standing)).groupBy(*quarter, "at").agg(
        mean_by_date("value", "obs_date").alias("mean"), F.max_by("value", "obs_date").alias("last"), F.count(F.lit(1)).cast("int").alias("n_obs")
    ).join(rules, "series_code").withColumn("value", F.when(F.col("method") == "mean", F.col("mean")).otherwise(F.col("last")))
    in_order = Window.partitionBy(*quarter).orderBy("at")
    final = F.last("value").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    spans = values.select("*", final.alias("final_value"), F.coalesce(F.lead("at").over(in_order), F.lit(now)).alias("next")).filter(F.col("at") < now)
    return spans.select(
        F.explode(F.slice(known, F.col("at") + 1, F.col("next") - F.col("at"))).alias("vintage"),
        "entity_id", "series_code", period_label(F.col("period")).alias("date"), "value", "n_obs", "final_value",
    )


def series_panel(resampled: DataFrame) -> DataFrame:
    """Quarterly series placed on every quarter of their own first..last range.

    Output: entity_id, series_code, period, value (null in gaps), n_obs,
    present.  Rows stay partitioned by series for the windows that follow.
    """
    return fill_own_range(resampled, SERIES, ("value", "n_obs"))


def labelled(df: DataFrame) -> DataFrame:
    return df.withColumn("date", period_label(F.col("period")))

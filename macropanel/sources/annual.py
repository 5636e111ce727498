"""Saved replies of the annual indicator service, flattened to yearly values.

A good body is ``[metadata, [entry, ...]]`` with entries holding ``date`` (a
year as text) and ``value``.  Bodies are parsed on the JVM as variants
(``try_parse_json``), so malformed or truncated text simply yields null and
never fails the job; the entry array is exploded with its position so that a
repeated year keeps the later entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.align import latest_by

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def response_entries(responses: DataFrame) -> DataFrame:
    """One row per entry of each response: response keys, pos, year, value, numeric.

    ``year`` is null unless ``date`` is an integer; ``numeric`` tells whether
    ``value`` is a JSON number.  Responses that do not parse, are not an
    array of two or more elements, or whose second element is not an array
    give no entries.
    """
    v = F.try_parse_json(F.col("body"))
    entries = F.try_variant_get(v, "$[1]", "array<variant>")
    well_formed = F.coalesce(F.try_variant_get(v, "$", "array<variant>"), F.array()).alias("__all")
    df = responses.select(
        "response_id", "entity_id", "indicator_code", "fetched_at", F.size(well_formed).alias("__n"),
        entries.alias("__entries"),
    ).filter((F.col("__n") >= 2) & F.col("__entries").isNotNull())
    df = df.select(
        "response_id", "entity_id", "indicator_code", "fetched_at",
        F.posexplode("__entries").alias("pos", "__e"),
    )
    raw_value = F.try_variant_get(F.col("__e"), "$.value", "variant")
    date_text = F.trim(F.try_variant_get(F.col("__e"), "$.date", "string"))
    numeric = raw_value.isNotNull() & F.schema_of_variant(raw_value).rlike(_NUMERIC_VARIANT)
    return df.select(
        "response_id", "entity_id", "indicator_code", "fetched_at", "pos",
        F.when(date_text.rlike(r"^-?\d{1,9}$"), date_text.try_cast("int")).alias("year"),
        F.when(numeric, F.try_variant_get(F.col("__e"), "$.value", "double")).alias("value"),
    )


def usable_responses(responses: DataFrame) -> DataFrame:
    """Response ids whose entry array holds at least one numeric, non-null value."""
    e = response_entries(responses).filter(F.col("value").isNotNull())
    return e.select("response_id").distinct()


def flatten_annual_responses(responses: DataFrame) -> DataFrame:
    """One value per entity, indicator and year from the latest usable response.

    Among usable responses of a pair the latest ``fetched_at`` wins, ties to
    the larger ``response_id``.  Entries with a null value or a non-integer
    date are dropped; a repeated year keeps the entry later in the array.
    """
    entries = response_entries(responses)
    usable = entries.filter(F.col("value").isNotNull())
    chosen = latest_by(
        usable.select("response_id", "entity_id", "indicator_code", "fetched_at").distinct(),
        ["entity_id", "indicator_code"], ["fetched_at", "response_id"], ["response_id"],
    )
    picked = usable.join(chosen, ["entity_id", "indicator_code", "response_id"], "left_semi").filter(
        F.col("year").isNotNull()
    )
    out = latest_by(picked, ["entity_id", "indicator_code", "year"], ["pos"], ["value", "response_id"])
    return out.select("entity_id", "indicator_code", "year", "value", "response_id")


def annual_source_status(responses: DataFrame, catalog: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity and annual indicator: ``OK`` with year count and range, else
    ``SKIP`` with ``no_response`` or ``unusable``.

    The expected indicators are read from the catalog, a fixed-size table of
    a few dozen rows, and spread over entities as a literal array.
    """
    codes = [r["series_code"] for r in catalog.filter(F.col("frequency") == "A").select("series_code").collect()]
    pairs = entities.select("entity_id").distinct().select(
        "entity_id", F.explode(F.array(*[F.lit(c) for c in codes]).cast("array<string>")).alias("indicator_code")
    )
    flat = flatten_annual_responses(responses).groupBy("entity_id", "indicator_code").agg(
        F.count(F.lit(1)).cast("int").alias("__n"), F.min("year").alias("__lo"), F.max("year").alias("__hi")
    )
    arrived = responses.select("entity_id", "indicator_code").distinct().withColumn("__arrived", F.lit(True))
    j = pairs.join(flat, ["entity_id", "indicator_code"], "left").join(arrived, ["entity_id", "indicator_code"], "left")
    ok = F.coalesce(F.col("__n"), F.lit(0)) > 0
    return j.select(
        "entity_id", "indicator_code",
        F.when(ok, F.lit("OK")).otherwise(F.lit("SKIP")).alias("status"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("__arrived").isNull(), F.lit("no_response"))
        .otherwise(F.lit("unusable")).alias("reason"),
        F.when(ok, F.col("__n")).otherwise(F.lit(0)).cast("int").alias("n_years"),
        F.when(ok, F.col("__lo")).alias("first_year"),
        F.when(ok, F.col("__hi")).alias("last_year"),
    )

"""Data-quality reports returned as DataFrames.

Coverage reports use one global aggregate over the panel (partial counts per
partition, a tiny final merge) and turn its single row into one row per column
with ``inline``; no shuffle of the panel is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import round_half_even


def column_coverage(df: DataFrame, columns: Sequence[str], low_pct: float = 90.0) -> DataFrame:
    """Per column: all rows, filled cells, percentage filled, flagged under ``low_pct``."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"__n{i}") for i, c in enumerate(columns)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_filled"))
            for i, c in enumerate(columns)
        ]
    )
    out = counts.select(F.col("__rows").alias("n_rows"), F.inline(rows))
    pct = round_half_even(F.try_divide(F.col("n_filled") * 100.0, F.col("n_rows")), 1)
    return out.select("column_name", "n_rows", "n_filled", pct.alias("pct_filled")).withColumn(
        "low", F.col("pct_filled") < F.lit(low_pct)
    )


def group_coverage(
    df: DataFrame, groups: Sequence[tuple[str, Sequence[str]]], ok_pct: float = 90.0, partial_pct: float = 50.0
) -> DataFrame:
    """Share of filled cells per column group over the columns that exist.

    ``OK`` from ``ok_pct``, ``PARTIEL`` from ``partial_pct``, else
    ``INCOMPLET``; ``ABSENT`` with a null share when no column of the group exists.
    """
    present = [(g, [c for c in cols if c in df.columns]) for g, cols in groups]
    filled = []
    for i, (_, cols) in enumerate(present):
        expr = sum((F.count(F.col(c)) for c in cols), F.lit(0).cast("bigint")) if cols else F.lit(0).cast("bigint")
        filled.append(expr.alias(f"__f{i}"))
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *filled)
    rows = F.array(
        *[
            F.struct(
                F.lit(g).alias("group"),
                F.lit(len(cols)).cast("int").alias("n_columns"),
                F.col(f"__f{i}").alias("__filled"),
            )
            for i, (g, cols) in enumerate(present)
        ]
    )
    out = counts.select("__rows", F.inline(rows))
    share = F.when(
        F.col("n_columns") > 0,
        round_half_even(F.try_divide(F.col("__filled") * 100.0, F.col("__rows") * F.col("n_columns")), 1),
    )
    status = (
        F.when(F.col("n_columns") == 0, F.lit("ABSENT"))
        .when(F.col("share") >= ok_pct, F.lit("OK"))
        .when(F.col("share") >= partial_pct, F.lit("PARTIEL"))
        .otherwise(F.lit("INCOMPLET"))
    )
    return out.select("group", "n_columns", share.alias("share")).withColumn("status", status)


def null_periods(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str = "period", label: str = "date", k: int = 4
) -> DataFrame:
    """Per key and column with nulls: their count, the ``k`` earliest labels, how many more.

    Only the first ``k`` null cells of each column are gathered (ranked by a
    window), so no group is collected whole.
    """
    long = df.select(
        *keys, order, label,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("__null")) for c in columns])).alias("__c"),
    ).select(*keys, order, label, "__c.column_name", "__c.__null").filter(F.col("__null"))
    w = Window.partitionBy(*keys, "column_name").orderBy(order)
    ranked = long.withColumn("__rank", F.row_number().over(w))
    agg = ranked.groupBy(*keys, "column_name").agg(
        F.count(F.lit(1)).alias("n_null"),
        F.array_sort(F.collect_list(F.when(F.col("__rank") <= k, F.struct(F.col(order), F.col(label))))).alias("__first"),
    )
    return agg.select(
        *keys, "column_name", "n_null",
        F.array_join(F.transform("__first", lambda s: s[label]), ", ").alias("first_nulls"),
        (F.col("n_null") - F.size("__first")).alias("more"),
    )


def violations(df: DataFrame, predicate) -> DataFrame:
    """Rows that break a rule every row must meet; a null result is a violation."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))

"""Aligning series on a quarter spine, and combining sources.

A spine is generated per key with ``explode(sequence(lo, hi))``; no join
against a calendar table is needed.  Filling a series' own range reuses the
window exchange of the series (``lead`` gives the next quarter present), so
gaps are materialised without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.periods import period_label, quarter_spine
from macropanel.operators.windows import ordered


def fill_own_range(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], order: str = "period"
) -> DataFrame:
    """Every quarter from a series' first to its last row; gaps get null measures.

    Adds ``present`` (true on rows that existed).  Input must hold one row per
    key and quarter.
    """
    nxt = F.lead(F.col(order)).over(ordered(keys, order))
    out = df.select(*keys, F.col(order).alias("__own"), *measures, nxt.alias("__next")).select(
        *keys,
        "__own",
        *measures,
        F.explode(F.sequence(F.col("__own"), F.coalesce(F.col("__next") - 1, F.col("__own")))).alias("__p"),
    )
    own = F.col("__p") == F.col("__own")
    return out.select(
        *keys,
        F.col("__p").alias(order),
        *[F.when(own, F.col(m)).alias(m) for m in measures],
        own.alias("present"),
    )


def spine(keys_df: DataFrame, start: str, end: str, order: str = "period") -> DataFrame:
    """Every quarter of ``start..end`` for every distinct key row of ``keys_df``."""
    return keys_df.distinct().select("*", F.explode(quarter_spine(start, end)).alias(order))


def with_label(df: DataFrame, order: str = "period", name: str = "date") -> DataFrame:
    return df.withColumn(name, period_label(F.col(order)))


def filter_periods(df: DataFrame, start: int | None = None, end: int | None = None, order: str = "period") -> DataFrame:
    """Inclusive quarter range; either end may be open."""
    if start is not None:
        df = df.filter(F.col(order) >= start)
    if end is not None:
        df = df.filter(F.col(order) <= end)
    return df


def align_left(base: DataFrame, sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Left-join sources on the keys; on a column name clash the earlier column wins whole."""
    out = base
    for src in sources:
        keep = [c for c in src.columns if c in keys or c not in out.columns]
        out = out.join(src.select(*keep), list(keys), "left")
    return out


def latest_by(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_cols``.

    An aggregate (``max_by`` over a struct) rather than a ranking window, so it
    combines partially before the shuffle and a hot key never lands whole in
    one task.
    """
    pick = F.max_by(F.struct(*values), F.struct(*order_cols)).alias("__w")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"__w.{v}").alias(v) for v in values])


def outer_align(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer joins on the keys: every key found in any source is kept."""
    out = sources[0]
    for src in sources[1:]:
        out = out.join(src, list(keys), "full")
    return out


def select_catalog(
    df: DataFrame,
    columns: Sequence[str] | Sequence[tuple[str, str]],
    missing: str = "raise",
    extras: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and order catalogued columns.

    ``columns`` holds names or (source, output) pairs.  An absent column
    raises (``missing="raise"``), is left out (``"skip"``) or is added as a
    null double (``"null"``).  With ``extras`` the uncatalogued columns follow,
    in their current order.  ``keys`` lead the output.
    """
    if missing not in ("raise", "skip", "null"):
        raise ValueError(f"missing must be raise, skip or null, not {missing!r}")
    pairs = [(c, c) if isinstance(c, str) else tuple(c) for c in columns]
    absent = [src for src, _ in pairs if src not in df.columns]
    if absent and missing == "raise":
        raise ValueError(f"columns {absent} are missing; have {df.columns}")
    chosen = []
    for src, out in pairs:
        if src in df.columns:
            chosen.append(F.col(src).alias(out))
        elif missing == "null":
            chosen.append(F.lit(None).cast("double").alias(out))
    named = set(keys) | {src for src, _ in pairs}
    rest = [F.col(c) for c in df.columns if c not in named] if extras else []
    return df.select(*[F.col(k) for k in keys], *chosen, *rest)


def sort_periods(df: DataFrame, keys: Sequence[str], order: str = "period") -> DataFrame:
    """Entities, then ascending quarters; for export only, as windows sort themselves."""
    return df.orderBy(*keys, order)

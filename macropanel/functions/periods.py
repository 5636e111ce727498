"""Quarter keys and period labels as native Spark expressions.

A quarter is stored as the integer ``period = year * 4 + quarter - 1`` so that
consecutive quarters differ by one, ranges are plain ``between`` filters and
``sequence(lo, hi)`` enumerates a spine.  The human label is ``YYYY-Qn``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Quarter labels seen in statistical workbooks: 2008T3, 2008_T3, 2008Q3 and
# 2008-Q3 (year first), and T3_2008 (quarter first).  Letters are matched
# case-insensitively after upper-casing.
_YEAR_FIRST = r"^(\d{4})(?:T|_T|Q|-Q)([1-4])$"
_QUARTER_FIRST = r"^T([1-4])_(\d{4})$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_DAY_FIRST_DATE = r"^\d{2}/\d{2}/\d{4}$"
_EDGE_SPACE = r"^[\s\u00a0]+|[\s\u00a0]+$"


def quarter_period(year: Column, quarter: Column) -> Column:
    """Integer quarter key from a year and a quarter number 1-4."""
    return (year.cast("int") * 4 + quarter.cast("int") - 1).cast("int")


def date_period(d: Column) -> Column:
    """Quarter key of a date or timestamp."""
    return quarter_period(F.year(d), F.quarter(d))


def period_label(p: Column) -> Column:
    """``YYYY-Qn`` label of a quarter key."""
    return F.format_string("%d-Q%d", F.floor(p / 4).cast("int"), (p % 4 + 1).cast("int"))


def label_period(label: Column) -> Column:
    """Quarter key of a ``YYYY-Qn`` label; null for anything else."""
    m = r"^(\d{4})-Q([1-4])$"
    ok = label.rlike(m)
    return F.when(
        ok,
        quarter_period(F.regexp_extract(label, m, 1), F.regexp_extract(label, m, 2)),
    )


def label_to_period(label: str) -> int:
    """Quarter key of a ``YYYY-Qn`` label given as a Python string."""
    year, q = label.split("-Q")
    return int(year) * 4 + int(q) - 1


def period_to_label(period: int) -> str:
    return f"{period // 4}-Q{period % 4 + 1}"


def trim_text(text: Column) -> Column:
    """Strip leading and trailing white space, including non-breaking spaces."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def with_text_period(df: DataFrame, text: str, period: str = "period", obs_date: str | None = None) -> DataFrame:
    """Quarter key of a workbook label or date cell, added as ``period``.

    Accepts exactly 2008T3, T3_2008, 2008_T3, 2008Q3, 2008-Q3 (any letter
    case) and dates written ``YYYY-MM-DD`` or ``DD/MM/YYYY``; anything else (quarter 5,
    ``TOTAL``, notes) gives null.  With ``obs_date`` the parsed calendar date
    is kept too.  The text is trimmed once and each form is tested on that
    projection.
    """
    df = df.withColumn("__pt", F.upper(trim_text(F.col(text))))
    t = F.col("__pt")
    as_date = (
        F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(_DAY_FIRST_DATE), F.try_to_date(t, "dd/MM/yyyy"))
    )
    df = df.withColumn("__pd", as_date)
    p = (
        F.when(t.rlike(_YEAR_FIRST), quarter_period(F.regexp_extract(t, _YEAR_FIRST, 1), F.regexp_extract(t, _YEAR_FIRST, 2)))
        .when(t.rlike(_QUARTER_FIRST), quarter_period(F.regexp_extract(t, _QUARTER_FIRST, 2), F.regexp_extract(t, _QUARTER_FIRST, 1)))
        .otherwise(date_period(F.col("__pd")))
    )
    df = df.withColumn(period, p)
    if obs_date:
        df = df.withColumn(obs_date, F.col("__pd"))
    return df.drop("__pt", "__pd")


def quarter_spine(start: str, end: str) -> Column:
    """Array of every quarter key from ``start`` to ``end`` (labels, inclusive).

    Guarded so that an inverted range gives an empty array instead of counting
    down.
    """
    lo, hi = label_to_period(start), label_to_period(end)
    if lo > hi:
        return F.array().cast("array<int>")
    return F.sequence(F.lit(lo), F.lit(hi))

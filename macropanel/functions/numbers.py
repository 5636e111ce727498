"""Numeric helpers: rounding, guarded division and logs, text to number.

All are JVM-side expressions, so they stay inside whole-stage code generation
and behave the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_ANY_SPACE = r"[\s\u00a0]+"


def finite(c: Column) -> Column:
    """Null for NaN, the value otherwise.

    References ``c`` once, so wrapping large expressions does not grow the
    plan.  Infinities cannot arise from the guarded operators here (division
    goes through ``try_divide``, logs only see positive inputs).
    """
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals, NumPy style.

    ``rint(x * 10^d) / 10^d`` reproduces ``numpy.round``; Spark's ``round``
    rounds half up and ``bround`` works on the decimal expansion, so both can
    differ in the last digit.  Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10**digits)
    return finite(F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when the divisor is 0 or either side is null."""
    return finite(F.try_divide(num, den))


def percent_ratio(num: Column, den: Column) -> Column:
    """``num / den * 100``; null when the divisor is 0."""
    return finite(F.try_divide(num, den) * F.lit(100.0))


def growth_percent(x: Column, base: Column) -> Column:
    """``(x / base - 1) * 100``; null when the base is 0 or null."""
    return finite((F.try_divide(x, base) - F.lit(1.0)) * F.lit(100.0))


def ln_positive(c: Column) -> Column:
    """Natural log, null unless the input is strictly positive."""
    return F.when(c > 0, F.ln(c))


def ln_floored(c: Column, floor: float) -> Column:
    """Natural log of ``max(x, floor)``; a null input stays null."""
    return F.when(c.isNotNull(), F.ln(F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)))


def with_number(df: DataFrame, text: str, value: str = "value", status: str = "status") -> DataFrame:
    """Parse a workbook number cell into ``value`` and ``status``.

    White space anywhere is removed (padding and thousands separators) and a
    lone comma with no point is read as the decimal point.  ``status`` is
    ``blank`` for an absent or empty cell, ``ok`` for a number, else
    ``non_numeric``; ``value`` is null unless ``ok``.  Each step is its own
    projection so the text is cleaned once.
    """
    squeezed = F.regexp_replace(F.col(text), _ANY_SPACE, "")
    df = df.withColumn("__ns", squeezed)
    lone_comma = (F.length("__ns") - F.length(F.regexp_replace("__ns", ",", "")) == 1) & ~F.col("__ns").contains(".")
    df = df.withColumn("__nc", F.when(lone_comma, F.regexp_replace("__ns", ",", ".")).otherwise(F.col("__ns")))
    df = df.withColumn("__nv", F.when(F.col("__nc").rlike(_NUMBER), finite(F.col("__nc").try_cast("double"))))
    st = (
        F.when(F.col(text).isNull() | (F.col("__nc") == ""), F.lit("blank"))
        .when(F.col("__nv").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("non_numeric"))
    )
    return df.withColumns({value: F.col("__nv"), status: st}).drop("__ns", "__nc", "__nv")

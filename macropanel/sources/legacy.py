"""Old monthly reserve files (Latin-1 CSV) spliced before the workbook reserves.

A legacy file has a heading line, then ``date,value`` rows; files sit in one
folder per entity (``<folder>/<entity_code>/<file>.csv``).  Monthly values are
brought to quarters by the last non-null value, kept up to the legacy end
quarter, and followed by the workbook reserves (scaled and rounded) from
their first quarter on; a gap between the two stays a gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from macropanel.functions.numbers import round_half_even
from macropanel.functions.periods import date_period, label_to_period, period_label

def decode_legacy(files: DataFrame) -> DataFrame:
    """Rows of legacy files (path, content): entity_code, obs_date, value, line.

    The first line of each file is a heading.  Rows without a date or a number
    are dropped; ``12,5`` is 12.5, quoted or not.
    """
    lines = F.split(F.decode("content", "ISO-8859-1"), "\r\n|\r|\n")
    rows = files.select(F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("entity_code"), F.posexplode(lines).alias("line", "text")).filter("line > 0")
    day = F.trim(F.translate(F.substring_index("text", ",", 1), '"', ""))
    number = F.regexp_replace(F.regexp_extract("text", "^[^,]*,(.*)$", 1), r'[\s\u00A0"]', "")
    return rows.select(
        "entity_code",
        F.coalesce(F.try_to_date(day, "yyyy-MM-dd"), F.try_to_date(day, "dd/MM/yyyy")).alias("obs_date"),
        F.when(number.rlike(r"^[+-]?[0-9]+([.,][0-9]*)?$"), F.translate(number, ",", ".").try_cast("double")).alias("value"),
        "line",
    ).filter("obs_date is not null and value is not null")


def read_legacy_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every legacy CSV under ``folder``; none if there is no such folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    try:
        return decode_legacy(reader.load(folder))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], "entity_code string, obs_date date, value double, line int")


def quarter_last(monthly: DataFrame) -> DataFrame:
    """Last value of each entity's quarter by date; of a month entered twice, the later line."""
    q = monthly.withColumn("period", date_period(F.col("obs_date")))
    return q.groupBy("entity_code", "period").agg(F.max_by("value", F.struct("obs_date", "line")).alias("value"))


def splice_legacy_reserves(
    legacy: DataFrame,
    workbook_reserves: DataFrame,
    legacy_end: str = "2008-Q4",
    workbook_start: str = "2009-Q4",
    divisor: float = 1.0,
) -> DataFrame:
    """Legacy quarters up to ``legacy_end`` then workbook reserves from
    ``workbook_start`` (``fx_reserves / divisor`` rounded to 1 decimal).

    ``workbook_reserves`` is the reserves dataset with its quarter key.
    Output: entity_code, date, reserves, source, period.
    """
    old = quarter_last(legacy).filter(F.col("period") <= label_to_period(legacy_end)).select(
        "entity_code", "period", F.col("value").alias("reserves"), F.lit("legacy").alias("source")
    )
    new = workbook_reserves.filter(F.col("period") >= label_to_period(workbook_start)).select(
        "entity_code", "period",
        round_half_even(F.col("fx_reserves") / F.lit(divisor), 1).alias("reserves"),
        F.lit("workbook").alias("source"),
    )
    out = old.unionByName(new)
    return out.select("entity_code", period_label(F.col("period")).alias("date"), "reserves", "source", "period")

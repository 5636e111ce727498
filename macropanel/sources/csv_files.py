"""Headed UTF-8 CSV datasets (such as datasets exported by other tools).

Spark's CSV reader skips a leading byte-order mark and accepts CRLF line
ends; the schema is given, so nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def read_series_csv(spark: SparkSession, path: str, schema: str, required: bool = True) -> DataFrame | None:
    """The CSV dataset at ``path`` with ``schema``.

    A missing required input raises; a missing optional one gives None, and
    the caller builds without it.
    """
    try:
        df = spark.read.option("header", "true").option("enforceSchema", "false").schema(schema).csv(path)
        df.schema  # resolves the path now, so a missing input is reported here
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) and not required:
            return None
        raise

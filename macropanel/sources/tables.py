"""Readers of the raw input tables (one parquet dataset per table).

Each reader selects and types the columns the jobs use, so that Catalyst
prunes the parquet scan to them and later filters are pushed into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATIONS_COLUMNS = ("obs_id", "entity_id", "series_code", "obs_date", "value", "loaded_at", "provider")
OBSERVATIONS_SCHEMA = (
    "obs_id bigint, entity_id bigint, series_code string, obs_date date, value double, "
    "loaded_at timestamp_ntz, provider string"
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming the parquet data at ``path``.

    A file stream watches a folder; a table stored as a single file is
    streamed from its folder with a filter on its file name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return str(hpath.getParent().toString()), hpath.getName()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the file or folder at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(hpath).getLength()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def check_columns(df: DataFrame, required: tuple[str, ...], table: str) -> None:
    """Raise when an input lacks a column the jobs need (schema check, no data read)."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks columns {missing}; has {df.columns}")


def observations(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "observations")
    check_columns(df, OBSERVATIONS_COLUMNS, "observations")
    return df.select(
        F.col("obs_id").cast("bigint").alias("obs_id"),
        F.col("entity_id").cast("bigint").alias("entity_id"),
        F.col("series_code").cast("string").alias("series_code"),
        F.col("obs_date").cast("date").alias("obs_date"),
        F.col("value").cast("double").alias("value"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        F.col("provider").cast("string").alias("provider"),
    )


def series_catalog(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "series_catalog")
    check_columns(df, ("series_code", "frequency", "method", "column_name", "divisor"), "series_catalog")
    return df


def entities(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "entities")
    check_columns(df, ("entity_id", "entity_code", "zone_code"), "entities")
    return df


def sheet_cells(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "sheet_cells")
    check_columns(df, ("path", "sheet", "row", "col", "text"), "sheet_cells")
    return df.select(
        "path", "sheet", F.col("row").cast("int").alias("row"), F.col("col").cast("int").alias("col"), "text"
    )


def source_files(spark: SparkSession, root: str, extension: str) -> DataFrame:
    """Delivered files (path, content) with this extension, in upper or lower case."""
    df = read_table(spark, root, "source_files")
    check_columns(df, ("path", "content"), "source_files")
    return df.select("path", "content").filter(F.lower("path").endswith(extension))


def annual_responses(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "annual_responses")
    check_columns(df, ("response_id", "entity_id", "indicator_code", "fetched_at", "body"), "annual_responses")
    return df


def zone_members(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "zone_members")
    check_columns(df, ("member_id", "zone_code", "entity_id", "weight"), "zone_members")
    return df


def checkpoints(spark: SparkSession, root: str) -> DataFrame:
    df = read_table(spark, root, "checkpoints")
    check_columns(
        df, ("check_id", "entity_id", "column_name", "period_label", "expected", "tolerance", "mode"), "checkpoints"
    )
    return df

"""Incremental upserts of feed deliveries into stored current-value tables.

The winning delivery of a key (latest ``loaded_at``, ties to the larger
``obs_id``) is an associative, commutative and idempotent choice, so merging a
batch into the stored table gives the same table as a full rebuild, in any
order of batches, and re-applying a batch changes nothing.

Stored tables are parquet datasets partitioned by ``series_code`` and the year
of the key's date.  A batch is written as the next version beside the earlier
ones.  Of the current values it adds only its own winners, and readers choose
among all complete versions, so that merging costs as much as the batch holds,
however much is stored.  Of the quarters it writes the partitions it touches
anew, and readers take each from its newest complete version.  Nothing is
replaced in place, so a batch stopped halfway changes nothing and is applied
again by the next run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from macropanel.functions.periods import date_period
from macropanel.plans.observations import KEY, latest_values, resample_quarterly
from macropanel.session import Scratch

CURRENT_COLUMNS = ("entity_id", "series_code", "obs_date", "value", "loaded_at", "obs_id")
CURRENT_PARTITIONS = ("series_code", "obs_year")
QUARTERLY_COLUMNS = ("entity_id", "series_code", "period", "value", "n_obs")
QUARTERLY_PARTITIONS = ("series_code", "year")


def _versions(spark: SparkSession, path: str, complete: bool) -> list[int]:
    """Numbers of the versions at ``path``: all that were begun, or those written to the end."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version=*{'/_SUCCESS' if complete else ''}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    folders = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return [int(folder.getName().removeprefix("version=")) for folder in folders]


def read_versions(spark: SparkSession, path: str, but_newest: bool = False) -> DataFrame | None:
    """The rows of all complete versions, or of those before the newest, with their ``version``; None when nothing was written yet."""
    numbers = sorted(_versions(spark, path, complete=True))
    complete = [f"{path}/version={n}" for n in (numbers[:-1] if but_newest else numbers)]
    if not complete:
        return None
    try:
        return spark.read.option("basePath", path).parquet(*complete)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):  # only batches without rows so far
            return None
        raise


def read_newest(spark: SparkSession, path: str, partitions: Iterable[str]) -> DataFrame | None:
    """The stored table, each partition from its newest complete version; None when nothing was written yet."""
    stored = read_versions(spark, path)
    if stored is None:
        return None
    # At most one row per series and year.
    newest = stored.groupBy(*partitions).agg(F.max("version").alias("version"))
    return stored.join(F.broadcast(newest), [*partitions, "version"], "left_semi").drop("version")


def write_version(df: DataFrame, path: str, partitions: Iterable[str], dealt: bool = False) -> int:
    """Write ``df`` as the next version and return its number; ``dealt`` rows already lie together by partition."""
    number = 1 + max(_versions(df.sparkSession, path, complete=False), default=0)
    (df if dealt else df.repartition(*partitions)).write.partitionBy(*partitions).parquet(f"{path}/version={number}")
    return number


def _touched_filter(stored: DataFrame, touched: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows of the stored table in the partitions the batch touches.

    ``touched`` holds at most one row per series and year, a size bounded by
    the catalog and the date span, so broadcasting it is safe; the semi-join
    on partition columns prunes the scan to those partitions.
    """
    return stored.join(F.broadcast(touched), list(cols), "left_semi")


def upsert_current(spark: SparkSession, current_path: str, delivered: DataFrame) -> DataFrame:
    """Merge valid delivered rows into the current-value table at ``current_path``.

    ``delivered`` holds ``CURRENT_COLUMNS`` of rows that passed validation.
    Returns the batch's winning rows, for callers that revise aggregates of
    the keys it touched.
    """
    # The one shuffle serves both the choice and the files.
    rows = delivered.select(*CURRENT_COLUMNS, F.year("obs_date").alias("obs_year")).repartition(*CURRENT_PARTITIONS)
    winners = latest_values(rows, "obs_year")
    number = write_version(winners, current_path, CURRENT_PARTITIONS, dealt=True)
    return spark.read.schema(winners.schema).parquet(f"{current_path}/version={number}")


def upsert_quarters(
    spark: SparkSession, current_path: str, quarterly_path: str, batch: DataFrame, catalog: DataFrame
) -> None:
    """Recompute the quarters a batch touched from the current table and
    replace them in the quarterly table.

    ``batch`` is what ``upsert_current`` returned for the newest version.  A
    quarter's value depends only on the current rows of that quarter, so
    recomputing touched quarters keeps the table equal to a full resample,
    however late a row arrives.  Only earlier versions are searched for the
    other rows of those quarters.
    """
    keys = batch.select("entity_id", "series_code", date_period(F.col("obs_date")).alias("period")).distinct()
    years = batch.select("series_code", "obs_year").distinct()
    current, earlier = batch, read_versions(spark, current_path, but_newest=True)
    if earlier is not None:
        rows = _touched_filter(earlier, years, CURRENT_PARTITIONS).withColumn("period", date_period(F.col("obs_date"))).join(
            keys, ["entity_id", "series_code", "period"], "left_semi"
        )
        current = latest_values(batch.select(*CURRENT_COLUMNS).unionByName(rows.select(*CURRENT_COLUMNS)))
    fresh = resample_quarterly(current, catalog).withColumn("year", (F.col("period") / 4).cast("int"))
    merged, stored = fresh, read_newest(spark, quarterly_path, QUARTERLY_PARTITIONS)
    if stored is not None:
        touched = years.withColumnRenamed("obs_year", "year")
        old = _touched_filter(stored, touched, QUARTERLY_PARTITIONS).join(
            keys, ["entity_id", "series_code", "period"], "left_anti"
        )
        merged = old.select(*QUARTERLY_COLUMNS, "year").unionByName(fresh.select(*QUARTERLY_COLUMNS, "year"))
    write_version(merged, quarterly_path, QUARTERLY_PARTITIONS)


def read_current(spark: SparkSession, current_path: str) -> DataFrame | None:
    stored = read_versions(spark, current_path)
    return None if stored is None else latest_values(stored)


def read_quarterly(spark: SparkSession, quarterly_path: str) -> DataFrame | None:
    stored = read_newest(spark, quarterly_path, QUARTERLY_PARTITIONS)
    return None if stored is None else stored.select(*QUARTERLY_COLUMNS)


# Replaying load-time batches ---------------------------------------------------


def _load_month(c: F.Column) -> F.Column:
    return (F.year(c) * 100 + F.month(c)).cast("int")


def stage_deliveries(valid: DataFrame) -> DataFrame:
    """Valid rows with the calendar month they were loaded, written by month so
    that each batch reads only its own; large months are split over tasks."""
    monthly = valid.select(*CURRENT_COLUMNS).withColumn("load_month", _load_month(F.col("loaded_at"))).hint("rebalance", "load_month")
    return Scratch(valid.sparkSession, "deliveries").keep(monthly, "by_month", "load_month")


BATCH = "load_month int, n long, content long"


def batch_contents(staged: DataFrame) -> list[Row]:
    """Each batch's month, number of rows and digest of them: one small row per calendar month."""
    return staged.groupBy("load_month").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*CURRENT_COLUMNS)).alias("content")).orderBy("load_month").collect()


def applied_batches(spark: SparkSession, ledger_path: str) -> set[Row]:
    """Batches already merged, as they were then, from the ledger."""
    try:
        return set(spark.read.schema(BATCH).parquet(ledger_path).distinct().collect())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def record_batches(spark: SparkSession, ledger_path: str, batches: list[Row]) -> None:
    spark.createDataFrame(batches, BATCH).coalesce(1).write.mode("append").parquet(ledger_path)


def merge_batches(
    spark: SparkSession,
    valid: DataFrame,
    state_dir: str,
    months_per_commit: int = 12,
    max_commits: int | None = None,
    order: list[int] | None = None,
) -> DataFrame:
    """Apply valid observations batch by batch (calendar month of loading) to
    the current table under ``state_dir``.

    Months that the ledger holds with the same rows are skipped, so a rerun
    resumes after the last committed batch, and a month that went on filling is
    merged again.  ``months_per_commit`` consecutive batches share one
    commit (their union merged at once, which the winner rule makes
    equivalent to merging them one by one).  ``max_commits`` stops early, as a
    stopped job would; ``order`` applies batches in another order.
    """
    root = state_dir.rstrip("/")
    current_path, ledger_path = f"{root}/current", f"{root}/applied_batches"
    staged = stage_deliveries(valid)
    batches = {b["load_month"]: b for b in batch_contents(staged)}
    done = applied_batches(spark, ledger_path)
    pending = [batches[m] for m in order or batches if batches[m] not in done]
    commits = 0
    for i in range(0, len(pending), max(1, months_per_commit)):
        if max_commits is not None and commits >= max_commits:
            break
        group = pending[i : i + max(1, months_per_commit)]
        upsert_current(spark, current_path, staged.filter(F.col("load_month").isin(*[b["load_month"] for b in group])))
        record_batches(spark, ledger_path, group)
        commits += 1
    return read_current(spark, current_path)


__all__ = [
    "KEY",
    "merge_batches",
    "read_current",
    "read_quarterly",
    "upsert_current",
    "upsert_quarters",
]

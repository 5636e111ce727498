"""Overdue series: a stream that reports when a series' next new figure stays out.

A load brings news if it holds a later date than all earlier loads of its
series; revisions, repeats and late old figures don't count.  Each frequency
has a time within which the next news is due.  The clock is the latest load of
any series, so a silent series is reported as soon as others move on.

Each micro-batch is compared with the last news per series, one row each, and
appends what is new to a log.  The log holds one row per news, however often
figures are revised.  ``silences`` over the whole log is the settled result,
whatever order the loads came in; the reports written on the way are the alerts
as they stood at the time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.plans.observations import SERIES, feed_catalog, valid_observations
from macropanel.session import remove_folder
from macropanel.streaming.current import _run, observation_stream

#: Days within which the next news of a series is due, by catalog frequency.
DUE_DAYS = {"D": 7, "M": 70, "Q": 160}
NEWS = "entity_id long, series_code string, obs_date date, loaded_at timestamp_ntz, seen timestamp_ntz, since timestamp_ntz, next_at timestamp_ntz"
REPORT = "entity_id long, series_code string, last_loaded_at timestamp_ntz, last_obs_date date, due_at timestamp_ntz"


def first_loads(loads: DataFrame) -> DataFrame:
    """When each date of a series first arrived; ``seen`` is its last load.

    Combines partially, and leaves at most one row per day of the span, so that
    a series with a large share of all rows is small before the windows.
    """
    return loads.groupBy(*SERIES, "obs_date").agg(F.min("loaded_at").alias("loaded_at"), F.max("loaded_at").alias("seen"))


def news(first: DataFrame) -> DataFrame:
    """The loads that brought a later date than all before, with the time of the next one (``next_at``).

    ``since`` is the series' last news from before this batch (rows marked ``known``).
    """
    series = Window.partitionBy(*SERIES)
    in_order = series.orderBy("loaded_at", F.desc("obs_date"), F.desc("known"))
    before = F.max("obs_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    found = first.select(
        *SERIES, "obs_date", "loaded_at", "known", before.alias("before"), F.max("seen").over(series).alias("seen"),
        F.max(F.when(F.col("known"), F.col("loaded_at"))).over(series).alias("since"),
    ).filter("before is null or obs_date > before").drop("before")
    return found.withColumn("next_at", F.lead("loaded_at").over(in_order))


def silences(found: DataFrame, catalog: DataFrame, clock, due_days: Mapping[str, int] = DUE_DAYS) -> DataFrame:
    """News after which nothing new came in time, as of ``clock``."""
    days = F.create_map(*(F.lit(x) for pair in due_days.items() for x in pair))[F.col("frequency")]
    allowed = F.broadcast(feed_catalog(catalog).select("series_code", days.alias("days")))
    due = F.col("loaded_at") + F.make_dt_interval(F.col("days"))
    late = found.join(allowed, "series_code").withColumn("due_at", due).filter(
        (F.col("due_at") < F.lit(clock).cast("timestamp_ntz")) & (F.col("next_at").isNull() | (F.col("next_at") > F.col("due_at")))
    )
    return late.withColumnsRenamed({"loaded_at": "last_loaded_at", "obs_date": "last_obs_date"})


def _complete(spark: SparkSession, path: str) -> bool:
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def _commits(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("batch long, attempt string, clock timestamp_ntz").parquet(f"{root}/commits")


class OverdueWatch:
    """The batches of one stream, kept under ``state_dir``.

    A batch counts once its commit is written.  One that stopped before is done
    again under another name, and its earlier reports are never read; one that
    was committed but is replayed is left out.
    """

    def __init__(self, catalog: DataFrame, state_dir: str, due_days: Mapping[str, int] = DUE_DAYS):
        self.catalog, self.root, self.due_days = catalog, state_dir.rstrip("/"), due_days
        self._own: str | None = None  # the last attempt of this run

    def add(self, batch: DataFrame, batch_id: int) -> None:
        spark, commit = batch.sparkSession, f"{self.root}/commits/batch={batch_id}"
        if _complete(spark, commit):
            return
        first, clock, attempt = first_loads(batch).withColumn("known", F.lit(False)), None, f"run-{uuid.uuid4().hex}"
        if batch_id > 0:
            last = _commits(spark, self.root).filter(F.col("batch") == batch_id - 1).first()
            clock = last.clock
            known = self._news(spark, last.attempt).filter("next_at is null")
            first = first.unionByName(known.select(*SERIES, "obs_date", "loaded_at", F.col("loaded_at").alias("seen"), F.lit(True).alias("known")))
        path = f"{self.root}/news/attempt={attempt}"
        news(first).write.partitionBy("known").parquet(path)
        found = self._news(spark, attempt)
        now = max((t for t in (clock, found.agg(F.max("seen")).first()[0]) if t), default=None)
        fresh = F.col("since").isNull() | (F.col("loaded_at") > F.col("since"))
        if clock is not None:  # silences that had begun by the last batch were reported then
            fresh |= (F.col("loaded_at") == F.col("since")) & (F.col("due_at") >= F.lit(clock).cast("timestamp_ntz"))
        reports = silences(found, self.catalog, now, self.due_days).filter(fresh)
        reports.select(*_names(REPORT)).write.parquet(f"{self.root}/reports/attempt={attempt}")
        spark.createDataFrame([(attempt, now)], "attempt string, clock timestamp_ntz").coalesce(1).write.parquet(commit)
        if self._own:  # what the batch before carried over is carried on by this one
            remove_folder(spark, f"{self.root}/news/attempt={self._own}/known=true")
        self._own = attempt

    def _news(self, spark: SparkSession, attempt: str | None = None) -> DataFrame:
        stored = spark.read.schema(f"{NEWS}, attempt string, known boolean").parquet(f"{self.root}/news")
        return stored if attempt is None else stored.filter(F.col("attempt") == attempt)

    def reports(self, spark: SparkSession) -> DataFrame:
        """Every alert once, as it was raised."""
        stored = spark.read.schema(f"{REPORT}, attempt string").parquet(f"{self.root}/reports")
        return stored.join(_commits(spark, self.root), "attempt", "left_semi").select(*_names(REPORT))

    def settled(self, spark: SparkSession) -> DataFrame:
        """All silences by what is known now."""
        clock = _commits(spark, self.root).agg(F.max("clock")).first()[0]
        log = first_loads(self._news(spark).filter("not known")).withColumn("known", F.lit(False))
        return silences(news(log), self.catalog, clock, self.due_days).select(*_names(REPORT))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def watch_overdue_series(
    spark: SparkSession, source: str, catalog: DataFrame, entities: DataFrame, state_dir: str,
    due_days: Mapping[str, int] = DUE_DAYS, max_files_per_trigger: int | None = None, once: bool = True,
) -> DataFrame | None:
    """Watch deliveries at ``source``.  With ``once`` all that is there now is
    read and the settled silences are returned; otherwise the stream keeps running."""
    watch = OverdueWatch(catalog, state_dir, due_days)
    valid = valid_observations(observation_stream(spark, source, max_files_per_trigger), catalog, entities)
    _run(valid, watch.add, f"{watch.root}/stream_checkpoint", once)
    return watch.settled(spark) if once else None

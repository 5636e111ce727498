"""Streaming ingestion of feed observations.

Deliveries are read as a file stream.  Each micro-batch is validated against
the (static) catalog and entity tables and merged into stored tables by
``foreachBatch``: the current value per entity, series and date, and, for the
quarterly stream, the quarters the batch touched.  No watermark closes
anything: a row loaded years late still revises its key and its quarter.

Progress is kept in the stream's checkpoint folder and the merges are
idempotent, so a restarted stream resumes where it stopped, and a micro-batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.plans.merge import read_current, read_quarterly, upsert_current, upsert_quarters
from macropanel.plans.observations import valid_observations
from macropanel.sources.tables import OBSERVATIONS_SCHEMA, stored_bytes, stream_location

#: Deliveries are merged by this many bytes at least, and a larger backlog in this many batches.
BATCH_BYTES = 256 << 20
BACKLOG_BATCHES = 4


def observation_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deliveries at ``source``: a folder where parquet files land, or one
    parquet file (streamed from its folder, filtered by name).

    Each batch has fixed costs and may revise everything stored before it, so
    batches are sized by bytes, and their number doesn't grow with the folder.
    ``max_files_per_trigger`` sizes them by files instead.
    """
    folder, name = stream_location(spark, source)
    reader = spark.readStream.schema(OBSERVATIONS_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", max(BATCH_BYTES, -(-stored_bytes(spark, source) // BACKLOG_BATCHES)))
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def stream_current_values(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    entities: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame | None:
    """Keep the current-value table under ``state_dir`` up to date from a stream.

    With ``once`` every delivery available now is consumed and the table is
    returned; otherwise the stream keeps running and None is returned.
    """
    root = state_dir.rstrip("/")
    current_path = f"{root}/current"
    valid = valid_observations(observation_stream(spark, source, max_files_per_trigger), catalog, entities)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_current(batch.sparkSession, current_path, batch)

    _run(valid, merge, f"{root}/stream_checkpoint", once)
    return read_current(spark, current_path) if once else None


def stream_quarterly_values(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    entities: DataFrame,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
) -> DataFrame | None:
    """Keep quarterly aggregates (catalog rules) up to date from a stream.

    Each micro-batch first updates the current values, then recomputes every
    quarter it touched from them.  Output as ``read_quarterly``: entity_id,
    series_code, period, value, n_obs.
    """
    root = state_dir.rstrip("/")
    current_path, quarterly_path = f"{root}/current", f"{root}/quarterly"
    valid = valid_observations(observation_stream(spark, source, max_files_per_trigger), catalog, entities)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        winners = upsert_current(session, current_path, batch)
        upsert_quarters(session, current_path, quarterly_path, winners, catalog)

    _run(valid, merge, f"{root}/stream_checkpoint", once)
    return read_quarterly(spark, quarterly_path) if once else None

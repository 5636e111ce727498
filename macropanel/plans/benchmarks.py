"""Annual indicators split into smooth quarters that agree with every published year.

Among all quarterly paths that keep the annual values, the one with the
smallest squared changes between quarters is taken.  It depends linearly on the
annual values, by a matrix that only the set of known years decides, so a batch
of series is solved by a few matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.periods import label_to_period, period_label
from macropanel.settings import DEFAULT, Settings


def smoothest_path(known: np.ndarray) -> np.ndarray:
    """Matrix from the values of the known years to quarters whose means they are.

    ``known`` flags the years.  Solves the Lagrange conditions between the
    first and the last known year; outside them the edge quarter repeats.
    """
    years = np.flatnonzero(known)
    first, span = years[0], years[-1] - years[0] + 1
    n, k = 4 * span, len(years)
    change = np.diff(np.eye(n), axis=0)
    means = np.repeat(np.eye(span)[years - first], 4, axis=1) / 4
    system = np.block([[change.T @ change, means.T], [means, np.zeros((k, k))]])
    path = np.linalg.solve(system, np.vstack([np.zeros((n, k)), np.eye(k)]))[:n]
    path += np.repeat(np.eye(span)[:, years - first], 4, axis=0) @ (np.eye(k) - means @ path)  # what rounding left of the conditions
    return path[np.clip(np.arange(4 * len(known)) - 4 * first, 0, n - 1)]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths: dict[bytes, np.ndarray] = {}
    for batch in batches:
        lists = batch.column("years")
        if not batch.num_rows:
            continue
        years = lists.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
        quarters = np.empty((len(years), 4 * years.shape[1]))
        patterns, of = np.unique(~np.isnan(years), axis=0, return_inverse=True)
        for i, known in enumerate(patterns):
            rows, key = of.ravel() == i, known.tobytes()
            if key not in paths:
                paths[key] = smoothest_path(known)
            quarters[rows] = years[rows][:, known] @ paths[key].T
        bounds = pa.array(np.arange(0, quarters.size + 1, quarters.shape[1], dtype=np.int32))
        yield batch.append_column("quarters", pa.ListArray.from_arrays(bounds, pa.array(quarters.ravel())))


def benchmarked_quarters(annual: DataFrame, catalog: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Quarters of every annual indicator (entity_id, indicator_code, year, value), unrounded.

    Indicators with the catalog method ``linear`` average each year's value over
    its quarters, those with ``uniform`` add up to it; others are left out.  A
    year without a value sets no condition and gets quarters all the same.
    """
    start, end = label_to_period(settings.cut_start), label_to_period(settings.cut_end)
    years = range(start // 4, end // 4 + 1)
    rules = catalog.filter((F.col("frequency") == "A") & F.col("method").isin("linear", "uniform")).select(F.col("series_code").alias("indicator_code"), "method")
    keys = ["entity_id", "indicator_code"]
    rows = (annual.filter(F.col("year").between(years[0], years[-1]) & F.col("value").isNotNull() & ~F.isnan("value"))
            .groupBy(*keys).agg(F.array(*[F.max(F.when(F.col("year") == y, F.col("value"))) for y in years]).alias("years"))
            .join(F.broadcast(rules), "indicator_code").select(*keys, "method", "years"))
    shape = f"entity_id {rows.schema['entity_id'].dataType.simpleString()}, indicator_code string, method string, years array<double>, quarters array<double>"
    solved = rows.mapInArrow(_solve, shape).select(*keys, "method", "years", F.posexplode("quarters").alias("at", "mean"))
    return solved.select(
        *keys, period_label(F.col("at") + start).alias("date"), (F.col("mean") / F.when(F.col("method") == "uniform", 4.0).otherwise(1.0)).alias("value"),
        F.get("years", F.floor(F.col("at") / 4).cast("int")).alias("annual_value"))

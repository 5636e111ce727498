"""Vectors packed into blocks, so that a task multiplies matrices instead of rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = "block long, dim int, ids array<long>, vectors binary, low double, high double"


def usable(vector: str):
    """No null vector, no null component and nothing infinite or undefined in it."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~bad


def matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.asarray(row["ids"], np.int64), np.frombuffer(row["vectors"], "<f8").reshape(-1, row["dim"])


def pack_blocks(vectors: DataFrame, rows: int, arrange: Callable | None = None) -> DataFrame:
    """Blocks of at most ``rows`` vectors of one dimension from (id long, vector array<double>).

    A task packs its own partition.  ``low`` and ``high`` bound the vectors' lengths.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial, waiting = TaskContext.get().partitionId() << 32, {}

        def block(dim: int, parts: list) -> pa.RecordBatch:
            nonlocal serial
            ids, values = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            length = np.sqrt((values * values).sum(1))
            serial += 1
            return pa.RecordBatch.from_pylist([{"block": serial, "dim": dim, "ids": ids, "vectors": values.astype("<f8").tobytes(),
                                                "low": float(length.min()), "high": float(length.max())}], schema)

        for batch in batches:
            ids = batch.column("id").to_numpy()
            column = batch.column("vector")
            offsets = column.offsets.to_numpy()
            values = column.values.to_numpy(zero_copy_only=False)
            dims = np.diff(offsets)
            for dim in np.unique(dims).tolist():
                at = np.flatnonzero(dims == dim)
                found = values[offsets[at][:, None] + np.arange(dim)]
                for start in range(0, len(at), rows):
                    waiting.setdefault(dim, []).append((ids[at[start:start + rows]], found[start:start + rows]))
                    while (held := sum(len(p[0]) for p in waiting[dim])) >= rows:
                        last_ids, last = waiting[dim].pop()
                        keep = len(last_ids) - (held - rows)
                        yield block(dim, [*waiting[dim], (last_ids[:keep], last[:keep])])
                        waiting[dim] = [(last_ids[keep:], last[keep:])] if keep < len(last_ids) else []
        for dim, parts in waiting.items():
            if parts:
                yield block(dim, parts)

    schema = pa.schema([("block", pa.int64()), ("dim", pa.int32()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
                        ("low", pa.float64()), ("high", pa.float64())])
    return vectors.select("id", "vector").mapInArrow(pack, BLOCK)

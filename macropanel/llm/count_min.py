"""Count-min sketch that proves hashes to be alone."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.llm.words import mix

ROWS = 3
SLICE = 1 << 16


def cells_of(hashes: np.ndarray, width: int) -> list[np.ndarray]:
    """The cell of each hash in every row."""
    hashes = hashes.view(np.uint64)
    return [(mix(hashes + np.uint64(row)) & np.uint64(width - 1)).astype(np.int64) + row * width for row in range(ROWS)]


class CountMin:
    """Counters of 64-bit hashes, each in one cell of every row; cells stop at 2.

    A count is never estimated too low: a hash with an estimate of one stands
    alone.  The fuller the sketch, the fewer hashes it proves so; nothing else
    depends on it.  It takes 3 bytes for each of ``width`` cells, a power of two.
    """

    def __init__(self, hashes: DataFrame, width: int):
        """``hashes``: one column of arrays of hashes.  Tasks fill slices of cells, others add them up, the driver joins them."""
        size = min(SLICE, width)
        shape = "slice int, cells binary"
        self.width = width

        def rows(slices: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
            for number, cells in slices.items():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "cells": pa.array([cells.tobytes()], pa.binary())})

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices: dict[int, np.ndarray] = {}
            for batch in batches:
                for cell in cells_of(batch.column(0).flatten().to_numpy(), width):
                    which, times = np.unique(cell, return_counts=True)
                    for number in np.unique(which // size).tolist():
                        of = which // size == number
                        part = slices.setdefault(number, np.zeros(size, np.uint8))
                        part[which[of] % size] = np.minimum(part[which[of] % size] + np.minimum(times[of], 2), 2)
            yield from rows(slices)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices: dict[int, np.ndarray] = {}
            for batch in batches:
                for number, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    part = slices.setdefault(number, np.zeros(size, np.uint8))
                    np.minimum(part + np.frombuffer(cells, np.uint8), 2, out=part)
            yield from rows(slices)

        count = ROWS * width // size
        parts = hashes.mapInArrow(fill, shape).repartition(min(count, 64), "slice").mapInArrow(add, shape)
        whole = np.zeros(ROWS * width, np.uint8)
        for row in parts.collect():
            whole[row.slice * size:(row.slice + 1) * size] = np.frombuffer(row.cells, np.uint8)
        self.sent = hashes.sparkSession.sparkContext.broadcast(whole)

    def __getstate__(self) -> dict:
        return {"width": self.width, "sent": self.sent}

    def alone(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the estimate proves that a hash occurred once."""
        return np.minimum.reduce([self.sent.value[cell] for cell in cells_of(hashes, self.width)]) < 2

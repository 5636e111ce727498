"""Fixed-size filters that let a scan pass over rows no join could match."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26
SLICE_BITS = 5


def places(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The three bits of each hash within its slice of ``size`` bits."""
    return [(hashes >> np.uint64(shift)).astype(np.int64) & (size - 1) for shift in (0, 19, 38)]


class HashFilter:
    """Three bits per hash, all in the slice its first bits name.  An absent hash
    may seem present, never the other way round.

    The filter always takes 2**bits / 8 bytes (8 MB), however many hashes it
    holds, so it may be sent to every task.  The fuller it is the more rows it
    lets through to the join behind it; results don't depend on it.
    """

    def __init__(self, hashes: DataFrame, bits: int = FILTER_BITS):
        """``hashes``: one column of 64-bit hashes.  Tasks build slices of the filter, the driver joins them."""
        width = (1 << bits - SLICE_BITS) // 8

        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slices: dict[int, np.ndarray] = {}
            for batch in batches:
                hashes = batch.column(0).to_numpy().view(np.uint64)
                of = hashes >> np.uint64(64 - SLICE_BITS)
                for number in np.unique(of).tolist():
                    part = slices.setdefault(number, np.zeros(width, np.uint8))
                    for within in places(hashes[of == number], 8 * width):
                        np.bitwise_or.at(part, within >> 3, np.uint8(1) << (within & 7).astype(np.uint8))
            for number, part in slices.items():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "bits": pa.array([part.tobytes()], pa.binary())})

        column = F.col(hashes.columns[0])
        parts = (hashes.select(column.alias("hash")).filter("hash is not null")
                 .repartition(1 << SLICE_BITS, F.shiftrightunsigned("hash", 64 - SLICE_BITS)).mapInArrow(build, "slice int, bits binary"))
        whole = np.zeros(8 * width << SLICE_BITS - 3, np.uint8)
        for row in parts.collect():
            whole[row.slice * width:(row.slice + 1) * width] |= np.frombuffer(row.bits, np.uint8)
        self.bits, self.sent = bits, hashes.sparkSession.sparkContext.broadcast(whole)

    def __getstate__(self) -> dict:
        return {"bits": self.bits, "sent": self.sent}

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        hashes, size = hashes.view(np.uint64), 1 << self.bits - SLICE_BITS
        start = (hashes >> np.uint64(64 - SLICE_BITS)).astype(np.int64) * size
        found = np.ones(len(hashes), bool)
        for within in places(hashes, size):
            found &= (self.sent.value[(start + within) >> 3] >> (within & 7).astype(np.uint8)) & 1 == 1
        return found

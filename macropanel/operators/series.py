"""Numpy functions over whole short series, spread by Spark.

A quarterly series has at most a few hundred rows, so it travels as one array
in one row.  Arrow batches then hold thousands of series each, which costs far
less than one Python call with its own data frame per series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Arrays = dict[str, np.ndarray]


def map_series(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
               solve: Callable[[Arrays], Arrays | None], result: str) -> DataFrame:
    """Apply ``solve`` to every series and return its keys beside the columns named in ``result``.

    ``solve`` gets the series' arrays sorted by ``order`` (null numbers as NaN)
    and returns arrays of one common length, or None for no rows.  NaN in a
    result becomes null.  Groups must be bounded, as quarters of one series are.
    """
    added = StructType.fromDDL(result)
    schema = StructType([df.schema[k] for k in keys] + added.fields)
    rows = F.array_sort(F.collect_list(F.struct(order, *[c for c in columns if c != order]))).alias("rows")
    fields = [to_arrow_schema(StructType([f])).field(0) for f in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            flat, bounds = rows.flatten(), rows.offsets.to_numpy() - rows.offsets[0].as_py()
            whole = {name.name: flat.field(i).to_numpy(zero_copy_only=False) for i, name in enumerate(flat.type)}
            found, of = [], []
            for number, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                out = solve({name: values[start:end] for name, values in whole.items()})
                if out:
                    found.append(out)
                    of.append(np.full(len(out[fields[0].name]), number))
            if found:
                which = pa.array(np.concatenate(of))
                results = [pa.array(np.concatenate([f[field.name] for f in found]), field.type, from_pandas=True) for field in fields]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).take(which) for k in keys), *results], schema.names)

    return df.groupBy(*keys).agg(rows).mapInArrow(run, schema)

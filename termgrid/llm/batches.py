"""Run a Python function over columns in small slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Rows handed over at a time: whole texts stay whole, memory stays small.
SLICE = 256


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            yield batch.slice(at, size)


def map_columns(df: DataFrame, function: Callable[..., list], schema: str) -> DataFrame:
    """Apply ``function`` to lists of column values; it returns one list or array per output column."""
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches):
            columns = function(*(c.to_pylist() for c in part.columns))
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out)],
                schema=out,
            )

    return df.mapInArrow(run, schema)

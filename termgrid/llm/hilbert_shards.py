"""Shards laid out along a Hilbert curve through the documents' metadata.

Rows are ordered by their place on a curve that visits neighbouring cells of
all dimensions one after another, and the order is cut into runs of equal
length. Each shard then spans a small range of every dimension, so a reader
that filters on any of them can skip most files by their minimum and maximum.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema
from termgrid.session import stored

# Bits per dimension: each is quantised into 2 ** BITS steps of about equal counts.
BITS = 5


def text_rank(column: Column | str) -> Column:
    """A number in the order of a string's first six bytes."""
    head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 6)), 12, "0")
    return F.conv(head, 16, 10).cast("double")


def curve_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points given as one row per dimension.

    From the highest bit down, the part of the curve inside each half is mirrored
    or turned so that it starts where the last one ended; the turned coordinates
    in Gray code, read bit by bit across the dimensions, are the place.
    """
    x = cells.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            mirrored = (axis >> bit) & 1 == 1
            swap = np.where(mirrored, 0, (x[0] ^ axis) & below)
            x[0] = np.where(mirrored, x[0] ^ below, x[0] ^ swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | (axis >> bit) & 1
    return place


def with_position(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """The rows numbered from 0 in a total order, and their count.

    Rows are sorted across all tasks; only each task's row count reaches the driver.
    """
    placed = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))),
        "positions",
    )
    counts = sorted(placed.groupBy("_task").count().collect())
    before = np.cumsum([0, *(n for _, n in counts)]).tolist()
    starts = df.sparkSession.createDataFrame(
        [(t, b) for (t, _), b in zip(counts, before)], "_task int, _before long"
    )
    numbered = placed.join(starts, "_task").withColumn("position", F.col("_before") + F.col("_row"))
    return numbered.drop("_task", "_row", "_before"), before[-1]


def hilbert_shards(items: DataFrame, dimensions: dict[str, Column], shards: int) -> DataFrame:
    """Add shard and slot to every row of ``items``, which needs doc_id.

    ``dimensions`` are numeric columns; nulls count as their lowest step. Shard
    sizes differ by one row at most; slots run from 0 without gaps. Rows equal on
    the curve are ordered by doc_id, so a value that a large part of the rows
    share is cut like any other. An empty table gives an empty one.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    rows = stored(items.select("*", *(c.cast("double").alias(n) for n, c in zip(names, dimensions.values()))), "shards")
    steps = [(i + 1) / 2**BITS for i in range(2**BITS - 1)]
    cuts = [np.unique(np.array(c or [], float)) for c in rows.agg(*(F.percentile_approx(n, steps) for n in names)).first()]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema), "_curve long"])
    out = arrow_schema(schema)

    def run(batches):
        for batch in batches:
            values = [c.to_numpy(zero_copy_only=False) for c in batch.columns[-len(names):]]
            cells = np.array([np.where(np.isnan(v), 0, (np.searchsorted(c, v) << BITS) // (len(c) + 1))
                              for v, c in zip(values, cuts)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: -len(names)], pa.array(curve_index(cells))], schema=out
            )

    placed, n = with_position(rows.mapInArrow(run, schema), "_curve", "doc_id")
    placed = placed.withColumn("shard", F.expr(f"CAST(position * {shards} DIV {max(n, 1)} AS INT)"))
    first = F.expr(f"(shard * CAST({n} AS BIGINT) + {shards - 1}) DIV {shards}")
    return placed.withColumn("slot", F.col("position") - first).drop("position", "_curve")


def write_shards(documents: DataFrame, shards: DataFrame, path: str) -> None:
    """Write whole documents into one folder per shard, in slot order, for rows with distinct doc_id."""
    placed = documents.join(shards.select("doc_id", "shard", "slot"), "doc_id")
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

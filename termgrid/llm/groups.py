"""Compare the members of groups with each other, whatever a group's size.

A group with many members is cut into parts and every two parts meet in a task
of their own, so no task holds more than two parts, and links are counted where
they are found instead of being written out as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of a group that are compared in one task.
PART = 4096


def in_parts(members: DataFrame, group: str, member: str, load: Column | None = None) -> DataFrame:
    """Rows (group, member, low, high, part), once for every pair of parts the member is compared in.

    ``load`` is the share of a part that a member fills, by default the same for all.
    """
    load = F.lit(1 / PART) if load is None else load
    sizes = members.groupBy(group).agg(F.ceil(F.sum(load)).cast("int").alias("parts"))
    placed = members.join(sizes, group).withColumn("part", F.pmod(F.xxhash64(member), F.col("parts")).cast("int"))
    other = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return other.select(
        group, member, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part"
    )


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one group after another, from batches sorted by ``keys``."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.flatnonzero(np.logical_or.reduce([v[1:] != v[:-1] for v in values])) + 1
        first = tuple(v[0] for v in values)
        cuts = [0, *new.tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if held and (a or first != last):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
        last = tuple(v[-1] for v in values)
    if held:
        yield pa.Table.from_batches(held)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that hold each connected set of ``n`` members together, found breadth first.

    ``linked(i, others)`` tells which of ``others`` member ``i`` is linked to.
    """
    links, left = [], np.arange(n)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            near = linked(i, left)
            reached = left[near].tolist()
            links += [(i, j) for j in reached]
            queue += reached
            left = left[~near]
    return links

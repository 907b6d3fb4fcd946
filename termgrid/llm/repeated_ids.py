"""Reduce rows that were landed more than once to one row per id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.session import stored


def one_row_per_id(rows: DataFrame, key: str, first: str) -> DataFrame:
    """Keep one row of each ``key``, and every row whose key is null.

    Where the rows of a key differ, the one with the greatest ``first`` column
    stays, so a null value gives way to any other. Only rows of repeated keys are
    shuffled.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    repeated = stored(counts.where("_n > 1").select(key), "repeated-ids")
    if repeated.isEmpty():
        return rows
    order = [first, *(c for c in rows.columns if c not in (key, first))]
    whole = F.max(F.struct(*(F.col(f"`{c}`") for c in order))).alias("_row")
    chosen = rows.join(repeated, key, "left_semi").groupBy(key).agg(whole)
    chosen = chosen.select(*(F.col(key) if c == key else F.col(f"_row.`{c}`") for c in rows.columns))
    return rows.join(repeated, key, "left_anti").select(*(F.col(f"`{c}`") for c in rows.columns)).unionAll(chosen)

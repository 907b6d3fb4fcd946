"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors of a label at the median of a random projection,
again and again, until a leaf is small. Vectors near a split go to both sides,
so near neighbours part rarely, and hardly ever in every tree. Vectors are
compared within leaves; the links found join into components, in which all
members are then compared once more, so that every link is counted once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema
from termgrid.llm.groups import in_parts, spanning_links, whole_groups
from termgrid.llm.repeated_ids import one_row_per_id
from termgrid.operators.components import connected_components
from termgrid.session import stored

SIMILARITY = 0.98
TREES = 4
# Vectors of a leaf that is split no further.
LEAF = 1024
# A split that leaves a side with more than this share of its vectors separates nothing.
LEAST_SPLIT = 0.9


def _unit(vectors: pa.ListArray | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors in double precision, scaled to length 1."""
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _split(vectors: DataFrame, similarity: float, trees: int, leaf: int) -> DataFrame:
    """Rows (node, vec_id): the leaves of every tree, of which a vector may be in several."""
    spread = math.sqrt(2 - 2 * similarity)
    schema = "node long, vec_id long, width int, side double"

    def projected(level: int):
        out = arrow_schema(schema)

        def run(batches):
            for batch in batches:
                lengths = batch.column("width").to_numpy()
                trees_of, sides = batch.column("tree").to_numpy(), np.zeros(batch.num_rows)
                for width in np.unique(lengths):
                    rows = np.flatnonzero(lengths == width)
                    units = _unit(batch.column("embedding").take(pa.array(rows)), int(width))
                    for tree in np.unique(trees_of[rows]):
                        own = trees_of[rows] == tree
                        direction = np.random.default_rng((int(tree), level)).standard_normal(int(width))
                        sides[rows[own]] = units[own] @ (direction / np.linalg.norm(direction))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), batch.column("vec_id"), batch.column("width"), pa.array(sides)], schema=out
                )

        return run

    tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    nodes = vectors.select("vec_id", "label", "width", tree.alias("tree"))
    nodes = nodes.select(F.xxhash64("tree", "label", "width").alias("node"), "tree", "vec_id", "width")
    leaves, level = None, 0
    while True:
        sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
        nodes = stored(nodes.join(sizes, "node"), "tree")
        small = nodes.where(F.col("n") <= leaf).select("node", "vec_id")
        leaves = small if leaves is None else leaves.unionAll(small)
        large = nodes.where(F.col("n") > leaf)
        if large.isEmpty():
            return leaves
        rows = large.join(vectors.select("vec_id", "embedding"), "vec_id")
        keys = large.select("node", "tree").distinct()
        sides = stored(
            rows.select("node", "vec_id", "width", "tree", "embedding").mapInArrow(projected(level), schema), "sides"
        )
        middle = sides.groupBy("node").agg(F.percentile_approx("side", 0.5).alias("middle"), F.count(F.lit(1)).alias("n"))
        margin = F.lit(spread) / F.sqrt("width")
        left, right = F.col("side") <= F.col("middle") + margin, F.col("side") > F.col("middle") - margin
        shares = sides.join(middle, "node").groupBy("node").agg(
            F.first("middle").alias("middle"),
            (F.greatest(F.count_if(left), F.count_if(right)) > LEAST_SPLIT * F.first("n")).alias("whole"),
        )
        cut = stored(shares.join(keys, "node"), "cuts")
        placed = sides.join(cut, "node")
        leaves = leaves.unionAll(placed.where("whole").select("node", "vec_id"))
        halves = F.explode(F.array_compact(F.array(F.when(left, 0), F.when(right, 1))))
        nodes = placed.where("NOT whole").select("node", "tree", "vec_id", "width", halves.alias("half"))
        nodes = nodes.select(F.xxhash64("node", "half").alias("node"), "tree", "vec_id", "width")
        level += 1


def _compared(vectors: DataFrame, groups: DataFrame, run, schema: str) -> DataFrame:
    """Bring the vectors of each (node, vec_id) group together, in parts if there are many."""
    keys = ["node", "low", "high"]
    placed = in_parts(groups, "node", "vec_id").join(vectors, "vec_id")
    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def near_duplicate_vectors(
    embeddings: DataFrame, similarity: float = SIMILARITY, trees: int = TREES, leaf: int = LEAF
) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors with equal, non-null labels and the same number of components are
    linked when their cosine, in double precision, is at least ``similarity``.
    ``n_links`` counts the vectors linked directly, ``component_id`` is the
    smallest vec_id that links lead to, and ``kept`` marks that vector. A null or
    zero vector, and one with a null or non-finite component, has no links. Equal
    vectors are compared once and counted as often as they occur. Rows that share
    a vec_id are one vector, with the greatest of their embeddings that can have
    links: each of them gets the same result, and they are not counted as links.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).select("vec_id", "label", "embedding")
    usable = one_row_per_id(usable, "vec_id", "embedding")
    same = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    vectors = stored(
        same.select(F.col("first").alias("vec_id"), "label", "embedding", "copies", F.size("embedding").alias("width")),
        "vectors",
    )
    copy_of = usable.join(same, ["label", "embedding"]).select("vec_id", "first", "copies")
    edge, count = arrow_schema("a long, b long"), arrow_schema("vec_id long, links long")

    def links(batches):
        for group in whole_groups(batches, ["node", "low", "high"]):
            ids, units = group["vec_id"].to_numpy(), _unit(group["embedding"], group["width"][0].as_py())
            found = spanning_links(len(ids), lambda i, others: units[others] @ units[i] >= similarity)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[a] for a, _ in found], pa.int64()), pa.array([ids[b] for _, b in found], pa.int64())],
                schema=edge,
            )

    def counts(batches):
        for group in whole_groups(batches, ["node", "low", "high"]):
            ids, copies, part = (group[c].to_numpy() for c in ("vec_id", "copies", "part"))
            units = _unit(group["embedding"], group["width"][0].as_py())
            crossing = group["low"][0].as_py() != group["high"][0].as_py()
            found = np.zeros(len(ids), np.int64)
            for at in range(0, len(ids), 512):
                near = units[at : at + 512] @ units.T >= similarity
                near[np.arange(len(near)), at + np.arange(len(near))] = False
                if crossing:
                    near &= part[at : at + 512, None] != part
                found[at : at + 512] = near @ copies
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found)], schema=count)

    leaves = stored(_split(vectors, similarity, trees, leaf), "leaves")
    found = stored(_compared(vectors, leaves, links, "a long, b long").distinct(), "links")
    joined = stored(connected_components(found), "joined")
    groups = joined.select(F.col("component").alias("node"), F.col("node").alias("vec_id"))
    linked = _compared(vectors, groups, counts, "vec_id long, links long").groupBy("vec_id").agg(F.sum("links").alias("links"))
    firsts = joined.join(linked, joined["node"] == linked["vec_id"]).select(F.col("node").alias("first"), "component", "links")
    rows = embeddings.select("vec_id").join(copy_of, "vec_id", "left").join(firsts, "first", "left")
    return rows.select(
        "vec_id",
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))

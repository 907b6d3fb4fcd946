"""The tree of shared beginnings of conversations, with what sharing them saves.

Conversations are numbered turn by turn and dealt out in sorted order, so those
that begin alike lie together. Each task pads its conversations to matrices of turn
numbers and sorts them with numpy. A node of the tree starts wherever a column, or
one before it, changes from one row to the next; between two starts every figure of a
node is a sum or minimum of its rows. Nodes that lie at the edge of a task may go on in
the next one: only their sums are put together afterwards.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.session import stored

# Turns and conversations in one task: bounds its memory at any input size.
SHARD = 250_000
# Columns of a matrix; longer conversations continue in further matrices without the shorter ones.
WIDTH = 16
# Fills the columns after a conversation's last turn, and sorts before every turn.
PADDING = np.iinfo(np.int64).min

_FIGURES = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long"
# Closed nodes are whole; open ones (with a node code) may go on in another task. Each task adds one row with its edges.
_ROWS = (_FIGURES + ", parent_conv_id long, ends_sha256 string, place int, node long, parent long, ends array<long>, "
         "first array<long>, last array<long>, last_sizes array<long>")


def padded(ids: np.ndarray, first: np.ndarray, length: np.ndarray, at: int) -> np.ndarray:
    """Turns ``at`` to ``at + WIDTH`` of conversations that begin at ``first`` in ``ids``, one row each."""
    column = at + np.arange(WIDTH)
    inside = column < length[:, None]
    return np.where(inside, ids[np.where(inside, first[:, None] + column, 0)], PADDING)


def sorted_order(ids: np.ndarray, first: np.ndarray, length: np.ndarray, conv: np.ndarray) -> np.ndarray:
    """Order of the conversations by turns, a beginning before what continues it, then by conv_id."""
    order = np.argsort(conv, kind="stable")
    for at in range((max(length, default=0) - 1) // WIDTH * WIDTH, -1, -WIDTH):
        longer = length[order] > at
        rows = order[longer]
        matrix = padded(ids, first[rows], length[rows], at)
        order = np.concatenate((order[~longer], rows[np.lexsort(matrix.T[::-1])]))
    return order


def shared_with_previous(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """How many turns each conversation begins with that the one before it also has; -1 for the first."""
    most = np.minimum(length[1:], length[:-1])
    shared, at = np.zeros(len(most), np.int64), 0
    rows = np.flatnonzero(most)
    while len(rows):
        above, below = (padded(ids, first[rows + i], length[rows + i], at) for i in (0, 1))
        changed = np.logical_or.accumulate(above != below, axis=1)
        shared[rows] += np.count_nonzero(~changed, axis=1)
        at += WIDTH
        rows = rows[(shared[rows] == at) & (most[rows] > at)]
    return np.concatenate(([-1], np.minimum(shared, most)))


def node_codes(turns: np.ndarray) -> list[int]:
    """A 64-bit code for every beginning of a conversation, that of no turns first."""
    codes, code = [0], hashlib.blake2b(digest_size=8)
    for turn in turns.tolist():
        code.update(turn.to_bytes(8, "little", signed=True))
        codes.append(int.from_bytes(code.digest(), "little", signed=True))
    return codes


def _digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


_NONE = _digest(np.zeros(0))


def _nodes(conv: np.ndarray, ids: np.ndarray, sizes: np.ndarray, first: np.ndarray, length: np.ndarray):
    """The nodes of one task's conversations, a dictionary of columns for each depth."""
    order = sorted_order(ids, first, length, conv)
    conv, first, length = conv[order], first[order], length[order]
    shared = shared_with_previous(ids, first, length)
    before = np.concatenate(([0], np.cumsum(sizes)))
    leaf = np.append(shared[1:] < length[:-1], True)  # the next row neither repeats nor continues this one
    edges = [(ids[first[i] : first[i] + length[i]], sizes[first[i] : first[i] + length[i]]) for i in (0, -1)]
    codes = [node_codes(e[0]) for e in edges]
    yield {"first": [edges[0][0]], "last": [edges[1][0]], "last_sizes": [edges[1][1]]}

    parents = None
    for depth in range(int(length.max()) + 1):
        rows = np.flatnonzero(length >= depth)
        share, own = shared[rows], length[rows]
        starts = np.flatnonzero(share < depth) if depth else np.zeros(1, np.int64)
        total = lambda x: np.add.reduceat(x.astype(np.int64), starts)
        saved = before[first[rows] + np.maximum(share, 0)] - before[first[rows] + max(depth, 1) - 1]
        n_convs = np.diff(starts, append=len(rows))
        n_ends = total(own == depth)
        smallest = np.minimum.reduceat(conv[rows], starts)
        top = rows[starts]
        head, tail = top == 0, rows[starts + n_convs - 1] == len(conv) - 1
        open_ = head | tail
        node = np.where(open_, np.where(head, *(c[depth] if depth < len(c) else 0 for c in codes)), 0)
        if depth:
            up = np.searchsorted(parents["top"], top, "right") - 1
            parent, parent_open, parent_conv = (parents[k][up] for k in ("node", "open", "conv"))
        else:
            parent, parent_open, parent_conv = np.zeros(1, np.int64), np.zeros(1, bool), np.zeros(1, np.int64)
        ends = [conv[r : r + n] for r, n in zip(top.tolist(), n_ends.tolist())]
        yield {
            "conv_id": smallest, "depth": np.full(len(top), depth), "n_convs": n_convs,
            "n_children": total((share <= depth) & (own > depth)), "n_leaves": total(leaf[rows]),
            "saved_tokens": total(np.where(share >= max(depth, 1), saved, 0)),
            "parent_conv_id": pa.array(parent_conv, mask=parent_open | (depth == 0)),
            "ends_sha256": [None if o else _digest(e) if len(e) else _NONE for o, e in zip(open_, ends)],
            "node": pa.array(node, mask=~open_), "parent": pa.array(parent, mask=~parent_open),
            "ends": [e if o else None for o, e in zip(open_, ends)],
        }
        parents = {"top": top, "node": node, "open": open_, "conv": smallest}


def _mapped(rows: DataFrame, function: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``function`` to a task's batches; it gives dictionaries of columns, those left out being null."""
    out = arrow_schema(schema)

    def run(batches):
        for columns in function(batches):
            n = len(next(iter(columns.values())))
            whole = [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in out]
            yield from slices([pa.RecordBatch.from_arrays(whole, schema=out)], 4096)

    return rows.mapInArrow(run, schema)


def _in_shard(batches):
    """All nodes of a task's conversations."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    conv, turns, sizes = (table[c].combine_chunks() for c in ("conv_id", "turns", "sizes"))
    length = np.diff(turns.offsets.to_numpy()).astype(np.int64)
    given = (conv.to_numpy(), turns.flatten().to_numpy(), sizes.flatten().to_numpy(), np.cumsum(length) - length, length)
    place = TaskContext.get().partitionId()
    for columns in _nodes(*given):
        yield columns | {"place": np.full(len(next(iter(columns.values()))), place)}


def _counted_twice(batches):
    """What nodes that two neighbouring tasks share have too much or too little when their figures are added up."""
    for part in slices(batches):
        for turns, last, sizes in zip(*(c.to_pylist() for c in part.columns)):
            both = min(len(turns), len(last))
            shared = next((i for i in range(both) if turns[i] != last[i]), both)
            depth = np.arange(shared + 1)
            yield {
                "depth": depth, "node": node_codes(np.array(last[:shared], np.int64)), "n_convs": np.zeros(shared + 1, int),
                "n_children": -(depth < shared).astype(int), "n_leaves": np.full(shared + 1, -int(shared == len(last))),
                "saved_tokens": [sum(sizes[max(d, 1) - 1 : shared]) for d in range(shared + 1)],
            }


def _digests(batches):
    """The digest of each open node's ends, which come in order; only a hash is kept of them."""
    last, code, any_ = None, None, False
    for part in slices(batches, 16):
        for node, ends in zip(part.column("node").to_pylist(), part.column("ends")):
            if node != last:
                if code:
                    yield {"node": [last], "ends_sha256": [code.hexdigest()]}
                last, code, any_ = node, hashlib.sha256(), False
            if len(ends.values):
                code.update(("," * any_ + ",".join(map(str, ends.values.to_pylist()))).encode())
                any_ = True
    if code:
        yield {"node": [last], "ends_sha256": [code.hexdigest()]}


def conversation_trie(turns: DataFrame, also: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of ``depth`` d stands for d turns equal in role and text; the root has none.
    conv_id is the smallest conversation that begins so, parent_conv_id that of the node
    one turn shorter (null for the root), n_convs their number, n_children the number of
    different next turns, n_leaves that of longest beginnings from here on. saved_tokens
    adds up, from this node on, the UTF-8 bytes of text that need not be stored or computed
    again because conversations share them. ends_sha256 is the digest of the conversations
    with exactly these turns: their ids in order, joined by commas.

    Turns are ordered by ``turn``, null first; a null role or text is empty. Rows without a
    conv_id are left out. ``also`` names conversations (conv_id) that count even without
    turns. No rows give no nodes. Turns are told apart by 64-bit hashes. A conversation's
    turn numbers must fit a task, its texts need not.
    """
    text = F.coalesce("text", F.lit(""))
    numbered = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(F.coalesce("role", F.lit("")), text).alias("id"),
        F.octet_length(text).cast("long").alias("size"),
    )
    if also is not None:
        ids = also.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"))
        numbered = numbered.unionByName(ids, allowMissingColumns=True)
    inorder = F.sort_array(F.collect_list(F.when(F.col("id").isNotNull(), F.struct("turn", "id", "size"))))
    conversations = stored(
        numbered.groupBy("conv_id").agg(inorder.alias("t")).select(
            "conv_id", F.col("t.id").alias("turns"), F.col("t.size").alias("sizes")
        ),
        "conversations",
    )
    total = conversations.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    tasks = max(conversations.sparkSession.sparkContext.defaultParallelism, math.ceil(total / shard))
    rows = stored(_mapped(conversations.repartitionByRange(tasks, "turns", "conv_id"), _in_shard, _ROWS), "nodes")

    # One row per task: far fewer than any other step has.
    neighbours = rows.where("first IS NOT NULL").select(
        "first", *(F.lag(c).over(Window.orderBy("place")).alias(c) for c in ("last", "last_sizes"))
    )
    again = _mapped(neighbours.where("last IS NOT NULL"), _counted_twice, _FIGURES + ", node long")
    parts = rows.where("node IS NOT NULL")
    figures = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ends = parts.select("node", "place", "ends").repartition("node").sortWithinPartitions("node", "place")
    sums = (
        parts.select("conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "node", "parent")
        .unionByName(again, allowMissingColumns=True)
        .groupBy("node", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *figures)
        .join(_mapped(ends, _digests, "node long, ends_sha256 string"), "node")
    )
    sums = stored(sums, "open-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    name = sums.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    known = parts.select(F.col("node").alias("parent"), "place").join(name, "parent")
    closed = rows.where("node IS NULL AND depth IS NOT NULL")
    below = closed.where("parent IS NOT NULL").drop("parent_conv_id").join(known, ["parent", "place"])
    open_ = sums.join(name, "parent", "left")
    return (
        closed.where("parent IS NULL").select(*columns)
        .unionAll(below.withColumnRenamed("above", "parent_conv_id").select(*columns))
        .unionAll(open_.withColumnRenamed("above", "parent_conv_id").select(*columns))
    )

"""Pack tokenised documents into training sequences by hierarchical best fit.

Every partition packs its own pieces by best fit, largest first. Nearly full
sequences are finished; the underfull ones, taken as single items, meet those
of other partitions in ever fewer tasks and are packed again, until a round
no longer saves sequences. Only lengths and checksums travel, never texts.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.tokens import read_vocabulary, token_bytes
from termgrid.session import stored

# Sequences that one task packs again: bounds its memory at any input size.
MOST_BINS = 50_000
# A round that saves a smaller share of the underfull sequences is the last.
LEAST_GAIN = 0.01

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int = 2048, separator: int = 0) -> DataFrame:
    """Encode each text, close it with ``separator`` and cut what exceeds ``capacity``.

    Returns doc_id, piece, start (tokens of the document before it), length and
    the CRC-32 of the ids. A longer document gives full pieces after a first one
    that may be shorter. A null or empty text is one separator; repeated rows
    give repeated pieces.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    out = arrow_schema(PIECES)
    end = separator.to_bytes(4, "little")

    def run(batches):
        store = token_bytes(shared.value)
        for part in slices(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                ids = memoryview(store.encode(text or "") + end)
                n = len(ids) // 4
                start, length = 0, (n - 1) % capacity + 1
                while start < n:
                    code = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows.append((doc, (start + capacity - 1) // capacity, start, length, code))
                    start, length = start + length, capacity
            columns = zip(*rows) if rows else [[]] * len(out)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out)], schema=out)

    return documents.select("doc_id", "text").mapInArrow(run, PIECES)


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Places of the items in each bin, by best fit with the largest item first.

    ``rooms`` has a bit for each amount of room that some open bin has, so the
    tightest bin that still fits is its lowest bit from the item's size on.
    """
    bins: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            items = bins[room].pop()
            if not bins[room]:
                rooms ^= 1 << room
        else:
            room, items = capacity, []
        items.append(i)
        room -= sizes[i]
        bins[room].append(items)
        rooms |= 1 << room
    return [items for same in bins for items in same]


def _packed(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack the bins of each partition into fewer, each holding its members in order."""

    def run(batches):
        parts = [b for b in batches if b.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts).combine_chunks()
        sizes = table["fill"].to_pylist()
        groups = best_fit(sizes, capacity)
        members = pa.concat_arrays(table["members"].chunks).take(pa.array([i for g in groups for i in g]))
        ends = np.cumsum(pc.list_value_length(members).to_numpy())
        last = np.cumsum([len(g) for g in groups]) - 1
        offsets = pa.array(np.concatenate(([0], ends[last])).astype(np.int32))
        merged = pa.Table.from_arrays(
            [pa.array([sum(sizes[i] for i in g) for g in groups], pa.int32()),
             pa.ListArray.from_arrays(offsets, members.flatten())],
            names=["fill", "members"],
        )
        yield from merged.to_batches(max_chunksize=4096)

    return bins.mapInArrow(run, bins.schema)


def pack(items: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every item a place: its columns plus sequence_id and offset.

    ``items`` needs a column ``length`` between 1 and ``capacity``. Offsets run
    on without gaps from 0; items of equal length are interchangeable. An empty
    table gives an empty one.
    """
    whole = items.withColumn("length", F.col("length").cast("long"))
    bins = whole.select(
        F.col("length").cast("int").alias("fill"), F.array(F.struct(*whole.columns)).alias("members")
    )
    full = F.col("fill") >= capacity - capacity // 256
    bins = stored(_packed(bins, capacity), "packing")
    finished, rest = bins.where(full), bins.where(~full)
    left = rest.count()
    while left > 1:
        tasks = math.ceil(left / MOST_BINS)
        bins = stored(_packed(rest.repartition(tasks), capacity), "packing")
        finished, rest = finished.unionAll(bins.where(full)), bins.where(~full)
        before, left = left, rest.count()
        if bins.count() > (1 - LEAST_GAIN) * before:
            break
    sequences = finished.unionAll(rest).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    return _places(sequences, whole)


def _places(sequences: DataFrame, items: DataFrame) -> DataFrame:
    """One row per member, with the lengths before it in its sequence summed up."""

    def run(batches):
        for batch in slices(batches, 4096):
            lists = batch.column("members")
            members, counts = lists.flatten(), pc.list_value_length(lists).to_numpy()
            columns = members.flatten()
            length = columns[items_at].to_numpy()
            before = np.cumsum(length) - length
            first = np.cumsum(counts) - counts
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)),
                 pa.array(before - np.repeat(before[first], counts))],
                names=names,
            )

    items_at = items.columns.index("length")
    names = [*items.columns, "sequence_id", "offset"]
    schema = StructType([*items.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return sequences.mapInArrow(run, schema)


def pack_documents(documents: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; see :func:`token_pieces` and :func:`pack`.

    The pieces are written first, so that no task needs two Python workers at once.
    """
    return pack(stored(token_pieces(documents, vocabulary, capacity), "pieces"), capacity)

"""Compact text fingerprints by one-permutation MinHash.

Each word shingle is hashed once. The hash's top bits choose a bin and the bin
keeps its smallest hash. Empty bins borrow from bins that a fixed random walk
visits, and four low bits of every bin are stored. Two fingerprints agree in a
share of bins that, less what agrees by chance, estimates their Jaccard similarity.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, map_columns, slices
from termgrid.llm.words import random_words, shingle_hashes
from termgrid.session import stored

BIN_BITS = 8
BINS = 1 << BIN_BITS
LOW_BITS = 4


def fingerprint(text: str | None) -> np.ndarray:
    """The low bits of each bin; nothing for a text without words."""
    hashes = np.sort(shingle_hashes(text))
    if not len(hashes):
        return np.zeros(0, np.uint8)
    bins = (hashes >> np.uint64(64 - BIN_BITS)).astype(np.int64)
    first = np.concatenate(([True], bins[1:] != bins[:-1]))
    low = np.zeros(BINS, np.uint8)
    full = np.zeros(BINS, bool)
    low[bins[first]] = hashes[first] & np.uint64((1 << LOW_BITS) - 1)
    full[bins[first]] = True
    empty, walk = np.flatnonzero(~full), 1
    while len(empty):
        visited = (random_words(BINS, walk)[empty] >> np.uint64(64 - BIN_BITS)).astype(np.int64)
        found = full[visited]
        low[empty[found]] = low[visited[found]]
        empty, walk = empty[~found], walk + 1
    return low


def packed(low: np.ndarray) -> str:
    """Two bins to a byte, in hexadecimal."""
    return (low[::2] << LOW_BITS | low[1::2]).tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity; texts without words are like each other only."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    chance = 1 / (1 << LOW_BITS)
    return max(0.0, (float(np.mean(a == b)) - chance) / (1 - chance))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double")
_ROWS = _RESULT + ", first_text string, last_text string"


def _compared(doc: int, text: str, own: np.ndarray, following: str, theirs: np.ndarray) -> tuple:
    mixed = edited(text, following)
    other = fingerprint(mixed)
    return (doc, len(text), hashlib.sha256(mixed.encode("utf-8", "replace")).hexdigest(), packed(own), packed(other),
            likeness(own, other), likeness(own, theirs))


def fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and compare it with its edited text and the next document.

    The next document is the one with the next larger doc_id, the first after the
    last; rows with equal doc_id follow each other in any order. A null text is
    empty. Texts are sorted by doc_id once; each task keeps one text at a time and
    hands on its first and last, which are compared across tasks afterwards.
    """
    out = arrow_schema(_ROWS)

    def run(batches):
        before = None
        for part in slices(batches):
            rows = []
            for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                text = text or ""
                own = fingerprint(text)
                if before is None:
                    rows.append((doc, *[None] * 6, text, None))
                else:
                    rows.append((*_compared(*before, text, own), None, None))
                before = (doc, text, own)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)
        if before:
            yield pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip((before[0], *[None] * 7, before[1]), out)], schema=out
            )

    def last_ones(docs, texts, following):
        rows = [_compared(d, t, fingerprint(t), f, fingerprint(f)) for d, t, f in zip(docs, texts, following)]
        return list(zip(*rows))

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = stored(ordered.mapInArrow(run, _ROWS).withColumn("task", F.spark_partition_id()), "fingerprints")
    firsts = rows.where("first_text IS NOT NULL").select(F.col("task").alias("next"), "first_text")
    lasts = rows.where("last_text IS NOT NULL").select("task", "doc_id", "last_text")
    tasks = sorted(r[0] for r in firsts.select("next").collect())
    follow = documents.sparkSession.createDataFrame(
        list(zip(tasks, tasks[1:] + tasks[:1])), "task int, next int"
    )
    pairs = lasts.join(follow, "task").join(firsts, "next").select("doc_id", "last_text", "first_text")
    inner = rows.where("fingerprint IS NOT NULL").select(*(f.name for f in arrow_schema(_RESULT)))
    return inner.unionAll(map_columns(pairs, last_ones, _RESULT))

"""Remove passages that an earlier document already has, by level-wise doubling.

A passage of ``window`` words can only repeat if every shorter run in it does.
So runs of half the length are compared first, and of those only one in each
stretch as long as a window: the one with the smallest hash, which equal
passages choose alike. Only around runs that another text shares are windows of
twice the length hashed and compared, until the full length is reached.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.words import window_hashes, word_hashes
from termgrid.session import stored

WINDOW = 50
# Runs compared first are at least this long, so that few repeat by chance.
SHORTEST = 16

WORD = re.compile(r"[^ \t-\r]+")


def _sliding(lower: Callable, values: np.ndarray, span: int) -> np.ndarray:
    """Minimum or maximum of every ``span`` consecutive values."""
    size = 1
    while 2 * size <= span:
        values, size = lower(values[:-size], values[size:]), 2 * size
    rest = span - size
    return lower(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """Places that hold the smallest of some ``span`` consecutive hashes."""
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    pad = np.zeros(span - 1, np.uint64)
    lowest = np.concatenate((pad, _sliding(np.minimum, hashes, span), pad))
    return np.flatnonzero(_sliding(np.maximum, lowest, span) == hashes)


def levels(window: int) -> list[int]:
    """Run lengths from the shortest to the window, each at most twice the one before."""
    found = [window]
    while found[0] >= 2 * SHORTEST:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _anchor_runs(documents: DataFrame, length: int, window: int) -> DataFrame:
    schema = "run long, doc_id long, content long, at int"
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches, 64):
            for doc, text in zip(*(c.to_pylist() for c in part.columns)):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                hashes = window_hashes(words, length)
                at = anchors(hashes, window - length + 1)
                content = int(window_hashes(words, len(words)).view(np.int64)[0])
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(np.full(n, doc)), pa.array(np.full(n, content)),
                     pa.array(at.astype(np.int32))], schema=out
                )

    return documents.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(run, schema)


def _longer_runs(documents: DataFrame, found: DataFrame, shorter: int, length: int) -> DataFrame:
    """Hashes (of 128 bits) of the runs of ``length`` words that contain a found shorter run."""
    schema = "run long, run2 long, doc_id long, at int"
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches, 64):
            for doc, text, starts in zip(*(c.to_pylist() for c in part.columns)):
                one = window_hashes(word_hashes(text), length)
                two = window_hashes(word_hashes(text, 1), length)
                near = np.zeros(len(one) + 1, np.int64)
                starts = np.array(starts)
                np.add.at(near, np.clip(starts - (length - shorter), 0, len(one)), 1)
                np.add.at(near, np.clip(starts + 1, 0, len(one)), -1)
                at = np.flatnonzero(np.cumsum(near[:-1]) > 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one[at].view(np.int64)), pa.array(two[at].view(np.int64)),
                     pa.array(np.full(len(at), doc)), pa.array(at.astype(np.int32))], schema=out
                )

    return documents.join(found, "doc_id").select("doc_id", "text", "starts").mapInArrow(run, schema)


def _starts(runs: DataFrame) -> DataFrame:
    """All found places of a document in one row: never more than its words."""
    return runs.groupBy("doc_id").agg(F.collect_set("at").alias("starts"))


def repeated_windows(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id and the starts of its windows that also start in a document with a smaller doc_id.

    Texts with the same words are not compared word by word, whatever white space
    separates the words: all windows of a later copy repeat, which is told by ``whole``.
    """
    shorter, *longer = levels(window)
    words = F.trim(F.regexp_replace("text", r"[ \t-\r]+", " "))
    texts = documents.where("text IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.md5(words).alias("copy"))
    texts = stored(texts, "texts")
    firsts = texts.groupBy("copy").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = texts.join(stored(firsts, "copied-texts"), "copy").where("doc_id > first").select("doc_id").distinct()
    copies = stored(copies, "copies")

    runs = stored(_anchor_runs(documents, shorter, window), "runs")
    shared = runs.groupBy("run").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a != b")
    # Stored, the shared runs can be broadcast where they are few, and a very common one split over tasks.
    found = runs.join(stored(shared.select("run"), "shared-runs"), "run", "left_semi").join(copies, "doc_id", "left_anti")
    for length in longer:
        runs = stored(_longer_runs(documents, _starts(found), shorter, length), "runs")
        first = runs.groupBy("run", "run2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        found, shorter = runs.join(stored(first.where("first < last"), "shared-runs"), ["run", "run2"]), length
    later = _starts(found.where("doc_id > first")).withColumn("whole", F.lit(False))
    return later.unionByName(copies.select("doc_id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("whole")))


def covered(n_words: int, starts: list[int] | None, whole: bool | None, window: int = WINDOW) -> np.ndarray:
    """Which words lie in a repeated window."""
    if whole and n_words >= window:
        return np.ones(n_words, bool)
    steps = np.zeros(n_words + 1, np.int64)
    if starts:
        steps[starts] += 1
        steps[np.array(starts) + window] -= 1
    return np.cumsum(steps[:-1]) > 0


def remove_repeated(
    documents: DataFrame, window: int = WINDOW, one_space: bool = False, extra: tuple[Column, ...] = ()
) -> DataFrame:
    """doc_id, any ``extra`` columns, n_words, n_removed and text without passages an earlier document has.

    A word goes if a window of ``window`` words around it also starts in a document
    with a smaller doc_id, as the texts were given. Removed words go with the white
    space after them; ``one_space`` instead puts one space between all kept words.
    A null text has no words and stays null (empty with ``one_space``); a row without
    doc_id loses nothing; rows that share a doc_id are one document's and are
    treated alike.
    """
    given = documents.select("doc_id", *extra, F.col("text").alias("_text"))
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in given.schema[:-1])
    schema = f"{kept}, n_words long, n_removed long, text string"
    out = arrow_schema(schema)

    def run(batches):
        for part in slices(batches):
            *given_columns, texts, all_starts, wholes = part.columns
            rows = []
            for text, starts, whole in zip(*(c.to_pylist() for c in (texts, all_starts, wholes))):
                words = WORD.findall(text or "")
                n, left = len(words), words
                if starts or whole:
                    places = np.flatnonzero(~covered(n, starts, whole, window))
                    left = [words[i] for i in places]
                    if len(left) < n and not one_space:
                        edges = [m.start() for m in WORD.finditer(text)] + [len(text)]
                        text = text[: edges[0]] + "".join(text[edges[i] : edges[i + 1]] for i in places)
                rows.append((n, n - len(left), " ".join(left) if one_space else text))
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(out)[-3:])]
            yield pa.RecordBatch.from_arrays([*given_columns, *columns], schema=out)

    found = repeated_windows(documents, window).withColumnsRenamed({"doc_id": "_doc", "starts": "_starts", "whole": "_whole"})
    return given.join(found, F.col("doc_id") == F.col("_doc"), "left").drop("_doc").mapInArrow(run, schema)

"""Find passages of test questions and answers in training texts.

All runs of ten consecutive words of the test items form one Aho-Corasick
automaton. Texts are normalised to numbered words and scanned once, and the
words found are mapped back to where they stand in the original text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.session import stored

WINDOW = 10
# UTF-8 bytes of test items in one automaton: bounds what is broadcast and what a worker holds.
BLOCK = 1 << 20

# ASCII letters in lower case, digits and all bytes beyond ASCII make words; the rest is space.
_SIGNS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def normalised(text: str | None) -> bytes:
    """The text's UTF-8 bytes in lower case with spaces between the words, each at its old place."""
    return (text or "").encode("utf-8", "replace").translate(_SIGNS)


def _letters(number: int) -> str:
    """A word's number as three letters, each of its own alphabet.

    The automaton looks for a letter among those that may follow, one after another,
    so each letter but the rare last ones has 64 values at most.
    """
    return chr(1 + number % 64) + chr(65 + number // 64 % 64) + chr(129 + number // 4096)


class Windows:
    """The automaton over a block of items, each a pair of id and text."""

    def __init__(self, items: tuple[tuple[str | None, str | None], ...], window: int):
        self.letters: dict[bytes, str] = {}
        owners: dict[str, set[str | None]] = defaultdict(set)
        for item, text in items:
            words = [self.letters.setdefault(w, _letters(len(self.letters))) for w in normalised(text).split()]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                owners["".join(words[at : at + window])].add(item)
        self.owners = list(owners.values())
        self.automaton = ahocorasick.Automaton()
        for i, words in enumerate(owners):
            self.automaton.add_word(words, (i, len(words) // 3))
        self.automaton.make_automaton()

    def find(self, words: list[bytes], hit: np.ndarray) -> set[str]:
        """Mark the words that lie in an occurring window; return the ids of the items found."""
        if not self.owners:
            return set()
        text = "".join(map(self.letters.get, words, repeat("\0")))
        found = list(self.automaton.iter(text))
        if not found:
            return set()
        letters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        ends = np.cumsum(letters < 65)[[end for end, _ in found]]  # a word's first letter, or a word of no item
        for end, (_, (_, length)) in zip(ends.tolist(), found):
            hit[end - length : end] = True
        return set().union(*(self.owners[i] for i in {i for _, (i, _) in found})) - {None}


@lru_cache(maxsize=1)
def _windows(items: tuple, window: int) -> Windows:
    """The worker's automaton, kept between tasks."""
    return Windows(items, window)


def character_spans(data: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """Start and end in code points of each run of marked words in the normalised text."""
    raw = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(raw != 32, prepend=False, append=False))
    character = np.concatenate(([0], np.cumsum(raw & 0xC0 != 0x80)))
    runs = np.flatnonzero(np.diff(hit, prepend=False, append=False))
    starts, ends = character[edges[::2][runs[::2]]], character[edges[1::2][runs[1::2] - 1]]
    return [{"start": s, "end": e} for s, e in zip(starts.tolist(), ends.tolist())]


def _scan(documents: DataFrame, items: tuple, window: int, last: bool) -> DataFrame:
    """Add what a block of items finds to ``hit`` and ``items``; after the last block, give the spans."""
    shared = documents.sparkSession.sparkContext.broadcast((items, window))
    schema = "doc_id long, n_words long, n_hit long, items array<string>, "
    schema += "spans array<struct<start:int,end:int>>" if last else "text string, hit binary"
    out = arrow_schema(schema)

    def run(batches):
        found = _windows(*shared.value)
        for part in slices(batches):
            rows = []
            for doc, text, hit, before in zip(*(c.to_pylist() for c in part.columns)):
                data = normalised(text)
                words = data.split()
                marked = np.frombuffer(hit, bool).copy() if hit else np.zeros(len(words), bool)
                ids = sorted(found.find(words, marked).union(before or ()))
                n = int(marked.sum())
                if last:
                    rest = (character_spans(data, marked) if n else [],)
                else:
                    rest = (text, marked.tobytes() if n else None)
                rows.append((doc, len(words), n, ids, *rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return documents.select("doc_id", "text", "hit", "items").mapInArrow(run, schema)


def benchmark_overlap(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK
) -> DataFrame:
    """doc_id, n_words, n_hit, items and spans for every whole text of ``documents``.

    A word is hit when it lies in ``window`` consecutive words that also stand in an
    item of ``benchmark`` (item_id, text), or in the whole of an item that is shorter.
    ``items`` has the ids of the items found, in order; ``spans`` the stretches of hit
    words, in code points. Case of ASCII letters and all ASCII signs are ignored. A null
    text has no words; an item without words is never found; one without an id marks
    words but is not listed. Repeated rows are each scanned.

    Texts are read once for every ``block`` bytes of items, without a shuffle. Only with
    more than one block are they written in between.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL")
    blocks = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block)
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = documents.select(
        "doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items")
    )
    for i in range(blocks):
        own = tuple(sorted((tuple(r) for r in items.where(number == i).collect()), key=str))
        found = _scan(found, own, window, i == blocks - 1)
        if i < blocks - 1:
            found = stored(found, "benchmark-overlap")
    return found

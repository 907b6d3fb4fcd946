"""Encode and decode texts with a byte-level BPE vocabulary, each distinct word once.

Texts are cut into pre-tokens. Within a block of neighbouring documents each
distinct pre-token is listed once with its positions, and the lists are dealt out
by word. There the word is encoded, and its ids go back to the block, where they
are put in place. The shuffles thus carry words once per block and compressed
positions instead of texts.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.tokens import encode_piece, load, pretokens, read_vocabulary

# Pre-tokens in a block; a block is put together again in one task.
BLOCK = 1 << 21
# Words are dealt out in this many lists per block.
LISTS = 128
# Input tasks whose lists of the same words meet; more tasks give more lists, not longer ones.
TASKS = 512
# A word with this share of a block's positions is dealt out by block too, not to the one task of its word.
HOT = 1 / 4096

_WORDS = "block long, list int, words binary, places binary, docs array<long>"


class _Numbers(dict):
    """Numbers words in the order in which they are first met."""

    def __missing__(self, word: str) -> int:
        self[word] = n = len(self)
        return n


def squeezed(*arrays: np.ndarray) -> bytes:
    """Compress numbers below 2**32. Equal bytes of all numbers stand together, which compresses them best."""
    planes = [np.ascontiguousarray(a.astype("<u4")[:, None].view(np.uint8).T).tobytes() for a in arrays]
    sizes = np.array([len(a) for a in arrays], "<u4").tobytes()
    return zstandard.ZstdCompressor(level=3).compress(sizes + b"".join(planes))


def unsqueezed(data: bytes, n: int) -> list[np.ndarray]:
    """The ``n`` arrays that :func:`squeezed` was given."""
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    arrays, at = [], 4 * n
    for size in raw[:at].view("<u4").tolist():
        planes = raw[at : at + 4 * size].reshape(4, size)
        arrays.append(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))
        at += 4 * size
    return arrays


def _block_rows(block: int, numbers: _Numbers, coded: list[np.ndarray], docs: list) -> pa.RecordBatch:
    """The block's words with their positions, in lists, and one row with its documents' lengths."""
    tokens = np.concatenate(coded)
    counts = np.bincount(tokens, minlength=len(numbers))
    words = [w.encode("utf-8", "replace") for w in numbers]
    lists = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    lists = (lists + block * (counts > HOT * len(tokens))) % LISTS
    order = np.argsort(lists, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    counts, lists = counts[order], lists[order]
    places = np.argsort(rank[tokens], kind="stable")
    steps, ends = np.diff(places, prepend=0), np.cumsum(counts)
    begins = ends - counts
    again = np.ones(len(steps), bool)
    again[begins] = False
    edges = np.flatnonzero(np.diff(lists, prepend=-1, append=LISTS)).tolist()
    rows = []
    for a, b in zip(edges, edges[1:]):
        own = [words[i] for i in order[a:b].tolist()]
        text = np.frombuffer(b"".join(own), np.uint8)
        span = slice(begins[a], ends[b - 1])
        firsts = np.diff(places[begins[a:b]], prepend=0)  # words are in the order in which they were first met
        rows.append((block, int(lists[a]), squeezed(np.fromiter(map(len, own), np.int64, len(own)), text),
                     squeezed(counts[a:b], firsts, steps[span][again[span]]), None))
    rows.append((block, block % LISTS, None, squeezed(np.array([len(c) for c in coded])), docs))
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["block", "list", "words", "places", "docs"]
    )


def _split(batches):
    """Cut texts into blocks of numbered pre-tokens."""
    block = TaskContext.get().partitionId() << 32
    numbers, coded, docs, held = _Numbers(), [], [], 0
    for part in slices(batches):
        for doc, text in zip(*(c.to_pylist() for c in part.columns)):
            pieces = pretokens(text or "")
            coded.append(np.fromiter(map(numbers.__getitem__, pieces), np.int64, len(pieces)))
            docs.append(doc)
            held += len(pieces)
            if held >= BLOCK:
                yield _block_rows(block, numbers, coded, docs)
                block, numbers, coded, docs, held = block + 1, _Numbers(), [], [], 0
    if docs:
        yield _block_rows(block, numbers, coded, docs)


def _joined(table: pa.Table) -> pa.Table:
    """Put the ids of a block's words in place and cut them at its documents."""
    rows = list(zip(*(table[c].to_pylist() for c in ("words", "places", "docs"))))
    docs, sizes = next((d, unsqueezed(p, 1)[0]) for w, p, d in rows if w is None)
    starts, counts = np.zeros((2, int(sizes.sum())), np.int64)
    ids, held = [np.zeros(0, np.int64)], 0
    for words, places, _ in rows:
        if words is None:
            continue
        lengths, own = unsqueezed(words, 2)
        times, firsts, steps = unsqueezed(places, 3)
        begins = np.cumsum(times) - times
        at = np.zeros(int(times.sum()), np.int64)
        again = np.ones(len(at), bool)
        again[begins] = False
        at[again] = steps
        at = np.cumsum(at)
        at += np.repeat(np.cumsum(firsts) - at[begins], times)
        starts[at] = np.repeat(held + np.cumsum(lengths) - lengths, times)
        counts[at] = np.repeat(lengths, times)
        ids.append(own)
        held += len(own)
    ends = np.cumsum(counts)
    order = np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())
    tokens = np.concatenate(ids).astype(np.int32)[order]
    cuts = np.concatenate(([0], ends))[np.cumsum(np.concatenate(([0], sizes)))]
    lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(tokens))
    return pa.table([pa.array(docs, pa.int64()), lists], names=["doc_id", "ids"])


def encode(documents: DataFrame, ranks: str) -> DataFrame:
    """doc_id and the token ids of its whole text; special strings are ordinary text.

    A null or empty text has no ids; each of several equal rows gets its own.
    The input must come in the same order when a task is repeated, as scanned
    tables do: blocks are named by task and place.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))

    def encoded(batches):
        encoding = load(shared.value)

        @lru_cache(maxsize=1 << 19)
        def ids(word: bytes) -> list[int]:
            return encode_piece(encoding, word)

        def of(words: bytes) -> bytes:
            lengths, text = unsqueezed(words, 2)
            text, ends = text.astype(np.uint8).tobytes(), np.cumsum(lengths).tolist()
            found = [ids(text[a:b]) for a, b in zip([0, *ends], ends)]
            flat = np.fromiter((i for x in found for i in x), np.int64)
            return squeezed(np.fromiter(map(len, found), np.int64, len(found)), flat)

        for part in batches:
            found = pa.array([w and of(w) for w in part.column("words").to_pylist()], pa.binary())
            yield part.set_column(2, "words", found)

    lists = documents.select("doc_id", "text").mapInArrow(_split, _WORDS)
    return (
        lists.repartition("list", F.floor(F.col("block") / ((1 << 32) * TASKS))).mapInArrow(encoded, _WORDS)
        .groupBy("block").applyInArrow(_joined, "doc_id long, ids array<int>")
    )


@lru_cache(maxsize=2)
def _byte_table(ranks: bytes) -> tuple[list[bytes], list[str]]:
    """The bytes and the decimal number of each token id."""
    encoding = load(ranks)
    table = [b""] * encoding.n_vocab
    for word, i in encoding._mergeable_ranks.items():
        table[i] = word
    return table, [str(i) for i in range(len(table))]


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """doc_id, n_tokens, the decimal ids joined by spaces, and the decoded bytes.

    The token table, whose size is that of the vocabulary, is joined in each task.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(ranks))
    schema = "doc_id long, n_tokens long, ids_text string, decoded binary"
    out = arrow_schema(schema)

    def run(batches):
        table, numbers = _byte_table(shared.value)
        for part in slices(batches):
            ids = part.column("ids").to_pylist()
            columns = [part.column("doc_id"), [len(x) for x in ids],
                       [" ".join(map(numbers.__getitem__, x)) for x in ids],
                       [b"".join(map(table.__getitem__, x)) for x in ids]]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, out)], schema=out
            )

    return encoded.select("doc_id", "ids").mapInArrow(run, schema)

"""Exact token counts at every prefix of a text.

BPE splits a string in one way only: each token must be one that the merge
rules would leave beside the token before it. So the last token of a prefix,
and with it the prefix's count, follows from those of shorter prefixes. The
table is filled once per distinct pre-token and summed along the text.
Afterwards "how many tokens are in the first n characters" and "how much of
the text fits a budget" are look-ups.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrid.llm.batches import arrow_schema, slices
from termgrid.llm.tokens import Remembered, around_special, encode_piece, load, pretokens, read_vocabulary

# White space before more text: its last character belongs to the next pre-token there, but not at a prefix's end.
_GAP = regex.compile(r"\s{2,}(?=\S)")
_CONTRACTION = ("'re", "'ve", "'ll")


class PrefixCounts(Remembered):
    """For each pre-token met: the token count of each of its character prefixes."""

    # Pairs of tokens held; each takes about 150 bytes.
    PAIRS = 400_000

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__(most=64 << 20)  # a prefix table is dear to fill
        self.encoding = encoding
        self.tokens = ahocorasick.Automaton()
        for word, token in encoding._mergeable_ranks.items():
            self.tokens.add_word(word.decode("latin-1"), (token, len(word)))
        self.tokens.make_automaton()
        self.pairs: dict[int, bool] = {}

    def _beside(self, left: int, right: int) -> bool:
        """Whether the merge rules leave these two tokens side by side."""
        if len(self.pairs) >= self.PAIRS:
            self.pairs.clear()
        both = self.encoding.decode_bytes([left, right])
        self.pairs[left << 32 | right] = found = encode_piece(self.encoding, both) == [left, right]
        return found

    def table(self, data: bytes) -> list[int]:
        """Token counts of the prefixes of 0, 1, ... bytes of one pre-token.

        Of all tokens that end at a place, the one that may stand beside the last
        token of the prefix before it is the last token of this prefix.
        """
        last, counts, done, pairs = [0], [0], 0, self.pairs
        for end, (token, length) in self.tokens.iter(data.decode("latin-1")):
            if end < done:
                continue
            start = end + 1 - length
            if start:
                beside = pairs.get(last[start] << 32 | token)
                if beside is None:
                    beside = self._beside(last[start], token)
                if not beside:
                    continue
            last.append(token)
            counts.append(counts[start] + 1)
            done = end + 1
        return counts

    def found(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        counts = self.table(data)
        if len(data) > len(piece):  # prefixes end between characters
            counts = [counts[0], *(c for c, b in zip(counts[1:], [*data[1:], 0]) if b & 0xC0 != 0x80)]
        if piece in _CONTRACTION:  # cut after its first letter it is no contraction, but two pre-tokens
            counts[2] = 2
        return struct.pack(f"<{len(piece)}i", *counts[1:])

    def _plain(self, text: str) -> np.ndarray:
        pieces = pretokens(text)
        if not pieces:
            return np.zeros(0, np.int32)
        within = np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        totals = within[np.cumsum(lengths) - 1]
        counts = within + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, lengths)
        for gap in _GAP.finditer(text):
            start, end = gap.span()
            before = counts[start - 1] if start else 0
            counts[end - 1] = before + len(encode_piece(self.encoding, gap[0].encode()))
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 1, 2, ... characters of the text."""
        parts = around_special(text, self.encoding._special_tokens)
        found, before = [self._plain(parts[0])], 0
        for i in range(1, len(parts), 2):
            cut = [parts[i - 1] + parts[i][:n] for n in range(1, len(parts[i]))]
            total = int(found[-1][-1]) if parts[i - 1] else before
            inside = [before + len(self.encoding.encode(c, allowed_special="all")) for c in cut]
            before = total + 1
            found += [np.array([*inside, before], np.int32), before + self._plain(parts[i + 1])]
        return np.concatenate(found)


@lru_cache(maxsize=4)
def _store(vocabulary: bytes) -> PrefixCounts:
    return PrefixCounts(load(vocabulary))


def prefix_token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_bytes and prefix_tokens, whose n-th entry counts the tokens of the first n characters.

    A null or empty text has 0 bytes and no entries. Repeated rows are counted each.
    """
    shared = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    schema = "doc_id long, n_bytes long, prefix_tokens array<int>"
    out = arrow_schema(schema)

    def run(batches):
        store = _store(shared.value)
        for part in slices(batches, 64):
            ids, texts, sizes = part.columns
            counts = [store.counts(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([ids, sizes, lists.cast(out.field(2).type)], schema=out)

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select("doc_id", "text", size.alias("n_bytes")).mapInArrow(run, schema)


def tokens_within(prefix_tokens: Column, characters: Column | int | None = None) -> Column:
    """Token count of the first ``characters`` characters, or of the whole text."""
    at = F.size(prefix_tokens) if characters is None else F.least(F.lit(characters), F.size(prefix_tokens))
    return F.when(at > 0, F.get(prefix_tokens, at - 1)).otherwise(0).cast("long")


def longest_prefix(prefix_tokens: Column, budget: int) -> Column:
    """Length in characters of the longest prefix of at most ``budget`` tokens."""
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    at = F.array_position(fits, True)
    return F.when(at > 0, F.size(prefix_tokens) - at + 1).otherwise(0)

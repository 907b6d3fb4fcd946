"""Byte-level BPE vocabularies: loading, splitting texts into pre-tokens, encoding them."""

from __future__ import annotations

import base64
import json
import re
import struct
from functools import lru_cache

import regex
import tiktoken

# The published split pattern of this vocabulary family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ANY = regex.compile(PATTERN)
# The same split for texts of Latin letters, ASCII and common punctuation, which the re module does faster.
_LETTER = "A-Za-zÀ-ÖØ-öø-ſ"
_LATIN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]+| ?[0-9]+| ?[^\s{_LETTER}0-9]+|\s+(?!\S)|\s+"
)
_NOT_LATIN = re.compile(r"[^\t\n\r -~¡-©«-±À-ſ‐-‧]")


def pretokens(text: str) -> list[str]:
    """The text cut into the pieces that are encoded on their own; joined, they give it back."""
    return (_ANY if _NOT_LATIN.search(text) else _LATIN).findall(text)


def around_special(text: str, special: dict[str, int]) -> list[str]:
    """The text cut at special strings: ordinary text at even places, special strings at odd ones."""
    if not any(s in text for s in special):
        return [text]
    longest_first = sorted(special, key=len, reverse=True)
    return re.split(f"({'|'.join(map(re.escape, longest_first))})", text)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a JSON vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> bytes:
    """A tokenizer file's content, to be broadcast: its size is that of a vocabulary."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def load(content: bytes) -> tiktoken.Encoding:
    """An encoder from a rank file or a byte-level BPE JSON file."""
    special: dict[str, int] = {}
    if content.lstrip()[:1] == b"{":
        spec = json.loads(content)
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): i for t, i in spec["model"]["vocab"].items()}
        merged = [
            ranks[bytes(letters[c] for c in "".join(m if isinstance(m, list) else m.split(" ")))]
            for m in spec["model"]["merges"]
        ]
        if merged != sorted(merged):
            raise ValueError("the merges of this vocabulary are not in the order of their ids")
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    else:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Remembered(dict):
    """Values of common short pre-tokens, each found once.

    At most ``most`` bytes are held; then all are forgotten. Long pre-tokens are rare and never held.
    """

    LONGEST = 64
    # Bytes that Python needs for an entry besides its own characters and value.
    ENTRY = 200

    def __init__(self, most: int = 16 << 20):
        self.most, self.held = most, 0

    def found(self, piece: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, piece: str) -> bytes:
        value = self.found(piece)
        if len(piece) <= self.LONGEST:
            self.held += self.ENTRY + len(piece) + len(value)
            if self.held > self.most:
                self.clear()
                self.held = self.ENTRY + len(piece) + len(value)
            self[piece] = value
        return value


class TokenBytes(Remembered):
    """Ids of each pre-token met, as little-endian 32-bit numbers."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__()
        self.encoding, self.special = encoding, encoding._special_tokens

    def found(self, piece: str) -> bytes:
        ids = encode_piece(self.encoding, piece.encode("utf-8", "replace"))
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The whole text's ids; special strings in it are their own tokens."""
        parts = around_special(text, self.special)
        coded = [b"".join(map(self.__getitem__, pretokens(p))) for p in parts[::2]]
        for i, special in enumerate(parts[1::2]):
            coded[i] += struct.pack("<I", self.special[special])
        return b"".join(coded)


@lru_cache(maxsize=4)
def token_bytes(content: bytes) -> TokenBytes:
    """The worker's store of encoded pre-tokens, kept between tasks."""
    return TokenBytes(load(content))


def encode_piece(encoding: tiktoken.Encoding, piece: bytes) -> list[int]:
    """Token ids of one pre-token."""
    return encoding._encode_single_piece(piece)

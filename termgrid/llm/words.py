"""Words and word shingles of whole texts as 64-bit hashes, computed with numpy.

A word is a run of bytes other than the six ASCII white-space bytes, so
every text gives the same words whatever separates them. Hashes depend on
the words alone and are the same in every process.
"""

from __future__ import annotations

import numpy as np

# Words in a shingle.
SHINGLE = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_GOLDEN = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_words(n: int, seed: int = 0) -> np.ndarray:
    """The first ``n`` of a fixed sequence of random 64-bit numbers."""
    start = np.uint64((seed + 1) * 0xD1342543DE82EF95 & _MASK)
    return mix(start + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_GOLDEN))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of each word."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    return edges[::2], edges[1::2]


def _character_bounds(letters: np.ndarray) -> np.ndarray:
    """Where characters of scripts written without spaces start and end, in UTF-8 bytes."""
    follow = np.append(letters[1:], np.uint8(0))
    # Kana, Chinese characters and their punctuation; Thai and Lao; Burmese; Khmer.
    three = (letters >= 0xE3) & (letters <= 0xE9)
    three |= (letters == 0xE0) & (follow >= 0xB8) & (follow <= 0xBB)
    three |= (letters == 0xE1) & ((follow <= 0x82) | (follow == 0x9E) | (follow == 0x9F))
    # Rarer Chinese characters.
    four = (letters == 0xF0) & (follow >= 0xA0)
    at, rare = np.flatnonzero(three), np.flatnonzero(four)
    return np.concatenate((at, at + 3, rare, rare + 4))


def word_hashes(text: str | None, seed: int = 0, apart: bool = False) -> np.ndarray:
    """One hash per word: a random weight for each place in a word, times its byte.

    With ``apart``, each character of a script written without spaces is a word.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    letters = data[~_SPACE[data]]
    if apart and letters.max() >= 0xE0:
        first = np.union1d(first, _character_bounds(letters))
        first = first[first < len(letters)]
        lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    weight = random_words(int(lengths.max()), seed) | np.uint64(1)
    return mix(np.add.reduceat((letters + np.uint64(1)) * weight[place], first))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words.

    A run is hashed from its first and last half (which overlap by a word
    when the size is odd), so the cost grows with the logarithm of the size.
    """
    if len(words) < size:
        return np.zeros(0, np.uint64)
    if size == 1:
        return words
    half = (size + 1) // 2
    h = window_hashes(words, half)
    n = len(words) - size + 1
    return mix(h[:n] * np.uint64(_GOLDEN) + h[size - half : size - half + n])


def shingle_hashes(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Hash of every shingle in order. A shorter text is one shingle; one without words has none."""
    words = word_hashes(text, apart=True)
    return window_hashes(words, min(size, len(words))) if len(words) else words


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Distinct shingle hashes, sorted."""
    return np.unique(shingle_hashes(text, size))

"""Hashed word shingles of many texts at once.

Texts are lower-cased in A-Z and cut into words at spaces, tabs, line feeds and
the other ASCII white space.  All words of a batch are hashed together with array
operations, and each run of ``SIZE`` words gives one 64-bit shingle.
"""
from __future__ import annotations

import hashlib

import numpy as np

SIZE = 5
LONG_WORD = 64  # bytes from which a word gets a digest of its own
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, "u8")
    step = base
    while len(out) < n:  # powers are doubled: the second half is the first times base ** len
        out = np.concatenate([out, out * _U(step)])
        step = step * step % 2**64
    return out[:n]


class WordHasher:
    """Hashes the words of texts; it keeps the powers that it has computed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "u8")

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the number of words of each text.

        Texts are hashed some at a time, as the arrays take fifty times their bytes.
        """
        ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)))
        cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES)) + 1
        edges = [0, *cuts.tolist(), len(texts)]
        got = [self._words(texts[a:b]) for a, b in zip(edges, edges[1:])]
        return tuple(np.concatenate(parts) for parts in zip(*got))

    def _words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" ".join(texts) + b" ", "u1")
        if len(data) > len(self.up):
            self.up = _powers(_BASE, len(data))
            self.down = _powers(pow(_BASE, -1, 2**64), len(data))
        white = _WHITE[data]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], white])))
        first, end = edge[::2], edge[1::2]
        total = np.concatenate([np.zeros(1, "u8"), np.cumsum((data.astype("u8") + _U(1)) * self.up[:len(data)])])
        hashes = mix((total[end] - total[first]) * self.down[first] + (end - first).astype("u8"))
        # Long words of regularly swapped letters have equal polynomials modulo a power of two.
        for k in np.flatnonzero(end - first >= LONG_WORD):
            hashes[k] = int.from_bytes(hashlib.blake2b(data[first[k]:end[k]], digest_size=8).digest(), "little")
        ends = np.cumsum(np.fromiter(map(len, texts), "i8", len(texts)) + 1)
        upto = np.searchsorted(first, ends)
        return hashes, np.diff(np.concatenate([[0], upto]))

    def shingles(self, texts: list[bytes], size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of all texts in order (with repeats), and how many each text has.

        A text of fewer words than ``size`` has one shingle, its whole sequence of
        words; a text without words has none.
        """
        hashes, counts = self.words(texts)
        starts = np.cumsum(counts) - counts
        n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
        at = np.repeat(starts - (np.cumsum(n) - n), n) + np.arange(n.sum())
        left = np.repeat(starts + counts, n) - at  # words from here to the end of the text
        padded = np.concatenate([hashes, np.zeros(size, "u8")])
        value = np.zeros(len(at), "u8")
        for k in range(size):
            value = value * _U(0xD6E8FEB86659FD93) + np.where(k < left, padded[at + k], _U(k))
        return mix(value), n

    def sets(self, texts: list[str | None], size: int = SIZE) -> list[np.ndarray]:
        """The sorted distinct shingles of each text; a null text has none."""
        found, n = self.shingles([(t or "").encode("utf-8", "surrogatepass").lower() for t in texts], size)
        ends = np.cumsum(n)
        return [np.unique(found[e - k:e]) for e, k in zip(ends, n)]

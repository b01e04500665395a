"""Vectorised word and word-window fingerprints of whole texts.

A text is handled as its UTF-8 bytes. Words are the maximal runs of bytes that
are neither a blank nor one of the control characters tab to carriage return.
Fingerprints are 64-bit, equal on every machine and run, and computed for many
texts at once: one pass over the bytes, whatever the length of the window.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np

CHUNK_BYTES = 2_000_000  # texts are fingerprinted together up to this many bytes; a longer text goes alone

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)

BLANKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers in which each input bit changes about half of the output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    values = mix(codes + np.uint64(0x1234567))
    values[list(BLANKS)] = 0
    return values


_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), CHUNK_BYTES + 1)
        for name, factor in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers[:n], _inverses[:n]


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place, each value times the power of its place."""
    powers, _ = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return sums


def _between(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint of the values from each start to its end that does not depend on where the range lies."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return _between(_sums(values), starts, ends)


class Words:
    """The words of several texts: their fingerprints, and where each text's words begin."""

    def __init__(self, texts: Sequence[str | None], lower: bool = False):
        encoded = [(t or "").encode("utf-8", "replace") for t in texts]
        self.data = b"\n".join(encoded) + b"\n"
        raw = np.frombuffer(self.data, dtype=np.uint8)
        inside = _IS_WORD[raw]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate(([0], edges))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.hashes = _ranges(_VALUES[lower][raw], self.starts, self.ends)
        begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
        self.bounds = np.searchsorted(self.starts, begins)  # text i has words bounds[i]:bounds[i + 1]

    def windows(self, size: int, salt: int = 0) -> np.ndarray:
        """Fingerprints of `size` consecutive words, by first word; those that cross into another text are meaningless.

        Another `salt` gives independent fingerprints.
        """
        n = max(0, len(self.hashes) - size + 1)
        first = np.arange(n)
        return _ranges(mix(self.hashes + np.uint64(salt)) if salt else self.hashes, first, first + size)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of words start:end, for any number of calls at the cost of one pass."""
        return _between(self._word_sums, starts, ends)

    @cached_property
    def _word_sums(self) -> np.ndarray:
        return _sums(self.hashes)

    def sequence(self, i: int) -> int:
        """A fingerprint of all words of text i."""
        a, b = self.bounds[i], self.bounds[i + 1]
        return int(_ranges(self.hashes[a:b], np.array([0]), np.array([b - a]))[0])


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about `most` characters together; a longer text is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        n = len(text) if text else 0
        if size and size + n > most:
            yield slice(start, i)
            start, size = i, 0
        size += n + 1
    if start < len(texts):
        yield slice(start, len(texts))

"""Vectorised words of many texts: byte positions and 64-bit hashes.

A word is a maximal run of digits, letters a-z (A-Z are lower-cased) and
characters outside ASCII.  Texts are worked on as UTF-8 bytes in NumPy, many at
a time, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_BASE = 0x9E3779B97F4A7C15  # odd, so that its powers keep all 64 bits
_POWERS = np.multiply.accumulate(np.full(64, _BASE, dtype=np.uint64))
_GROUP_BYTES = 1 << 18
#: A longer text is worked on in parts of about this size, cut between words.
_PART_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of the texts ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    hashes: np.ndarray  # uint64, one per word
    bounds: np.ndarray  # words of text first + i are bounds[i] to bounds[i + 1]
    starts: np.ndarray  # byte positions within the joined group
    ends: np.ndarray
    offsets: np.ndarray  # byte position of each text within the joined group
    prefixes: dict[int, np.ndarray]  # hashes of the first k bytes, by k


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit of uint64 values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    global _POWERS
    if n > len(_POWERS):
        _POWERS = np.multiply.accumulate(np.full(2 * n, _BASE, dtype=np.uint64))
    return _POWERS


def _part_end(data: bytes, start: int) -> int:
    """Where a part that begins at ``start`` ends: at the end, or at the first byte outside words after its size."""
    at = start + _PART_BYTES
    while at < len(data):
        inside = _IN_WORD[_LOWER[np.frombuffer(data, dtype=np.uint8, count=min(_PART_BYTES, len(data) - at), offset=at)]]
        if not inside.all():
            return at + int(inside.argmin())
        at += len(inside)
    return len(data)


def _hash(data: bytes, prefix_bytes: Sequence[int]) -> tuple:
    """Hashes, starts and ends of all words, and hashes of their prefixes."""
    parts, at = [], 0
    while at < len(data) or not parts:
        end = _part_end(data, at)
        hashes, starts, ends, prefixes = _hash_part(data[at:end], prefix_bytes)
        parts.append((hashes, starts + at, ends + at, *prefixes.values()))
        at = end
    hashes, starts, ends, *prefixes = parts[0] if len(parts) == 1 else map(np.concatenate, zip(*parts))
    return hashes, starts, ends, dict(zip(prefix_bytes, prefixes))


def _hash_part(data: bytes, prefix_bytes: Sequence[int]) -> tuple:
    raw = _LOWER[np.frombuffer(data, dtype=np.uint8)]
    edges = np.diff(np.concatenate(([False], _IN_WORD[raw], [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        none = np.empty(0, dtype=np.uint64)
        return none, starts, ends, {k: none for k in prefix_bytes}
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    within = np.arange(int(lengths.sum())) - np.repeat(firsts, lengths)
    letters = raw[within + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    terms = letters * _powers(int(lengths.max()))[within]
    prefixes = {k: mix(np.add.reduceat(np.where(within < k, terms, np.uint64(0)), firsts) + np.uint64(k)) for k in prefix_bytes}
    return mix(np.add.reduceat(terms, firsts)), starts, ends, prefixes


def words(texts: Sequence[bytes], prefix_bytes: Sequence[int] = ()) -> Iterator[Words]:
    """Words of all texts, in groups of texts of about a quarter of a megabyte."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) + 1
        if size >= _GROUP_BYTES or i == len(texts) - 1:
            group = texts[first : i + 1]
            offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in group])))
            hashes, starts, ends, prefixes = _hash(b"\0".join(group), prefix_bytes)
            yield Words(first, i + 1, hashes, np.searchsorted(starts, offsets), starts, ends, offsets, prefixes)
            first, size = i + 1, 0


def encoded(texts) -> list[bytes]:
    """UTF-8 bytes of a column of texts; null becomes empty."""
    return [t.encode("utf-8", "surrogatepass") if isinstance(t, str) else b"" for t in texts]

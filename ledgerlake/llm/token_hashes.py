"""Vectorised hashes of words, bytes and windows of them, over the flat buffer of an Arrow batch.

A text's hash is a sum of per-byte random numbers times powers of an odd base modulo 2^64, so the
hash of any stretch is a difference of two running sums: every window costs the same few operations
whatever its length.  Work goes in pieces of bounded length, so memory does not follow a text's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
INVERSE = U(pow(int(BASE), -1, 2**64))
PIECE = 1 << 18

_bytes = np.arange(256)
IS_SPACE = (_bytes == 0x20) | ((_bytes >= 0x09) & (_bytes <= 0x0D))
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=U)
_powers = [np.ones(1, U), np.ones(1, U)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, 2 * PIECE)
        for i, b in enumerate((BASE, INVERSE)):
            p = np.full(size, b, U)
            p[0] = 1
            _powers[i] = np.cumprod(p, dtype=U)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a sum's entropy over all 64 bits."""
    h = (h ^ (h >> U(31))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(29))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(32))


def running_sums(values: np.ndarray) -> np.ndarray:
    out = np.empty(len(values) + 1, U)
    out[0] = 0
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for arrays of starts and ends."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


def flat(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and the n + 1 offsets between them."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or len(at) == 0:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(texts: pa.LargeStringArray, size: int = 2 * PIECE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``size`` bytes (one text at least): first index, bytes, offsets."""
    data, at = flat(texts)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, side="right")) - 1)
        yield i, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def word_bounds(data: np.ndarray, at: np.ndarray,
                breaks: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without bytes that ``breaks`` marks, ASCII white space unless
    given) and, for each text, the index of its first word, closed by the number of words."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return start, end, np.searchsorted(start, at)


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), U)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + PIECE, side="right")))
        first = start[i]
        out[i:j] = stretch(running_sums(BYTE_VALUES[data[first:end[j - 1]]]), start[i:j] - first, end[i:j] - first)
        i = j
    return out

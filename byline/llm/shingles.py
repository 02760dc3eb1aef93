"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Texts are hashed in slices of about this many bytes, which bounds the working arrays.
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection on 64-bit values that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x5851F42D4C957F2D)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and hashes of the words in a byte array (words end at ASCII white space)."""
    space = _SPACE[data]
    edge = np.diff(np.concatenate(([1], space.view(np.int8), [1])))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    hashes = np.zeros(len(starts), dtype=np.uint64)
    # One step per letter position; words that have ended drop out.
    order = np.argsort(-lengths, kind="stable")
    live, at = starts[order], np.zeros(len(starts), dtype=np.uint64)
    left = np.searchsorted(-lengths[order], -np.arange(1, min(int(lengths.max()), 48) + 1), side="right")
    for i, n in enumerate(left):
        at[:n] = at[:n] * _BASE + _BYTE_VALUES[data[live[:n] + i]]
    hashes[order] = at
    for i in np.flatnonzero(lengths > 48):  # rare long words
        h = int(hashes[i])
        for lo in range(int(starts[i]) + 48, int(ends[i]), 4096):
            part = _BYTE_VALUES[data[lo:min(lo + 4096, int(ends[i]))]]
            powers = np.cumprod(np.full(len(part), _BASE, dtype=np.uint64))
            h = (h * int(powers[-1]) + int((part * powers[::-1]).sum(dtype=np.uint64))) & 0xFFFFFFFFFFFFFFFF
        hashes[i] = h
    return starts, mix(hashes ^ lengths.astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text with fewer
    than ``words`` words has its whole word sequence as its only shingle; a text without
    words (or null) has none.
    """
    out: list[np.ndarray] = []
    chunk: list[bytes] = []
    size = 0
    for text in texts:
        raw = (text or "").encode("utf-8", "surrogatepass").lower()
        chunk.append(raw)
        size += len(raw)
        if size >= SLICE_BYTES:
            out += _chunk_sets(chunk, words)
            chunk, size = [], 0
    return out + _chunk_sets(chunk, words)


def _chunk_sets(chunk: list[bytes], words: int) -> list[np.ndarray]:
    if not chunk:
        return []
    data = np.frombuffer(b" ".join(chunk), dtype=np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(x) + 1 for x in chunk])))
    starts, hashes = _word_hashes(data)
    first = np.searchsorted(starts, bounds)
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled = mix(rolled + hashes[i:i + len(rolled)] + np.uint64(i + 1))
    sets = []
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= words:
            sets.append(np.unique(rolled[lo:hi - words + 1]))
        elif hi > lo:
            h = np.zeros(1, dtype=np.uint64)
            for x in hashes[lo:hi]:
                h = mix(h + x + np.uint64(97))
            sets.append(h)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets

"""Hashes of words and word shingles, computed with numpy over whole Arrow string columns.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return, with A-Z lower-cased.
Every word gets a 64-bit hash; a shingle of k words combines k of them in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20  # texts are hashed in chunks of about this size, so that scratch arrays stay small
_STEPS = 1 << 16

_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE[_SPACE] = 0
with np.errstate(over="ignore"):
    _POWER = np.cumprod(np.full(_STEPS, 0x9E3779B97F4A7C15, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about CHUNK_BYTES each; a longer text gets a range of its own."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        yield first, last
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts data[offsets[i]:offsets[i + 1]], and the n + 1 offsets of each text's words."""
    begin, end = int(offsets[0]), int(offsets[-1])
    part, cuts = data[begin:end], offsets - begin
    if not len(part):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _SPACE[part]
    before = np.empty(len(part), bool)
    before[0], before[1:] = True, space[:-1]
    before[cuts[:-1][cuts[:-1] < len(part)]] = True
    starts = np.flatnonzero(before & ~space)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    at = np.arange(starts[0], len(part)) - np.repeat(starts, np.diff(np.append(starts, len(part))))
    values = _BYTE[part[starts[0] :]] * _POWER[at & (_STEPS - 1)]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, cuts)


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of k words of one text, repeats included; of the whole text if it has 1 to k - 1 words."""
    if not len(words):
        return words
    k = min(k, len(words))
    total = np.zeros(len(words) - k + 1, np.uint64)
    for i in range(k):
        total = mix(total + words[i : len(words) - k + 1 + i] + np.uint64(i + 1))
    return total


def word_lists(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text of a string column, in order."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        words, cuts = hash_words(data, offsets[first : last + 1])
        yield from (words[cuts[i] : cuts[i + 1]] for i in range(last - first))

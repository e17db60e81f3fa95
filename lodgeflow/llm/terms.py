"""Terms of a text: runs of letters and digits.  A-Z count as a-z, and every character outside ASCII is part of a term."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lodgeflow.llm.words import chunks, hash_words, text_bytes

_SPACE = 32
TERM_BYTES = np.arange(256, dtype=np.uint8)
TERM_BYTES[:128] = _SPACE
TERM_BYTES[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
TERM_BYTES[ord("a") : ord("z") + 1] = TERM_BYTES[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def term_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Chunks (first text, end, bytes, offsets) of a string column: terms in lower case, and a space for every other byte."""
    data, offsets = text_bytes(texts)
    for first, last in chunks(offsets):
        yield first, last, TERM_BYTES[data[offsets[first] : offsets[last]]], offsets[first : last + 1] - offsets[first]


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all terms of a string column, in order, and the n + 1 offsets of each text's terms."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, _, data, offsets in term_chunks(texts):
        hashes, cuts = hash_words(data, offsets)
        found.append(hashes)
        counts.append(np.diff(cuts))
    return np.concatenate(found), np.cumsum(np.concatenate(counts))

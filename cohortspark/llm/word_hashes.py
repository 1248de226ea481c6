"""Word and shingle hashes of many texts at once, computed on their UTF-8 bytes with NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time (one longer text is hashed alone).
BYTES_AT_A_TIME = 1 << 20

_random = np.random.default_rng(20240229)
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_BYTE = _random.integers(1, 2**63, 256).astype(np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_BYTE[_BREAK] = 0


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over all of them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Parts of a batch as (first row, UTF-8 bytes, offsets of its texts and of their end)."""
    texts = batch.column(column).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BYTES_AT_A_TIME, "right")) - 1)
        yield start, data[offsets[start] : offsets[stop]], offsets[start : stop + 1] - offsets[start]
        start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word (A-Z count as a-z), and where each text's words begin and the last one's end."""
    inside = ~_BREAK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]  # a word ends with its text
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[: starts[0]] = 0
    weights = mix(np.arange(1, int(place.max()) + 2, dtype=np.uint64)) | np.uint64(1)
    return mix(np.add.reduceat(_BYTE[data] * weights[place], starts)), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of so many words, as sorted hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    hashes, bounds = hash_words(data, offsets)

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        total = np.zeros(len(parts[0]), np.uint64)
        for part in parts:
            total = mix(total + part)
        return total

    last = max(len(hashes) - words + 1, 0)
    shingles = joined([hashes[i : i + last] for i in range(words)])
    found = []
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if stop - start >= words:
            found.append(np.unique(shingles[start : stop - words + 1]))
        else:
            found.append(joined([hashes[i : i + 1] for i in range(start, stop)]) if stop > start else hashes[:0])
    return found

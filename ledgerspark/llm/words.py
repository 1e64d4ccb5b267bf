"""Hashes of all words in an Arrow column of texts, computed over its UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, which bounds the temporary arrays whatever a text's length.
SLICE_BYTES = 1 << 20

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

#: Bytes that belong to words: everything but ASCII white space.
UNSPACED = np.ones(256, bool)
UNSPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to words: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and the offset of each text (one more than texts). A null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i up to n."""
    up, down = np.full(n + 1, BASE, np.uint64), np.full(n + 1, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def rolling(values: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive values; empty if there are fewer."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(values) - width + 1, np.uint64)
    for i in range(width):
        out = out * np.uint64(BASE) + values[i : i + len(out)]
    return mixed(out)


def _slices(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of slices of about SLICE_BYTES that cut no word."""
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        text = int(np.searchsorted(offsets, end, "right")) - 1
        if offsets[text] > at:
            end = int(offsets[text])
        else:  # inside one long text: go on to its next gap between words
            stop = int(offsets[text + 1])
            while end < stop:
                gaps = np.flatnonzero(~inside[data[end : min(end + 4096, stop)]])
                end = end + int(gaps[0]) if len(gaps) else min(end + 4096, stop)
                if len(gaps):
                    break
        yield at, end
        at = end


def hashed_words(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and 64-bit hash of every word, in order.

    ``inside`` tells for each byte value whether it belongs to a word. A word
    never spans two texts.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at, end in _slices(data, offsets, inside):
        part = data[at:end]
        word = np.zeros(len(part) + 2, bool)
        word[1:-1] = inside[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end, "right")] - at] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
        up, down = _powers(max(len(part), SLICE_BYTES))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        found.append((starts + at, ends + at, mixed((sums[ends] - sums[starts]) * down[starts])))
    starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
    return starts, ends, hashes


def word_bounds(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text the index of its first word, and at the end the number of words."""
    return np.searchsorted(starts, offsets)


def batches_of_texts(
    batch: pa.RecordBatch, text: str, limit: int = 2 << 20, rows: int = 1000
) -> Iterator[pa.RecordBatch]:
    """The batch in parts of up to ``rows`` texts and about ``limit`` bytes, or of one longer text."""
    column = batch.column(text)
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, min(at + rows, int(np.searchsorted(sizes, before + limit, "right"))))
        yield batch.slice(at, end - at)
        at = end

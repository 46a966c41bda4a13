"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as one byte array per slice of a batch, so that a task's memory
is bounded by the slice size and its longest text, and no Python string is made
per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE_BYTES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1_000_000

_SHARED_POWERS = 65_536


class Words(NamedTuple):
    """Words of some texts: 64-bit hashes, byte spans and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]


def _powers(count: int) -> np.ndarray:
    base = np.full(count, 0x9E3779B97F4A7C15, dtype=np.uint64)
    base[0] = 1
    return np.cumprod(base, dtype=np.uint64)


_POWERS = _powers(_SHARED_POWERS)


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold_case``, A-Z share those of a-z."""
    codes = np.random.default_rng(20_240_607).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, ascending. Sorting integers beats hashing them."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, for results that are larger than their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of at most ``max_bytes`` bytes (or one longer text).

    Yields the first row, the bytes, and the bounds of each text in them. Null is
    an empty text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """64-bit hash of each non-empty byte span; the spans are ascending and disjoint."""
    if len(starts) == 0:
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    place = np.arange(total) - np.repeat(before, lengths)
    letters = data[place + np.repeat(starts, lengths)] if total != len(data) else data
    values = codes[letters] * _POWERS[place & (_SHARED_POWERS - 1)]
    if lengths.max() > _SHARED_POWERS:
        values *= (2 * (place // _SHARED_POWERS) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, before))


def split_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray, inside: np.ndarray) -> Words:
    """Words are the longest runs of bytes for which ``inside`` (256 flags) holds."""
    within = np.zeros(len(data) + 2, bool)
    within[1:-1] = inside[data]
    opens, closes = within[1:-1] & ~within[:-2], within[1:-1] & ~within[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = within[1:-1][edges]
    closes[edges - 1] = within[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(hash_spans(data, starts, ends, codes), starts, ends, np.searchsorted(starts, bounds))


def not_space() -> np.ndarray:
    """Flags of the bytes that belong to white-space separated words."""
    inside = np.ones(256, bool)
    inside[list(SPACE_BYTES)] = False
    return inside

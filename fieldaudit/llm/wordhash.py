"""Vectorised word and shingle hashes over the UTF-8 bytes of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(STEP), -1, 1 << 64))
_draw = np.random.default_rng(7)
VALUES = _draw.integers(1, 1 << 63, 256, np.uint64)
VALUES[ord("A"):ord("Z") + 1] = VALUES[ord("a"):ord("z") + 1]
WORD = np.zeros(256, bool)
WORD[128:] = True
for first, last in ("09", "AZ", "az"):
    WORD[ord(first):ord(last) + 1] = True


def text_slices(column: pa.Array, target_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``target_bytes``: first row, end row, bytes, offsets.

    Null counts as empty. A run has at least one row, so one long text is one run.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + target_bytes, "right")) - 1)
        yield row, end, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (ASCII letters of either case, digits, non-ASCII) of the texts in ``data``.

    Returns each word's start, end and 64-bit hash, and each text's first word (one more entry at the end).
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * powers(STEP, len(data)), out=total[1:])
    hashes = (total[ends] - total[starts]) * powers(BACK, len(data) + 1)[starts]
    return starts, ends, mix(hashes), np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive entries."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * STEP + hashes[i:i + n]
    return mix(out)


def winnowed(values: np.ndarray, window: int) -> np.ndarray:
    """Positions whose value is the minimum of some run of ``window`` consecutive values.

    Ties are all kept, and runs cut off at the end count too, so the choice depends on content alone.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    low = running(np.concatenate([values, np.full(window - 1, ~np.uint64(0), np.uint64)]), window, np.minimum)
    high = running(np.concatenate([np.zeros(window - 1, np.uint64), low]), window, np.maximum)
    return np.flatnonzero(high == values)


def running(x: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``window`` entries, by doubling."""
    n, have = len(x) - window + 1, 1
    while have < window:
        step = min(have, window - have)
        x = pick(x[:-step], x[step:])
        have += step
    return x[:n]

"""Texts of an Arrow batch as one byte array, read in windows of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# workers get these functions by value and need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets): text ``i`` is ``bytes[offsets[i]:offsets[i + 1]]``; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def windows(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut the bytes into windows: (first, end, texts, starts).

    ``texts`` are the texts with bytes in the window and ``starts`` where each begins there, as ``reduceat`` needs them.
    """
    filled = np.flatnonzero(np.diff(offsets))
    begins = offsets[filled]
    for first in range(0, int(offsets[-1]), size):
        end = min(first + size, int(offsets[-1]))
        a, b = np.searchsorted(begins, first, "right") - 1, np.searchsorted(begins, end, "left")
        yield first, end, filled[a:b], np.maximum(begins[a:b], first) - first


def before(symbols: np.ndarray, offsets: np.ndarray, first: int, end: int, back: int, none: int) -> np.ndarray:
    """The symbol ``back`` places before each of ``first .. end``, or ``none`` where the text had not begun."""
    out = np.full(end - first, none, symbols.dtype)
    lead = max(0, back - first)
    out[lead:] = symbols[first + lead - back : end - back]
    starts = offsets[np.searchsorted(offsets, first - back, "right") : np.searchsorted(offsets, end, "left")]
    for k in range(back):
        at = starts + k - first
        out[at[(at >= 0) & (at < end - first)]] = none
    return out

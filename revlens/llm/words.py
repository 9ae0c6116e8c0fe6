"""Words of whole texts as 64-bit hashes, computed for a batch of texts at once.

A batch of texts is one run of UTF-8 bytes. Word borders come from a table of separator
bytes, and a word's hash from prefix sums of byte values times powers of an odd base, so
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_SPACE = b" \t\n\x0b\x0c\r"

#: Bytes hashed in one step; it bounds the memory of the prefix sums.
STEP = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Tables over all bytes: separators of words written with or without punctuation, and A-Z in lower case.
SPACES = np.isin(np.arange(256), list(ASCII_SPACE))
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, STEP)
_INVERSES = _powers(_INVERSE, STEP)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string array in a row, and the n + 1 borders between its texts."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def word_borders(
    data: np.ndarray, borders: np.ndarray, separators: np.ndarray = SPACES
) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; words never run from one text into the next."""
    inside = ~separators[data]
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[borders] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return starts, ends


def _hash_short(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    low = starts[0]
    sums = np.zeros(ends[-1] - low + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data[low : ends[-1]]] * _POWERS[: len(sums) - 1], out=sums[1:])
    return mix((sums[ends - low] - sums[starts - low]) * _INVERSES[starts - low])


def _hash_long(data: np.ndarray) -> np.uint64:
    total = np.uint64(0)
    for at in range(0, len(data), STEP):
        part = data[at : at + STEP]
        step = np.array([pow(_BASE, at, 1 << 64)], np.uint64)
        total = total + (np.sum(_BYTE_VALUES[part] * _POWERS[: len(part)], dtype=np.uint64) * step)[0]
    return mix(np.array([total], np.uint64))[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word, the same for the same bytes in any batch."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = int(np.searchsorted(ends, starts[at] + STEP, side="right"))
        if to > at:
            out[at:to] = _hash_short(data, starts[at:to], ends[at:to])
        else:
            to = at + 1
            with np.errstate(over="ignore"):
                out[at] = _hash_long(data[starts[at] : ends[at]])
        at = to
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each, one row at least."""
    _, borders = text_bytes(batch[column])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(borders, borders[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to

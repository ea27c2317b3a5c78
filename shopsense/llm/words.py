"""Words of whole text columns as arrays of 64-bit hashes, computed for many texts at once.

Texts are handled as the bytes of an Arrow column. A word is a run of bytes of one class; its hash
is a polynomial over its bytes, read off running sums, so no Python object is made for a word.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_values(separators: bytes, lower: bool = False) -> np.ndarray:
    """One value per byte, 0 for separators. With ``lower``, A-Z have the values of a-z."""
    table = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    if lower:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


#: Words between ASCII white space, unchanged.
SPACED = byte_values(b" \t\n\v\f\r")
#: Lower-cased words of letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_values(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def powers(base: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks() if texts.num_chunks != 1 else texts.chunk(0)
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, most: int = SLICE_BYTES):
    """Ranges of texts with about ``most`` bytes together; a longer text is alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, last
        first = last


def pieces(batches, column: str = "text", most: int = 2 * SLICE_BYTES):
    """Arrow batches cut so that each holds about ``most`` bytes of text, to bound a task's memory."""
    for batch in batches:
        for first, last in slices(text_bytes(batch[column])[1], most):
            yield batch.slice(first, last - first)


@dataclass
class Words:
    """Words of several texts, one after the other. Text i has words bounds[i] to bounds[i + 1]."""

    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def left(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))


def split_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> Words:
    """Words of all texts; starts and ends are byte positions in ``data``."""
    bounds, hashes, starts, ends = [np.zeros(1, np.int64)], [], [], []
    total = 0
    for first, last in slices(offsets):
        begin, end = offsets[first], offsets[last]
        part = values[data[begin:end]]
        edge = np.zeros(len(part) + 1, bool)
        edge[offsets[first : last + 1] - begin] = True
        inside = part != 0
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        at = np.flatnonzero(inside & (~before | edge[:-1]))
        to = np.flatnonzero(inside & (~after | edge[1:])) + 1
        up, down = _powers(max(SLICE_BYTES, 1 << int(len(part)).bit_length()) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[: len(part)], out=sums[1:])
        hashes.append(mixed((sums[to] - sums[at]) * down[at]))
        starts.append(at + begin)
        ends.append(to + begin)
        bounds.append(np.searchsorted(at, offsets[first + 1 : last + 1] - begin) + total)
        total += len(at)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(join(bounds, np.int64), join(hashes, np.uint64), join(starts, np.int64), join(ends, np.int64))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` values from each position on; the last length - 1 positions have none.

    Windows double in length; the last step lets two windows overlap.
    """
    now, size = hashes, 1
    while size < length:
        step = min(size, length - size)
        now = mixed(now[: len(now) - step] * np.uint64(_BASE) + now[step:] + np.uint64(size))
        size += step
    return now


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Least of ``width`` values from each position on."""
    now, size = values, 1
    while size < width:
        step = min(size, width - size)
        now = np.minimum(now[: len(now) - step], now[step:])
        size += step
    return now


def covered(starts: np.ndarray, lengths: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n positions lie in any of the windows."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:n]) > 0

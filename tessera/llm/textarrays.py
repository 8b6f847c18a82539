"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and their hashes.

Operators that look at every byte or word of a corpus work on these arrays inside Spark tasks,
so that no Python code runs per word. Hashes are 64-bit and depend on content alone, so every
task, run and machine agrees on them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes that are held as arrays at a time; the arrays take about 40 times as much.
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 3
INVERSE = pow(BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Powers:
    """Powers of the hash base and of its inverse, as far as any slice has needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", BASE), ("down", INVERSE)):
                steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up[:n], cls.down[:n]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most `size` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = flat(batch.column(text))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins, with the total at the end.

    A null text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    width = np.int64 if column.type in (pa.large_string(), pa.large_binary()) else np.int32
    _, places, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    places = np.frombuffer(places, width)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[places[0] : places[-1]]
    return data, places.astype(np.int64) - int(places[0])


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `span_hashes` takes the hash of any stretch of bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    up, _ = Powers.upto(len(data) + 1)
    np.cumsum(BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes; equal stretches have equal hashes."""
    _, down = Powers.upto(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and text number of every longest run of word bytes within one text.

    `is_word` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    changes = inside[1:] & (~inside[:-1] | cut), inside[:-1] & (~inside[1:] | cut)
    starts, ends = (np.flatnonzero(x) for x in changes)
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def run_hashes(hashes: np.ndarray, owners: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `length` consecutive words, and the number of the word that each begins with.

    Runs stay within one text. A text with fewer words, but not none, has one run of them all.
    """
    n = len(hashes)
    up, _ = Powers.upto(length)
    first = np.ones(n, bool)
    first[1:] = owners[1:] != owners[:-1]
    total, whole = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(length):
        same = np.zeros(n, bool)
        same[: n - k] = owners[k:] == owners[: n - k]
        total[: n - k] += np.where(same[: n - k], hashes[k:] * up[k], np.uint64(0))
        whole &= same
    at = np.flatnonzero(whole | first)
    return mix(total[at]), at

"""Vectorised words and word-window hashes over Arrow text columns.

A word is a run of bytes outside 0x20 and 0x09-0x0D. Hashes are 64-bit, the same
in every process, and depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(_SLICE, n)
        with np.errstate(over="ignore"):
            have = np.full(size, base, np.uint64)
            have[0] = 1
            np.multiply.accumulate(have, out=have)
        if size <= 4 * _SLICE:
            _powers[base] = have
    return have[:n]


def text_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's offsets into them; nulls are empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
        if isinstance(values, pa.ChunkedArray):
            values = pa.concat_arrays(values.chunks) if values.num_chunks else pa.array([], pa.string())
    values = values.cast(pa.large_string()).fill_null("")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[at[0]:at[-1]], at - at[0]


def word_hashes(text: np.ndarray, offsets: np.ndarray, lower: bool = False,
                gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the number of words of each row.

    The text is taken in slices cut between words, so temporary arrays stay small
    however long a row is. ``lower`` treats A-Z as a-z. ``gaps`` tells for each byte
    whether it parts words.
    """
    table = _BYTE_LOWER if lower else _BYTE
    found, starts_at = [], []
    begin = 0
    while begin < len(text):
        end = min(begin + _SLICE, len(text))
        while end < len(text):
            gap = np.flatnonzero(gaps[text[begin:end]])
            if len(gap):
                end = begin + int(gap[-1]) + 1
                break
            end = min(end + _SLICE, len(text))
        part = text[begin:end]
        inside = ~gaps[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[edges] = inside[edges]
        edges = edges[edges > 0] - 1
        last[edges] = inside[edges]
        a, b = np.flatnonzero(first), np.flatnonzero(last) + 1
        with np.errstate(over="ignore"):
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(table[part] * _power(_BASE, len(part)), out=sums[1:])
            found.append(mix((sums[b] - sums[a]) * _power(_INVERSE, len(part))[a]
                             + (b - a).astype(np.uint64)))
        starts_at.append(a + begin)
        begin = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    starts = np.concatenate(starts_at)
    return np.concatenate(found), np.diff(np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k words from each position on; row borders are not considered."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    with np.errstate(over="ignore"):
        for begin in range(0, n, _SLICE // 2):
            part = words[begin:min(begin + _SLICE // 2, n) + k - 1]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(part * _power(_BASE, len(part)), out=sums[1:])
            m = len(part) - k + 1
            out[begin:begin + m] = mix((sums[k:] - sums[:m]) * _power(_INVERSE, len(part))[:m]
                                       + np.uint64(k))
    return out


def rows_of(counts: np.ndarray) -> np.ndarray:
    """The row number of every word, given the words per row."""
    return np.repeat(np.arange(len(counts)), counts)


def inside_row(counts: np.ndarray, k: int) -> np.ndarray:
    """For every word, whether a window of k words from it on ends in its own row."""
    total = int(counts.sum())
    ends = np.cumsum(counts)
    return np.arange(total) < np.repeat(ends - k + 1, counts)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 8 << 20
                  ) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each stays near ``max_bytes``; rows stay whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[begin] + max_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end

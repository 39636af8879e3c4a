"""Word and shingle hashes of whole Arrow text columns, computed with numpy on the raw bytes.

Texts are never turned into Python strings: words are found on the UTF-8 buffer, every word is
hashed with a polynomial over its bytes, and neighbouring word hashes are combined into
shingle hashes. All hashes are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, so that the working arrays stay in a core's cache.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_MIX_1, _MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_S33 = np.uint64(33)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    h = (h ^ (h >> _S33)) * _MIX_1
    h = (h ^ (h >> _S33)) * _MIX_2
    return h ^ (h >> _S33)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z hash as a-z
_PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)

#: Bytes that end a word: white space only, or every ASCII byte that is no letter or digit.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of the polynomial's base and their inverses modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base, and their inverses."""
    _Powers.reach(n)
    return _Powers.up[:n], _Powers.down[:n]


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the row bounds in them; nulls are empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw, bounds


def slices(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``size`` bytes; a longer text is a range of its own."""
    row, n = 0, len(bounds) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, side="right")) - 1)
        yield row, min(end, n)
        row = min(end, n)


def words(
    raw: np.ndarray, bounds: np.ndarray, ends_word: np.ndarray = WHITE_SPACE, fold: bool = True
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start, end (positions in ``raw``) of every word, and the first word of each row
    (one bound more than rows). ``fold`` hashes A-Z as a-z."""
    low, high = int(bounds[0]), int(bounds[-1])
    text = raw[low:high]
    local = bounds - low
    if not len(text):
        empty = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), empty, empty, np.zeros(len(bounds), np.int64)
    inside = ~ends_word[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = local[:-1][np.diff(local) > 0]
    begins[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    last = local[1:][np.diff(local) > 0] - 1
    closes[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    _Powers.reach(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((_FOLDED_VALUES if fold else _BYTE_VALUES)[text] * _Powers.up[: len(text)], out=total[1:])
    hashed = mix((total[end] - total[start]) * _Powers.down[start] + (end - start).astype(np.uint64))
    return hashed, start + low, end + low, np.searchsorted(start, local)


def shingles(hashed: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each row, and each row's bounds in them. A row
    of fewer words has one shingle, its whole sequence; a row without words has none."""
    count = np.diff(first)
    n_out = np.where(count >= width, count - width + 1, (count > 0).astype(np.int64))
    bounds = np.concatenate([[0], np.cumsum(n_out)])
    out = np.zeros(bounds[-1], np.uint64)
    full = count >= width
    if full.any():
        rows = np.flatnonzero(full)
        at = np.repeat(first[:-1][rows] - bounds[:-1][rows], n_out[rows])
        to = np.repeat(bounds[:-1][rows], n_out[rows])
        steps = np.arange(len(to)) - np.repeat(np.cumsum(n_out[rows]) - n_out[rows], n_out[rows])
        to = to + steps
        source = at + to
        combined = np.zeros(len(to), np.uint64)
        for k in range(width):
            combined += hashed[source + k] * _PLACE[k]
        out[to] = mix(combined)
    for length in range(1, width):
        rows = np.flatnonzero(count == length)
        if len(rows):
            combined = np.full(len(rows), length, np.uint64)
            for k in range(length):
                combined += hashed[first[:-1][rows] + k] * _PLACE[k]
            out[bounds[:-1][rows]] = mix(combined)
    return out, bounds


def distinct_sorted(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values in ascending order, and the rows' new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    keep[starts] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[bounds]


def shingle_sets(
    column: pa.Array, width: int, ends_word: np.ndarray = WHITE_SPACE
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a text column with the sorted distinct shingle hashes of their rows."""
    raw, bounds = text_buffer(column)
    for a, b in slices(bounds):
        hashed, _, _, first = words(raw, bounds[a : b + 1], ends_word)
        yield a, b, *distinct_sorted(*shingles(hashed, first, width))


def word_end(raw: np.ndarray, at: int, high: int, ends_word: np.ndarray) -> int:
    """Where the first word ends that reaches beyond ``at``; ``high`` if the text does before."""
    for block in range(at, high, 4096):
        inside = ~ends_word[raw[block : min(block + 4097, high)]]
        closes = np.flatnonzero(inside[:-1] & ~inside[1:])
        if len(closes):
            return block + int(closes[0]) + 1
    return high


def pieces(raw: np.ndarray, bounds: np.ndarray, ends_word: np.ndarray, width: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Like ``slices``, but a long text comes in pieces of about ``SLICE_BYTES``, so that working
    arrays stay small: first row, bounds of its texts, and where the next piece begins. A piece
    holds the first ``width`` - 1 words of the next, so runs of ``width`` words are whole; those
    that start in the next piece are to be left to it."""
    for a, b in slices(bounds):
        low, high = int(bounds[a]), int(bounds[b])
        if b - a > 1 or high - low <= SLICE_BYTES:
            yield a, bounds[a : b + 1], high
            continue
        while low < high:
            after = end = word_end(raw, min(low + SLICE_BYTES, high), high, ends_word)
            for _ in range(width - 1):
                end = word_end(raw, end, high, ends_word)
            yield a, np.array([low, end]), after
            low = after

"""Words of whole batches of texts as numpy arrays.

Texts arrive as Arrow columns; all work is on their UTF-8 bytes.  A word is a
maximal run of bytes of one class and never crosses a document.  Names are
64-bit hashes that depend on a word's bytes alone, so every task and every
run gives equal words equal names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about so many bytes, which bounds memory.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(accept) -> np.ndarray:
    """A table of 256 booleans from a rule on byte values."""
    return np.array([bool(accept(b)) for b in range(256)])


#: Words between ASCII white space.
SPACED = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_class(lambda b: b >= 0x80 or chr(b).isalnum())
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser: spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.table = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.table) < n:
            steps = np.full(max(n, 1 << 16), self.base)
            steps[0] = 1
            self.table = np.cumprod(steps)
        return self.table[:n]


_UP, _DOWN = _Powers(_BASE), _Powers(_INVERSE)


def running_sums(values: np.ndarray) -> np.ndarray:
    """What ``span_hashes`` needs to know of the values, whatever the spans."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _UP.upto(len(values)), out=total[1:])
    return total


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, total: np.ndarray | None = None) -> np.ndarray:
    """A hash of each ``values[start:end]`` that depends on the span's values only.

    Callers with several sets of spans can pass the ``running_sums`` of the values.
    """
    total = running_sums(values) if total is None else total
    down = _DOWN.upto(len(values) + 1)
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of some texts in order: byte span and name of each; ``first[r]`` is text r's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @cached_property
    def name(self) -> np.ndarray:
        return word_names(self.data, self.start, self.end)

    @cached_property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, text: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of bounded bytes: rows, their UTF-8 bytes, and offsets of the texts (null is empty)."""
    column = pc.fill_null(batch.column(batch.schema.get_field_index(text)), "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + size, side="right")) - 1)
        yield batch.slice(row, stop - row), data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def _letters() -> np.ndarray:
    """A random-looking number for each byte at each of the first 64 places of a word."""
    return mix(mix(np.arange(64 * 256, dtype=np.uint64)) + np.uint64(_BASE))


_LETTERS = _letters()


def word_names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word: the sum of numbers that its bytes and their places stand for.

    Polynomials modulo a power of two confuse some long words of two letters
    whatever their base is.
    """
    size = end - start
    at = np.repeat(start, size) + (place := np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size))
    value = _LETTERS[(place & 63) * 256 + data[at]]
    far = np.flatnonzero(place > 63)
    value[far] = mix(value[far] + place[far].astype(np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(value, dtype=np.uint64)])
    edge = np.concatenate([[0], np.cumsum(size)])
    return mix(total[edge[1:]] - total[edge[:-1]] + size.astype(np.uint64))


def window_names(names: np.ndarray, window: int) -> np.ndarray:
    """A hash of every ``window`` consecutive values, by the first one's place.

    Blocks of 1, 2, 4, ... values are named from two halves each; the blocks
    that make up a window are then combined in order.
    """
    n = len(names) - window + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, at, block, size = np.full(n, np.uint64(window)), 0, names, 1
    while True:
        if window & size:
            total = mix(total * np.uint64(3) + block[at : at + n])
            at += size
        if at == window:
            return total
        block, size = mix(block[:-size] * np.uint64(5) + mix(block[size:])), 2 * size


def split_words(data: np.ndarray, offsets: np.ndarray, accept: np.ndarray) -> Words:
    """Find the words of each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = accept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


def distinct(row: np.ndarray, name: np.ndarray, texts: int) -> np.ndarray:
    """One place of each name in each text, text by text.

    Text number and name are packed into one number, which sorts many times
    faster than pairs; names give up as many bits as text numbers need.
    """
    bits = texts.bit_length()
    key = (row.astype(np.uint64) << np.uint64(64 - bits)) | (name >> np.uint64(bits))
    order = np.argsort(key)
    key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return order[new]


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from flat values and the number of values of each row."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))

"""Words of Arrow text columns as 64-bit hashes, computed for a whole slice at once.

A word's hash is a polynomial over its bytes, so one table lookup, one product
and one segmented sum handle millions of characters without a Python loop.
ASCII capitals count as their small letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_NO_CODE = np.uint64(2**64 - 1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _alphabet(separators: bytes) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


#: Words are runs of anything but ASCII white space.
SPACED = _alphabet(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
PLAIN = _alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Words are runs of ASCII letters and all non-ASCII characters.
LETTERS = _alphabet(bytes(b for b in range(128) if not chr(b).isalpha()))


@dataclass
class Words:
    """Words of consecutive texts; row i holds words bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches so that each piece has about `limit` bytes of text, or one row. Null texts become empty."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        text = pc.fill_null(batch.column(at), "").cast(pa.large_string())
        batch = batch.set_column(at, "text", text)
        ends = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1] if len(text) else np.zeros(1, np.int64)
        begin = 0
        while begin < len(text):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(text: pa.Array, alphabet: np.ndarray = SPACED) -> Words:
    """Hashes every word of a large-string column without nulls."""
    _, offsets, data = text.buffers()
    edges = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data or b"", np.uint8)[edges[0] : edges[-1]]
    edges = edges - edges[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), np.zeros(len(edges), np.int64), none, none, data)
    values = alphabet[data]
    inside = values != 0
    cut = np.zeros(len(data) + 1, bool)
    cut[edges] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | cut[1:-1]
    last[:-1] &= ~inside[1:] | cut[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    values *= powers
    sums = np.add.reduceat(values, starts) if len(starts) else np.zeros(0, np.uint64)
    inverse = np.uint64(pow(_BASE, -1, 2**64))
    shift = np.full(len(data), inverse, np.uint64)
    shift[0] = 1
    np.cumprod(shift, out=shift)
    return Words(mix(sums * shift[starts]), np.searchsorted(starts, edges), starts, ends, data)


def shingles(words: Words, size: int, short: bool = False) -> np.ndarray:
    """A code for the `size` words from each word on; the largest 64-bit value where the text ends before.

    With `short`, a text of fewer words has one code, of its whole sequence.
    """
    n, rows = len(words.hashes), words.rows
    at, end = np.arange(n), words.bounds[1:][rows] if n else np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        here = words.hashes[j:]
        total[: n - j] += np.where(at[j:] < end[: n - j], here, np.uint64(0))
        total = mix(total) if j + 1 < size else total
    whole = at + size <= end
    if short and n:
        whole |= (at == words.bounds[:-1][rows]) & (end - at < size)
    return np.where(whole, np.minimum(mix(total), _NO_CODE - np.uint64(1)), _NO_CODE)


def has_code(codes: np.ndarray) -> np.ndarray:
    return codes != _NO_CODE

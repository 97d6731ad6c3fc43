"""Words of whole batches of texts as numpy arrays.

A word is a longest run of characters other than the space and the ASCII
controls tab to carriage return.  All of these are single bytes in UTF-8, so
words are found on the bytes of a column, without decoding any text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the bytes of all texts, ``start`` and ``end`` each word's
    place in it, ``first`` the index of each text's first word, with one more
    entry for the end, so text i has the words first[i] to first[i + 1].
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """The batch cut between rows so that each part has at most ``most_bytes`` of text, or is one row."""
    size = _offsets(batch.column(column)).astype(np.int64)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(size, size[at] + most_bytes, side="right")) - 1)
        to = min(to, at + most_rows)
        yield batch.slice(at, to - at)
        at = to


def _offsets(column: pa.Array) -> np.ndarray:
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], dtype=wide)[column.offset : column.offset + len(column) + 1]


# Whether each byte belongs to a word.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
# The same for words of letters: a-z and every byte of a character beyond ASCII.
LETTERS = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def split_words(column: pa.Array, lower: bool = False, kind: np.ndarray = NOT_SPACE) -> Words:
    """The words of a string column; a null text has none.  ``lower`` turns A-Z into a-z first."""
    column = column.fill_null("")
    if len(column) == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(1, np.int64))
    offsets = _offsets(column).astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[offsets[0] : offsets[-1]] if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_text = offsets[:-1][offsets[:-1] < len(data)]
    begins[at_text] = inside[at_text]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    before = offsets[1:][offsets[1:] > 0] - 1
    ends[before] = inside[before]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one map)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for each span, from one running sum over all values."""
    n = len(values) + 1
    up, down = _powers(1 << max(16, int(n).bit_length()))
    sums = np.zeros(n, np.uint64)
    np.cumsum(values * up[: n - 1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64) * _BASE)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return span_hashes(_BYTE_VALUES[words.data], words.start, words.end)

"""Words of whole batches of texts as numpy arrays.

Spark hands text columns to Python tasks as Arrow arrays, whose texts lie one
after another in a single UTF-8 buffer.  Words, lines and their hashes are found
there with array operations, without making a Python object for each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds a task's memory; a longer text is a slice of its own.
SLICE_BYTES = 2 << 20
# So many texts of a batch are copied at a time.
COPIED_TEXTS = 4_096

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes in `ranges` (ends included)."""
    flags = np.zeros(256, bool)
    for first, last in ranges:
        flags[first : last + 1] = True
    return flags


# All bytes but ASCII white space. Every byte of a character beyond ASCII is a word byte.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
# ASCII letters and digits, and all characters beyond ASCII.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[0x41:0x5B] += 0x20


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class _Local(dict):
    """A cache that stays where it is: the copy that travels with a task starts empty."""

    def __reduce__(self):
        return _Local, ()


# Powers computed so far, by base.
POWERS: dict[int, np.ndarray] = _Local()


def _powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of `base` modulo 2^64."""
    if len(POWERS.get(base, ())) < count:
        powers = np.full((count // 2**18 + 1) * 2**18, base, np.uint64)
        powers[0] = 1
        POWERS[base] = np.multiply.accumulate(powers)
    return POWERS[base][:count]


@dataclass
class TextSlice:
    """Some texts of a batch: `data` holds their bytes, text i being data[offsets[i]:offsets[i + 1]]."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every word, a maximal run of `word_bytes` within a text."""
        inside = word_bytes[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        borders = self.offsets[1:-1]
        before = np.concatenate([[False], inside[:-1]])
        before[borders[borders < len(inside)]] = False
        after = np.concatenate([inside[1:], [False]])
        after[borders[borders > 0] - 1] = False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    def hashes(self, begins: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of the byte strings data[begins[i]:ends[i]]."""
        values = BYTE_VALUES[LOWER_CASE] if lower else BYTE_VALUES
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(values[self.data] * _powers(BASE, len(self.data)), out=sums[1:])
        inverse = pow(BASE, -1, 1 << 64)
        return mixed((sums[ends] - sums[begins]) * _powers(inverse, len(self.data) + 1)[begins])

    def first_of(self, begins: np.ndarray) -> np.ndarray:
        """For spans that begin at `begins`, where each text's first one is, and their number at the end."""
        return np.searchsorted(begins, self.offsets)

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text have their flag set."""
        totals = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return totals[self.offsets[1:]] - totals[self.offsets[:-1]]


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES, most: int = 1 << 30) -> Iterator[TextSlice]:
    """The texts of an Arrow column in slices of about `size` bytes and at most `most` texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    for begin in range(0, len(texts), COPIED_TEXTS):
        part = texts.slice(begin, COPIED_TEXTS).cast(pa.large_string()).fill_null("")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
            end = min(max(end, row + 1), row + most, len(part))
            yield TextSlice(begin + row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
            row = end


def grams(hashes: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and where each run begins.

    `firsts` is as from TextSlice.first_of.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.zeros(count, np.uint64)
    for i in range(size):
        value = value * np.uint64(BASE) + hashes[i : i + count]
    room = np.repeat(firsts[1:], np.diff(firsts))[:count] - np.arange(count)
    begins = np.flatnonzero(room >= size)
    return mixed(value[begins]), begins

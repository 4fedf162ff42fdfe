"""Words of Arrow text columns as 64-bit hashes, computed on whole blocks of bytes.

A text is split at bytes, never at Python strings: every character outside
ASCII is made of bytes from 0x80 up, so a class of ASCII separators splits
UTF-8 exactly as a regular expression over characters would.  Null texts have
no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_FACTOR_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def byte_class(separators: str) -> np.ndarray:
    """True for every byte that belongs to a word, given the ASCII characters that do not."""
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Everything but ASCII white space.
NON_SPACE = byte_class(" \t\n\v\f\r")


class Words(NamedTuple):
    """Words of a block of texts, in order."""

    hashes: np.ndarray   # one 64-bit hash per word
    offsets: np.ndarray  # words of text i are hashes[offsets[i]:offsets[i + 1]]
    starts: np.ndarray   # first byte of each word in the block
    ends: np.ndarray     # byte after each word


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z folded to a-z."""
    return _LOWER[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts hold at most ``most`` bytes, or one longer text each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= BLOCK_BYTES + 1:  # the table for one very long text is not kept
            _powers[name] = table
    return table


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each slice ``data[start:end]``, from running sums of byte values times powers."""
    size = len(data)
    values = _BYTE_VALUES[data]
    values *= _power_table("up", _FACTOR, size)[:size]
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(values, out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table("down", _FACTOR_INVERSE, size)[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, lower: bool = True) -> Words:
    """Hash the words of texts laid end to end in ``data``; ``lower`` folds A-Z."""
    inside = in_word[data]
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    start[first], end[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1

    hashes = slice_hashes(_LOWER[data] if lower else data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends)


def text_words(column: pa.Array, in_word: np.ndarray, lower: bool = True,
               ) -> Iterator[tuple[int, int, np.ndarray, Words]]:
    """Blocks of rows of a text column: first row, last row, their bytes and their words."""
    data, offsets = text_bytes(column)
    for first, last in row_blocks(offsets):
        part = data[offsets[first]:offsets[last]]
        yield first, last, part, split_words(part, offsets[first:last + 1] - offsets[first], in_word, lower)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none."""
    size = max(len(words) - n + 1, 0)
    grams = np.zeros(size, dtype=np.uint64)
    for k in range(n):
        grams *= _FACTOR
        grams += words[k:k + size]
    return mix(grams)


def room_after(offsets: np.ndarray) -> np.ndarray:
    """For each word, how many words its text has from it on."""
    counts = np.diff(offsets)
    return np.repeat(offsets[1:], counts) - np.arange(offsets[0], offsets[-1])

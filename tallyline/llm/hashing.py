"""Words of whole texts as 64-bit hashes, computed on Arrow buffers without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words are runs of bytes other than space and \t \n \v \f \r, which is [^\x20\x09-\x0D]+ on characters.
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_AS_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_BYTE_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 2**63, 256).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a batch of texts in order: hash, first byte and end in ``data``; text i holds words bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a bijection."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    base %= 2**64
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, each followed by a line end, and where each begins (with the end); null counts as empty."""
    end, nothing = pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string())
    joined = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), ""), end, nothing)
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class Ranges:
    """Hashes of any byte ranges of a buffer, each in constant time."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[data] * powers(_BASE, len(data)))])
        self.inverse = powers(pow(_BASE, -1, 2**64), len(data) + 1)

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; ``lower`` takes A-Z as a-z."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _AS_LOWER[data]
    space = np.concatenate([[True], _IS_SPACE[data]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    return Words(Ranges(data).hash(starts, ends), starts, ends, np.searchsorted(starts, offsets), data)


def letter_words(texts: pa.Array) -> Words:
    """Lower-case runs of letters of whole texts."""
    return hash_words(pc.replace_substring_regex(pc.utf8_lower(texts.cast(pa.large_string())), r"\P{L}+", " "))


def hash_tokens(tokens: list[str]) -> np.ndarray:
    """The hash that ``hash_words`` gives each of these words."""
    return hash_words(pa.array(tokens, pa.string())).hashes


class Table:
    """Position of 64-bit hashes in a fixed list, or -1: open addressing over whole arrays."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.concatenate([hashes, [np.uint64(0)]])
        self.shift = np.uint64(64 - max(10, int(len(hashes) * 16).bit_length()))
        self.slots = np.full((1 << (64 - int(self.shift))) + len(hashes) + 1, -1, np.int32)
        for i, slot in enumerate((hashes >> self.shift).tolist()):
            while self.slots[slot] >= 0:
                slot += 1
            self.slots[slot] = i

    def find(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self.shift).astype(np.int64)
        found = self.slots[slots]
        missed = np.flatnonzero((found >= 0) & (self.hashes[found] != hashes))
        while len(missed):
            slots[missed] += 1
            found[missed] = self.slots[slots[missed]]
            missed = missed[(found[missed] >= 0) & (self.hashes[found[missed]] != hashes[missed])]
        return found


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text at most, or one text; this bounds a task's memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(sizes.astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if b > a:
                yield batch.slice(a, b - a)

"""Word hashes and spans of many texts at once, computed on the raw UTF-8 bytes of an Arrow column.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.  All work
is array arithmetic over slices of bounded size, so a task needs memory for its Arrow batch plus a few slices,
whatever the length of a single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21



def byte_set(characters: str) -> np.ndarray:
    """A table that is true for the bytes of some ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return table


SPACES = byte_set(" \t\n\v\f\r")
LINE_BREAK = byte_set("\n")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240601)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit hashes; different seeds give independent results."""
    h = h ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) & (2**64 - 1))
    high = h >> np.uint64(32)  # one array for all shifts: fresh memory costs more than the arithmetic
    h ^= high
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= np.right_shift(h, np.uint64(29), out=high)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= np.right_shift(h, np.uint64(32), out=high)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, SLICE_BYTES)
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 2**64), "_inverses")):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)
    return _powers, _inverses


@dataclass
class Texts:
    """The texts of one Arrow column: their bytes, and where each one starts and ends (null texts are empty)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        column = column.cast(pa.large_binary())
        offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
        buffer = column.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        starts, ends = offsets[:-1].copy(), offsets[1:].copy()
        if column.null_count:
            ends = np.where(np.asarray(column.is_valid()), ends, starts)
        return cls(data, starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    def slices(self, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
        """Consecutive runs of texts of at most ``limit`` bytes (or one longer text), each with its first index."""
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(self.ends, self.starts[first] + limit, "right")))
            last = min(last, first + 60_000)
            low, high = self.starts[first], self.ends[last - 1]
            yield first, Texts(self.data[low:high], self.starts[first:last] - low, self.ends[first:last] - low)
            first = last


@dataclass
class Words:
    """Words of some texts in order: byte spans, the index of their text, and how many each text has."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray
    first: np.ndarray


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    """The runs of bytes between ``separators``; with LINE_BREAK these are the lines that are not empty."""
    inside = ~separators[texts.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    full = texts.ends > texts.starts
    opens[texts.starts[full]] = inside[texts.starts[full]]
    closes[texts.ends[full] - 1] = inside[texts.ends[full] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    first = np.searchsorted(starts, texts.starts)
    counts = np.searchsorted(starts, texts.ends) - first
    return Words(starts, ends, np.repeat(np.arange(len(texts)), counts), counts, first)


def hash_words(texts: Texts, words: Words, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of every word, equal for equal bytes (A-Z lower-cased if ``lower``)."""
    out = np.empty(len(words.starts), np.uint64)
    done = 0
    while done < len(out):
        upto = max(done + 1, int(np.searchsorted(words.ends, words.starts[done] + SLICE_BYTES, "right")))
        low, high = words.starts[done], words.ends[upto - 1]
        data = texts.data[low:high]
        powers, inverses = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data] if lower else data] * powers[: len(data)], out=sums[1:])
        a, b = words.starts[done:upto] - low, words.ends[done:upto] - low
        out[done:upto] = mix((sums[b] - sums[a]) * inverses[a])
        done = upto
    return out


def hash_windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words inside a text, and the position of each run's first word.

    A text with at least one but fewer than ``size`` words has one run: all its words.
    """
    n = len(hashes)
    left = np.repeat(words.first + words.counts, words.counts) - np.arange(n)  # words from here to the text's end
    at = np.flatnonzero((left >= size) | (np.arange(n) == np.repeat(words.first, words.counts)))
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total *= np.uint64(0x9FB21C651E98DF25)
        word = hashes[np.minimum(at + k, n - 1)]
        total += np.where(left[at] > k, word, np.uint64(0)) if k else word
    return mix(total), at


def repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashes in order of appearance: whether each occurs again in its text, and whether it occurred before."""
    order = np.lexsort((keys, text))
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = (keys[order][1:] == keys[order][:-1]) & (text[order][1:] == text[order][:-1])
    many, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    many[order], before[order] = same[1:] | same[:-1], same[:-1]
    return many, before


def per_text(flags: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Sum of some values for each of ``n`` texts."""
    return np.bincount(text, weights=flags, minlength=n)


def byte_counts(texts: Texts, table: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in a byte set."""
    out, full = np.zeros(len(texts), np.int64), np.flatnonzero(texts.ends > texts.starts)
    if len(full):
        out[full] = np.add.reduceat(table[texts.data], texts.starts[full], dtype=np.int64)
    return out


def running_sums(data: np.ndarray) -> np.ndarray:
    """What ``rolling_hashes`` of any size are taken from."""
    powers, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    values = _BYTE_VALUES[data]
    values *= powers[: len(data)]
    np.cumsum(values, out=sums[1:])
    return sums


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` bytes."""
    sums = running_sums(data)
    values = sums[size:] - sums[:-size]
    values *= _inverses[: len(values)]
    return mix(values)


def hashes_at(sums: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """The rolling hashes of the runs that start at some places only, from the running sums of the data."""
    return mix((sums[at + size] - sums[at]) * _inverses[at])


def cut_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte runs ``data[start:end]`` as one Arrow column."""
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at]))])

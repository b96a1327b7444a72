"""Vectorised words and hashes over Arrow batches of texts.

The texts of a batch lie one after another in a single UTF-8 buffer. Words are
found on that buffer with byte tables, and every word gets a 64-bit hash from
prefix sums of a polynomial, so no Python object is made per word. Batches are
cut into slices of a few megabytes to keep the working arrays small; a single
longer text forms a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_table(pattern_bytes) -> np.ndarray:
    """A 256-entry lookup table that is True for the given byte values."""
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


# Everything but space and the controls from tab to carriage return.
NON_SPACE = ~byte_table([0x20, *range(0x09, 0x0E)])
# Digits, letters a-z and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_table([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
# Letters a-z and every byte of a character beyond ASCII.
LETTERS = byte_table([*range(0x61, 0x7B), *range(0x80, 0x100)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the polynomial base and of its inverse, up to exponent n."""
    global _powers, _inverses
    if len(_powers) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the offsets of each; a null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes together."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield first, last
        first = last


@dataclass
class Words:
    """Words of a slice of texts: byte spans, hashes and word ranges per text."""

    data: np.ndarray      # lower-cased bytes of the slice
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # words bounds[i] to bounds[i + 1] belong to text i
    sums: np.ndarray      # prefix sums of the byte polynomial

    def hashes(self, lengths: np.ndarray | int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``lengths`` bytes."""
        powers, inverses = _power_tables(len(self.data))
        ends = self.ends if lengths is None else self.starts + lengths
        return mix((self.sums[ends] - self.sums[self.starts]) * inverses[self.starts])

    def text(self, first: int, last: int) -> bytes:
        """Words first to last - 1 with single spaces between them."""
        return b" ".join(self.data[s:e].tobytes()
                         for s, e in zip(self.starts[first:last].tolist(), self.ends[first:last].tolist()))


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` bytes after lower-casing A-Z; no run crosses a text's end."""
    data = _LOWER[data]
    offsets = offsets - offsets[0]
    inside = letters[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    begins[firsts] = inside[firsts]
    finishes[lasts] = inside[lasts]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    powers, _ = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return Words(data, starts, ends, np.searchsorted(starts, offsets), sums)


def words_of(texts: pa.Array, letters: np.ndarray) -> Iterator[tuple[int, int, Words]]:
    """(first row, last row, words) for each slice of a batch's text column."""
    data, offsets = text_buffer(texts)
    for first, last in slices(offsets):
        own = offsets[first:last + 1]
        yield first, last, split_words(data[own[0]:own[-1]], own, letters)


def sequence_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes; empty if there are fewer."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total + np.uint64(width))


def byte_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` bytes of a text."""
    out = np.empty(max(0, len(data) - width + 1), np.uint64)
    for at in range(0, len(out), SLICE_BYTES - width):
        own = data[at:at + SLICE_BYTES - 1]
        powers, inverses = _power_tables(len(own))
        sums = np.zeros(len(own) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[own] * powers[:len(own)], out=sums[1:])
        count = len(own) - width + 1
        out[at:at + count] = mix((sums[width:] - sums[:count]) * inverses[:count])
    return out

"""Hashed words of text columns, computed on whole Arrow batches.

Words are told apart by ASCII bytes, which never occur inside another UTF-8 character, so they
are found on the raw bytes. A word's 64-bit hash comes from running polynomial sums over the
bytes; no Python object is made per word. Hashes are the same in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A task holds about 50 bytes for each byte of a piece, and never more than one piece.
PIECE_BYTES = 512 << 10
PIECE_ROWS = 1 << 16
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BLANKS = " \t\n\v\f\r"


class Alphabet(NamedTuple):
    """``kind``: 0 where a byte separates words; a word is a run of one kind. ``value``: the byte to hash."""

    kind: np.ndarray
    value: np.ndarray


def alphabet(separators: str, marks: str = "", lower: bool = True) -> Alphabet:
    kind, value = np.ones(256, np.uint8), np.arange(256, dtype=np.uint8)
    kind[[ord(c) for c in separators]] = 0
    kind[[ord(c) for c in marks]] = 2
    if lower:
        value[ord("A"):ord("Z") + 1] += 32
    return Alphabet(kind, value)


SIGNS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: Lower-cased words between ASCII white space.
SPACED = alphabet(BLANKS)
#: Lower-cased runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = alphabet(SIGNS)
#: The same runs in their own case, and runs of punctuation as words of their own.
PROSE = alphabet(BLANKS, "".join(c for c in SIGNS if c not in BLANKS), lower=False)


class Words(NamedTuple):
    """The words of some rows, in order; ``first[i]`` is row i's first word, ``first[-1]`` their count.

    ``start`` and ``end`` are byte positions from the first row's start; ``sums`` and ``scale``
    give the hash of any byte range inside one row.
    """

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sums: np.ndarray
    scale: np.ndarray
    data: np.ndarray

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def heads(self, size: int) -> np.ndarray:
        """Hash of each word's first ``size`` bytes, or of the whole word if it is shorter."""
        end = np.minimum(self.start + size, self.end)
        return mix((self.sums[end] - self.sums[self.start]) * self.scale[self.start] + np.uint64(size))


def pieces(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, each with about ``PIECE_BYTES`` of text or a single row."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES, side="right")) - 1
            upto = min(max(upto, at + 1), at + PIECE_ROWS, batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and where each row begins in them; a null is empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


@lru_cache(maxsize=4)
def powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out, out=out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (one-to-one)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def words_of(column: pa.Array, letters: Alphabet = SPACED) -> Words:
    """All words of a text column, with their hashes."""
    data, offsets = text_bytes(column)
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    size = len(data)
    kind = letters.kind[data]
    edge = np.ones(size + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    start, end = edges[:-1], edges[1:]
    kept = kind[start] != 0
    start, end = start[kept], end[kept]
    bits = max(PIECE_BYTES.bit_length(), int(size + 1).bit_length())
    sums, scale = np.zeros(size + 1, np.uint64), powers(BASE_INVERSE, bits)
    np.multiply(letters.value[data], powers(BASE, bits)[:size], out=sums[1:], dtype=np.uint64)
    np.cumsum(sums, out=sums)
    hashes = mix((sums[end] - sums[start]) * scale[start] + np.uint64(1))
    return Words(hashes, np.searchsorted(start, offsets), start, end, sums, scale, data)


class Runs:
    """Hashes of runs of consecutive words; runs never cross from one row into the next."""

    def __init__(self, hashes: np.ndarray, first: np.ndarray):
        count = len(hashes)
        bits = max(18, int(count + 1).bit_length())
        self.first, self.scale = first, powers(BASE_INVERSE, bits)
        self.sums = np.zeros(count + 1, np.uint64)
        np.cumsum(hashes * powers(BASE, bits)[:count], out=self.sums[1:])
        self.stop = np.repeat(first[1:], np.diff(first))

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words."""
        at = np.flatnonzero(np.arange(n, len(self.stop) + n) <= self.stop)
        return at, self._hash(at, at + n)

    def whole(self, below: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and hash of the whole sequence of each row with 1 to ``below`` - 1 words."""
        counts = np.diff(self.first)
        rows = np.flatnonzero((counts > 0) & (counts < below))
        return rows, self._hash(self.first[rows], self.first[rows + 1])

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.scale[start] + (end - start).astype(np.uint64))


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``n`` words; a shorter text, unless empty, is one run."""
    runs = Runs(words.hashes, words.first)
    at, hashes = runs.of(n)
    rows, whole = runs.whole(n)
    return np.concatenate([words.rows()[at], rows]), np.concatenate([hashes, whole])

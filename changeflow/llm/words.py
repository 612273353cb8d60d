"""Words of whole texts as numpy arrays, without a Python object per word.

A word is a maximal run of bytes outside a set of separator bytes. Every word
gets a 64-bit hash of its bytes, and the operators take words with equal hashes
for equal words. At a billion distinct words the odds that any two of them
share a hash are about 3 %, and one such pair changes a count by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
#: Odd, so it has an inverse modulo 2**64.
_BASE = 0xD6E8FEB86659FD93

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE = bytes([0x20, *range(0x09, 0x0E)])
#: ASCII except digits and lower-case letters: words are letters and digits.
PUNCTUATION = bytes(b for b in range(0x80) if not (48 <= b <= 57 or 97 <= b <= 122))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def sequence_hash(keys: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive keys."""
    total = np.zeros(max(0, len(keys) - n + 1), np.uint64)
    for i in range(n):
        total = mix(total + keys[i : i + len(total)] + _STEP)
    return total


def window_hash(keys: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` keys that begin at ``starts``, for larger ``n``."""
    power, inverse = _powers(1 << max(17, len(keys).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(keys * power[: len(keys)])])
    return mix((sums[starts + n] - sums[starts]) * inverse[starts])


class Words(NamedTuple):
    """The words of several texts, in order. Text ``i`` has the words from
    ``first[i]`` to before ``first[i + 1]``."""

    key: np.ndarray  #: hash of the word
    start: np.ndarray  #: its first byte, counted over all texts
    stop: np.ndarray  #: the byte after its last
    first: np.ndarray


@lru_cache
def _tables(separators: bytes, fold: bool) -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    if fold:
        codes[65:91] += np.uint64(32)
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    if fold:
        inside[65:91] = inside[97:123]
    return inside, mix((codes + np.uint64(1)) * _STEP)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def up(base: int) -> np.ndarray:
        out = np.full(n, base % 2**64, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return up(_BASE), up(pow(_BASE, -1, 2**64))


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins and ends.
    A null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def span_keys(
    data: np.ndarray, start: np.ndarray, stop: np.ndarray, codes: np.ndarray, block: int = 1 << 17
) -> np.ndarray:
    """Hashes of the bytes in spans that are in order and don't overlap. ``codes``
    holds a number for each byte value."""
    key = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        upto = max(at + 1, int(np.searchsorted(stop, low + block, "right")))
        n = int(stop[upto - 1] - low)
        power, inverse = _powers(1 << max(17, n.bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data[low : low + n]] * power[:n], out=sums[1:])
        a, b = start[at:upto] - low, stop[at:upto] - low
        key[at:upto] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        at = upto
    return key


def words(
    texts: pa.Array, separators: bytes = WHITE, fold: bool = True, block: int = 1 << 17
) -> Words:
    """Cut texts into words. ``fold`` takes A-Z for a-z, before the separators
    are looked up. Works through ``block`` bytes at a time, so scratch memory
    doesn't grow with the texts; a word is never cut."""
    data, ends = buffer(texts)
    inside, codes = _tables(separators, fold)
    is_word = inside[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    edges = ends[:-1][ends[:-1] < ends[1:]]  # where texts that aren't empty begin
    begins[edges] = is_word[edges]
    start = np.flatnonzero(begins)
    finishes = is_word
    finishes[:-1] &= ~is_word[1:] | begins[1:]
    stop = np.flatnonzero(finishes) + 1
    key = span_keys(data, start, stop, codes, block)
    return Words(key, start, stop, np.searchsorted(start, ends))


def in_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", most: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``most`` bytes of text,
    so that arrays built from them stay small. A longer text comes alone."""
    for batch in batches:
        _, ends = buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto

"""Token ids of whole texts, put together from the ids of their words.

Texts repeat their words, so a tokenizer only has to see each word once. The ids
of the words seen so far lie in a few flat arrays, ordered by a hash of the word,
and whole slices of text are looked up at once, without a Python object for each
word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from changeflow.llm.words import mix, span_keys

_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))

#: What a tokenizer tells of new words: the order in which it took them, how many
#: ids each has in that order, and all ids in a row.
Learned = tuple[np.ndarray, np.ndarray, np.ndarray]


def gather(flat: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``first`` and have these sizes, in a row."""
    ends = np.cumsum(sizes)
    if not len(ends):
        return flat[:0].copy()
    return flat[np.repeat(first - (ends - sizes), sizes) + np.arange(ends[-1])]


def is_one_of(chars: bytes) -> np.ndarray:
    """For each byte value whether it is among ``chars``."""
    return np.isin(np.arange(256), list(chars))


class WordIds:
    """Ids by word. A word begins where a run of ``spaces`` begins, and each byte of
    ``alone`` is a word of its own.

    Not more than ``most`` words are remembered, at about 20 bytes each, and none
    with over 64 ids. Frequent words come early, so they are among them.
    """

    def __init__(self, learn: Callable[[list[bytes]], Learned], spaces: bytes, alone: bytes = b"", most: int = 1_500_000):
        self.learn, self.most = learn, most
        self.space, self.alone = is_one_of(spaces), is_one_of(alone)
        self.keys, self.first = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint16)

    def _cut(self, data: np.ndarray, ends: np.ndarray, uncut: np.ndarray) -> np.ndarray:
        space, alone = self.space[data], self.alone[data]
        begins = space | alone
        begins[1:] &= ~space[:-1] | alone[1:]
        begins[1:] |= alone[:-1]
        for i in np.flatnonzero(uncut):
            begins[ends[i] : ends[i + 1]] = False
        begins[ends[:-1][ends[:-1] < ends[1:]]] = True
        return np.flatnonzero(begins)

    def __call__(self, data: np.ndarray, ends: np.ndarray, uncut: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts that lie in ``data`` one after another, and where each
        text's ids begin and end. Texts marked in ``uncut`` are taken as one word."""
        start = self._cut(data, ends, np.zeros(len(ends) - 1, bool) if uncut is None else uncut)
        stop = np.append(start[1:], len(data))
        keys = span_keys(data, start, stop, _CODES)
        distinct, number = np.unique(keys, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        missing = np.arange(len(distinct))
        if len(self.keys):
            missing = np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] != distinct)
        first, sizes, ids = self.first, self.sizes, self.ids
        if len(missing):
            where = np.empty(len(distinct), np.int64)
            where[number] = np.arange(len(keys))
            raw, where = data.tobytes(), where[missing]
            order, counts, found = self.learn([raw[a:b] for a, b in zip(start[where].tolist(), stop[where].tolist())])
            own_sizes, own_first = np.empty(len(missing), np.int64), np.empty(len(missing), np.int64)
            own_sizes[order], own_first[order] = counts, np.cumsum(counts) - counts + len(ids)
            at[missing] = len(self.keys) + np.arange(len(missing))
            first, sizes = np.concatenate([first, own_first]), np.concatenate([sizes, own_sizes])
            ids = np.concatenate([ids, found.astype(np.uint16 if found.max(initial=0) < 1 << 16 else np.uint32)])
            self._remember(distinct[missing], own_first, own_sizes, ids)
        at = at[number]
        sizes = sizes[at]
        out = gather(ids, first[at], sizes)
        counts = np.concatenate([[0], np.cumsum(sizes)])
        return out, counts[np.searchsorted(start, ends)]

    def _remember(self, new: np.ndarray, first: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        short = sizes <= 64
        new, first, sizes = new[short], first[short], sizes[short]
        if len(self.keys) + len(new) > self.most:
            return
        at = np.searchsorted(self.keys, new)
        self.keys = np.insert(self.keys, at, new)
        if not short.all():  # leave out the ids of long words
            kept = gather(ids, first, sizes)
            first = len(self.ids) + np.cumsum(sizes) - sizes
            ids = np.concatenate([self.ids, kept])
        self.first, self.sizes, self.ids = np.insert(self.first, at, first), np.insert(self.sizes, at, sizes), ids

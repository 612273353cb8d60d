"""Align the tokens of two tokenizers over the same text.

Where a token of each tokenizer ends at the same byte, both sequences can be cut.
The cuts are found by divide and conquer: near the middle of a stretch a common
end is looked for by bisection, then both halves are treated alike, and a stretch
without a cut is a group. All stretches of many texts are worked on at once, level
by level, in arrays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.pieces import SPACE
from changeflow.llm.pieces import model as piece_model
from changeflow.llm.tables import saved
from changeflow.llm.token_files import encoder
from changeflow.llm.word_ids import gather
from changeflow.llm.words import buffer, in_slices

_FAR = np.iinfo(np.int64).max


def _middle_cuts(a_ends: np.ndarray, b_ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of A tokens from ``low`` to before ``high``: the token nearest to
    the middle that ends, before the stretch does, where a B token ends, and the
    index of that B token. -1 where there is none."""
    cut, other = np.full(len(low), -1), np.full(len(low), -1)
    open_, reach = np.flatnonzero(high - low > 1), 0
    middle = (low + high - 2) // 2
    while len(open_):
        first = np.maximum(low[open_], middle[open_] - reach)
        sizes = np.minimum(high[open_] - 2, middle[open_] + reach) - first + 1
        starts = np.cumsum(sizes) - sizes
        tries = np.repeat(first - starts, sizes) + np.arange(sizes.sum())
        ends = a_ends[tries]
        at = np.searchsorted(b_ends, ends)
        away = np.where(b_ends[at] == ends, 2 * np.abs(tries - np.repeat(middle[open_], sizes)) + 1, _FAR)
        nearest = np.minimum.reduceat(away, starts)
        good = nearest < _FAR
        hit = np.flatnonzero(away == np.repeat(nearest, sizes))
        hit = hit[np.searchsorted(hit, starts[good])]  # of two equally near ones the first
        cut[open_[good]], other[open_[good]] = tries[hit], at[hit]
        open_ = open_[~good & (sizes < high[open_] - low[open_] - 1)]
        reach = 4 * reach + 1
    return cut, other


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, a_first: np.ndarray, b_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where groups end: the last A token and the last B token of each, in order.

    ``a_ends`` and ``b_ends`` are the byte offsets at which tokens end, over several
    texts in a row; text ``i`` has the A tokens from ``a_first[i]`` to before
    ``a_first[i + 1]``, and so for B. Every text ends with a cut.
    """
    some = a_first[1:] > a_first[:-1]
    a_low, a_high, b_low, b_high = a_first[:-1][some], a_first[1:][some], b_first[:-1][some], b_first[1:][some]
    a_cuts, b_cuts = [a_high - 1], [b_high - 1]
    while len(a_low):
        cut, other = _middle_cuts(a_ends, b_ends, a_low, a_high)
        go = cut >= 0
        cut, other = cut[go], other[go]
        a_cuts.append(cut)
        b_cuts.append(other)
        halves = lambda low, high, at: (np.stack([low[go], at + 1], 1).ravel(), np.stack([at + 1, high[go]], 1).ravel())
        (a_low, a_high), (b_low, b_high) = halves(a_low, a_high, cut), halves(b_low, b_high, other)
        more = (a_high - a_low > 1) & (b_high - b_low > 1)
        a_low, a_high, b_low, b_high = a_low[more], a_high[more], b_low[more], b_high[more]
    return np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an A and a B token whose bytes overlap, as indexes, in order."""
    ends = np.concatenate([a_ends, b_ends])
    order = np.argsort(ends, kind="stable")
    ends, is_a = ends[order], order < len(a_ends)
    new = np.ones(len(ends), bool)
    new[1:] = ends[1:] != ends[:-1]
    before = np.cumsum(is_a) - is_a
    return before[new], (np.arange(len(ends)) - before)[new]


class Side(NamedTuple):
    """The tokens of one tokenizer over several texts."""

    ids: np.ndarray
    first: np.ndarray  #: where each text's tokens begin, and the end
    ends: np.ndarray  #: the byte after each token


class Pair:
    """Two tokenizers, with what their tokens stand for in bytes."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = encoder(byte_path, True), piece_model(piece_path)
        # Byte-level vocabularies write printable bytes as they are and the others,
        # in order, as the characters from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(byte): byte for byte in shown}
        signs |= {chr(256 + i): byte for i, byte in enumerate(sorted({*range(256)} - {*shown}))}
        entries = [self.a.machine.id_to_token(i) or "" for i in range(self.a.machine.get_vocab_size())]
        a_bytes = [bytes(signs[c] for c in entry) if all(c in signs for c in entry) else entry.encode() for entry in entries]
        b_bytes = [raw.replace(SPACE.encode(), b" ") for raw in self.b.raw]
        self.tables = [self._table(a_bytes), self._table(b_bytes)]
        self.digits = self._table([b"%d," % i for i in range(max(map(len, (a_bytes, b_bytes))))])

    @staticmethod
    def _table(entries: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(entry) for entry in entries])
        return np.frombuffer(b"".join(entries), np.uint8), np.cumsum(sizes) - sizes, sizes

    def _side(self, found: tuple[np.ndarray, np.ndarray], table: tuple, data: np.ndarray, ends: np.ndarray) -> tuple[Side, np.ndarray]:
        """The tokens, and for each text whether they stand for its bytes."""
        (ids, first), (flat, starts, sizes) = found, table
        sizes = sizes[ids]
        side = Side(ids, first, np.cumsum(sizes))
        own = np.diff(np.concatenate([[0], side.ends])[first]) == np.diff(ends)
        if own.all():
            differs = np.flatnonzero(gather(flat, starts[ids], sizes) != data)
            own[np.searchsorted(ends, differs, "right") - 1] = False
        return side, own

    def __call__(self, texts: pa.Array) -> tuple[Side, Side]:
        """Tokenize each text with a space before it. Texts that are null, empty or
        not what their tokens stand for have no tokens."""
        texts = pc.fill_null(texts, "")
        while True:
            spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
            data, ends = buffer(spaced)
            a, a_own = self._side(self.a(spaced), self.tables[0], data, ends)
            b, b_own = self._side(self.b(texts), self.tables[1], data, ends)
            if (a_own & b_own).all():
                return a, b
            texts = pc.if_else(pa.array(a_own & b_own), texts, "")

    def written(self, a: Side, b: Side, a_cuts: np.ndarray, b_cuts: np.ndarray) -> Iterator[memoryview]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        a_sizes, b_sizes = np.diff(a_cuts, prepend=-1), np.diff(b_cuts, prepend=-1)
        ids[np.arange(len(a.ids)) + np.repeat(b_cuts + 1 - b_sizes, a_sizes)] = a.ids
        ids[np.arange(len(b.ids)) + np.repeat(a_cuts + 1, b_sizes)] = b.ids
        flat, starts, sizes = self.digits
        sizes = sizes[ids]
        text, ends = gather(flat, starts[ids], sizes), np.cumsum(sizes)
        text[ends[a_cuts + b_cuts + 1 - b_sizes] - 1] = ord("|")
        text[ends[a_cuts + b_cuts + 1] - 1] = ord(";")
        at = np.concatenate([[0], ends])[a.first + b.first]
        return (memoryview(text)[i : max(i, j - 1)] for i, j in zip(at.tolist(), at[1:].tolist()))


@lru_cache(maxsize=1)
def _pair(byte_path: str, piece_path: str) -> Pair:
    return Pair(byte_path, piece_path)


_FOUND = (
    "slice long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
    "pairs array<long>, times array<long>"
)
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _align(byte_path: str, piece_path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = _pair(byte_path, piece_path), TaskContext.get().partitionId() << 32
        for part in in_slices(batches, most=1 << 20):
            a, b = pair(part.column("text"))
            a_cuts, b_cuts = common_cuts(a.ends, b.ends, a.first, b.first)
            left, right = overlaps(a.ends, b.ends)
            # Frequent pairs get small numbers, which take less room.
            pairs, slot, times = np.unique(a.ids[left].astype(np.int64) << 32 | b.ids[right], return_inverse=True, return_counts=True)
            order = np.argsort(-times)
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            slot, first = place[slot], np.searchsorted(left, a.first)
            packed = [pa.compress(slot[i:j].tobytes(), "zstd", asbytes=True) for i, j in zip(first, first[1:])]
            sums = [hashlib.sha256(text).hexdigest() if len(text) else "" for text in pair.written(a, b, a_cuts, b_cuts)]
            counts = [np.diff(x) for x in (a.first, b.first, np.searchsorted(a_cuts, a.first), first)]
            n = part.num_rows
            rows = [pa.array([number] * n, pa.int64()), part.column("doc_id"), *map(pa.array, counts), pa.array(sums, pa.string()), pa.array(packed, pa.binary())]
            last = [pa.array([x], t) for x, t in ((pairs[order], pa.list_(pa.int64())), (times[order], pa.list_(pa.int64())))]
            names = ["slice", "doc_id", *_COUNTS, "groups_sha256", "links", "pairs", "times"]
            yield pa.RecordBatch.from_arrays([*rows, *(pa.nulls(n, x.type) for x in last)], names)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.nulls(1, x.type) for x in rows[1:]), *last], names)
            number += 1

    return run


def _sum_up(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Add up the links of one slice's documents; ``known`` tells of its pairs."""
    count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
    slot = known.column("slot").to_numpy()
    count[slot], best[slot] = known.column("count").to_numpy(), known.column("best").to_numpy()
    sums = []
    for packed, n in zip(docs.column("links").to_pylist(), docs.column("n_links").to_pylist()):
        links = np.frombuffer(pa.decompress(packed, 4 * n, "zstd"), np.uint32) if n else np.zeros(0, np.uint32)
        sums.append((int(best[links].sum()), int(count[links].sum())))
    out = docs.select(["doc_id", *_COUNTS])
    for i, name in enumerate(["n_best", "count_sum"]):
        out = out.append_column(name, pa.array([x[i] for x in sums], pa.int64()))
    return out.append_column("groups_sha256", docs.column("groups_sha256"))


def align(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align a byte-level tokenizer (A, a file of the tokenizers library) with a
    SentencePiece merge model (B) over whole texts, each with a space before it.

    Tokens whose bytes overlap are linked. A pair of ids counts as often as it is
    linked in all texts. Returns for each row of ``docs`` (``doc_id`` long, ``text``):
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair counts as
    much as any pair with that B id), ``count_sum`` (over links) and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that tokens can't give back, such as those
    with the model's own sign for a space, have no tokens: all numbers are 0 and
    the digest is empty. Repeated rows each count. Other columns are ignored.

    Texts are tokenized once. Counts of pairs come back to the documents by slices
    of about a megabyte of text: each asks once for every pair it has.
    """
    found = saved(docs.select("doc_id", "text").mapInArrow(_align(byte_path, piece_path), _FOUND), "aligned")
    asked = found.where("pairs is not null").select("slice", F.posexplode(F.arrays_zip("pairs", "times")).alias("slot", "x"))
    asked = asked.select("slice", "slot", F.col("x.pairs").alias("pair"), F.col("x.times").alias("n"))
    counts = saved(asked.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.expr("pair & 4294967295L")), "pair-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = asked.join(counts.join(most, "b").select("pair", "count", F.expr("cast(count = most as long)").alias("best")), "pair")
    return (
        found.where("links is not null").drop("pairs", "times").groupBy("slice")
        .cogroup(known.select(F.col("slice").alias("of"), "slot", "count", "best").groupBy("of"))
        .applyInArrow(_sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
    )

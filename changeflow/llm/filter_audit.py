"""What each filter of a corpus removes, in every order in which they can be applied.

Five filters judge whole texts. Which documents one of them removes depends on those
before it, so its effect is counted for all 120 orders. One filter, that for exact
copies, needs the whole table: texts are dealt out by prefixes, and each share of
them goes into a compressed trie whose ends hold the least id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.words import buffer, in_slices, mix, words

#: A: few words; B: mostly repeated words; C: many capitals; D: symbols; E: copy of another document.
FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
_COPY = 1 << FILTERS.index("E")
_LAST = 2**63 - 1


class Trie:
    """Texts as paths of byte strings. Every end of a text holds its least id."""

    __slots__ = ("edge", "next", "least")

    def __init__(self, edge: bytes = b"", least: int | None = None):
        self.edge, self.next, self.least = edge, {}, least

    def insert(self, text: bytes, number: int) -> Trie:
        """Add a text; returns where it ends."""
        node, at = self, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                child = node.next[text[at]] = Trie(text[at:])
            elif not text.startswith(child.edge, at):
                n = _shared(child.edge, text[at : at + len(child.edge)])
                upper = Trie(child.edge[:n])
                child.edge = child.edge[n:]
                upper.next[child.edge[0]] = child
                child = node.next[text[at]] = upper
            at += len(child.edge)
            node = child
        node.least = number if node.least is None else min(node.least, number)
        return node


def _shared(a: bytes, b: bytes) -> int:
    """How many bytes two different byte strings have in common at the start."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _failed(texts: pa.Array) -> np.ndarray:
    """The filters A to D that each text fails, as bits."""
    data, ends = buffer(texts)
    found = words(texts, fold=False)
    n_words = np.diff(found.first)
    owner = np.repeat(np.arange(len(texts)), n_words)
    distinct = np.bincount(owner[np.unique(mix(found.key + mix(owner.astype(np.uint64))), return_index=True)[1]], minlength=len(texts))

    def per_text(byte_values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(byte_values[data], dtype=np.int64)])
        return np.diff(sums[ends])

    codes = np.arange(256)
    fails = [
        n_words < 200, 100 * distinct < 50 * n_words,
        100 * per_text((codes >= 65) & (codes <= 90)) > 3 * per_text((codes & 0xC0) != 0x80), per_text(np.isin(codes, list(SYMBOLS))) > 0,
    ]
    return sum(fail.astype(np.int64) << i for i, fail in enumerate(fails))


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply filters A to D. A text that a smaller id had earlier in this task is a
    copy for certain and goes on without its text."""
    seen: dict[bytes, int] = {}
    for part in in_slices(batches, most=2 << 20):
        texts, failed = part.column("text").to_pylist(), _failed(part.column("text"))
        for i, (number, text) in enumerate(zip(part.column("doc_id").to_pylist(), texts)):
            text = (text or "").encode()
            key = blake2b(text, digest_size=16).digest()
            if seen.get(key, _LAST) < number:
                failed[i], texts[i] = failed[i] | _COPY, None
            else:
                seen[key], texts[i] = number, text
        if len(seen) > 500_000:  # about 60 MB
            seen.clear()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("part"), pa.array(failed), pa.array(texts, pa.binary())], ["doc_id", "part", "failed", "text"]
        )


def _find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie, rows, ends = Trie(), [], []
    for batch in batches:
        numbers = batch.column("doc_id").to_pylist()
        ends += [None if text is None else trie.insert(text, number) for number, text in zip(numbers, batch.column("text").to_pylist())]
        rows.append(batch.select(["doc_id", "part", "failed"]))
    if rows:
        table = pa.Table.from_batches(rows)
        copy = [end is not None and number > end.least for number, end in zip(table.column("doc_id").to_pylist(), ends)]
        failed = table.column("failed").to_numpy() | np.array(copy, np.int64) * _COPY
        yield from table.set_column(2, "failed", pa.array(failed)).to_batches()


def failed_filters(docs: DataFrame) -> DataFrame:
    """The filters that each whole ``text`` fails (``doc_id`` long, ``part``), as bits
    of ``failed``, the first filter being the lowest.

    A null text counts as empty. A document without id counts as the last one, so it
    may be a copy but has none. Repeated rows with one id aren't copies of each other.

    Texts meet by ranges of their first 32 characters. Where these are too common
    for one range, longer prefixes decide, and at last the whole text. So a common
    opening is split, and of a common text each task sends one.
    """
    judged = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "part", "text").mapInArrow(
        _judge, "doc_id long, part string, failed long, text binary"
    )
    prefix = lambda n: F.xxhash64(F.substring("text", 1, n))
    spread = F.when(F.col("text").isNull(), F.xxhash64("doc_id")).otherwise(prefix(256))
    return judged.repartitionByRange(F.substring("text", 1, 32), spread, prefix(4096), F.xxhash64("text")).mapInArrow(
        _find_copies, "doc_id long, part string, failed long"
    )


def _all_orders(counts: pa.Table) -> pa.Table:
    """One part's documents by the filters they fail, counted for each order and step."""
    failed, n, good, toxic = (counts.column(c).to_numpy() for c in ("failed", "n", "good", "toxic"))
    n_failed, rows = np.bitwise_count(failed), []
    for order in permutations(FILTERS):
        earlier = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            fails, free = failed & own > 0, failed & earlier == 0
            removed = fails & free
            # In 120 / k of the orders this filter is the first of the k that a document fails.
            shapley = (120 * n[fails] // n_failed[fails]).sum()
            sums = [n[free & ~fails].sum(), n[removed].sum(), n[fails & ~free].sum(), n[failed == own].sum(), good[removed].sum(), toxic[removed].sum(), shapley]
            rows.append(["".join(order), step, *map(int, sums)])
            earlier |= own
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    table = pa.table({name: list(column) for name, column in zip(names, zip(*rows))})
    return table.set_column(1, "step", table.column("step").cast(pa.int32())).add_column(0, "part", pa.array([counts.column("part")[0].as_py()] * len(rows)))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Count what each filter removes in each order, for every ``part`` of ``docs``
    (``doc_id``, ``text``, ``part``), with the ``labels`` (``doc_id``, ``quality``,
    ``toxic``: 1 or 0) of some documents.

    Returns for each ``part`` (null: empty), ``filter_order`` and ``step``: ``kept``
    after this step, ``removed`` by it, ``redundant`` (failing it, but gone before),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``, what the filter removes over all orders together.

    Of repeated labels the greatest counts. A part without documents, as of an empty
    table, has no rows. Other columns are ignored.
    """
    judged = failed_filters(docs.select("doc_id", F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"), "text"))
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    counts = judged.join(known, "doc_id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("n"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    sums = "kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInArrow(_all_orders, f"part string, filter_order string, step int, {sums}")

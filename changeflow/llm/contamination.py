"""Benchmark passages in documents, by one Aho-Corasick automaton.

Texts are reduced to lower-case words of letters and digits with one space
between them, so that a window of words is a plain string. The automaton holds
the windows of all items and passes over each document once, however many
items there are. Hits are mapped back to places in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved
from changeflow.llm.words import PUNCTUATION, in_slices, words

#: Words of benchmark text in one automaton, at about 3 KB each in every Python
#: worker. A larger benchmark is dealt to several, used one after another.
AUTOMATON_WORDS = 50_000

_LOWER = [b + 32 * (65 <= b <= 90) for b in range(256)]
_PLAIN = bytes(32 if b in PUNCTUATION else b for b in _LOWER)


def _plain(text: str | None) -> list[str]:
    # Latin-1 makes each byte a character, which is all that comparing needs.
    return (text or "").encode().translate(_PLAIN).decode("latin-1").split(" ")


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[int | None, str | None], ...], n: int) -> ahocorasick.Automaton:
    owners: dict[tuple[str, ...], set] = {}
    for item, text in items:
        found = [w for w in _plain(text) if w]
        for i in range(max(1, len(found) - n + 1) if found else 0):
            owners.setdefault(tuple(found[i : i + n]), set()).add(item)
    machine = ahocorasick.Automaton()
    for window, ids in owners.items():
        machine.add_word(f" {' '.join(window)} ", (len(window), ids - {None}))
    machine.make_automaton()
    return machine


def _places(text: str, hit: np.ndarray) -> list[tuple[int, int]]:
    """Where runs of hit words begin and end in ``text``, in characters."""
    found = words(pa.array([text]), PUNCTUATION)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    raw = np.frombuffer(text.encode(), np.uint8)
    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return list(zip(chars[found.start[edges[::2]]].tolist(), chars[found.stop[edges[1::2] - 1]].tolist()))


def _scan(items: tuple, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = _automaton(items, n)
        for part in in_slices(batches):
            sizes, found = [], []
            for text, earlier in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                own = [w for w in _plain(text) if w]
                plain, hits = f" {' '.join(own)} ", list(earlier or [])
                ends = list(machine.iter(plain)) if len(machine) and own else []
                if ends:
                    spaces = np.flatnonzero(np.frombuffer(plain.encode("latin-1"), np.uint8) == 32)
                    for end, (size, ids) in ends:
                        last = int(np.searchsorted(spaces, end))
                        hits.append({"first": last - size, "last": last, "items": sorted(ids)})
                sizes.append(len(own))
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array(sizes, pa.int64()), pa.array(found, _FOUND)],
                ["doc_id", "text", "n_words", "found"],
            )

    return run


_FOUND = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("items", pa.list_(pa.int64()))]))


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    for part in in_slices(batches):
        counts, items, spans = [0] * part.num_rows, [[] for _ in range(part.num_rows)], [[] for _ in range(part.num_rows)]
        sizes = part.column("n_words")
        for i, hits in enumerate(part.column("found").to_pylist()):
            if hits:
                hit = np.zeros(sizes[i].as_py(), bool)
                for x in hits:
                    hit[x["first"] : x["last"]] = True
                counts[i], items[i] = int(hit.sum()), sorted({item for x in hits for item in x["items"]})
                spans[i] = [{"start": a, "stop": b} for a, b in _places(part.column("text")[i].as_py(), hit)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), sizes, pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.int64())), pa.array(spans, places)],
            ["doc_id", "n_words", "n_hit", "items", "spans"],
        )


def contamination(docs: DataFrame, benchmark: DataFrame, n: int = 13) -> DataFrame:
    """Find the benchmark items (``item_id`` long, ``text``) in documents
    (``doc_id``, ``text``).

    A window is ``n`` consecutive words of an item, or all of them if it has
    fewer. Returns for each document ``n_words``, ``n_hit`` (its words inside any
    window), ``items`` (sorted ids of the items with windows there) and ``spans``
    (``start`` and ``stop`` of each run of hit words, in characters of the text).
    A null or empty text has no words; an item without words has no window, and
    one with a null id counts as hit but isn't named. Repeated items and
    documents are fine; other columns are ignored.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    size = benchmark.agg(F.sum(F.size(F.split("text", " ")))).first()[0] or 0
    blocks = -(-size // AUTOMATON_WORDS) or 1
    found = docs.select("doc_id", "text", F.lit(None).cast("array<struct<first: long, last: long, items: array<long>>>").alias("found"))
    schema = "doc_id long, text string, n_words long, found array<struct<first: long, last: long, items: array<long>>>"
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = tuple(sorted(((r.item_id, r.text) for r in part.collect()), key=str))
        found = found.select("doc_id", "text", "found").mapInArrow(_scan(items, n), schema)
        found = saved(found) if block < blocks - 1 else found
    spans = "spans array<struct<start: long, stop: long>>"
    return found.mapInArrow(_report, f"doc_id long, n_words long, n_hit long, items array<long>, {spans}")

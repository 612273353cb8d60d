"""Katz backoff model of word pairs, learned from and applied to whole corpora.

Every word of the training texts and the end of a text have contexts of their
own. A token's probability depends on the one before it:

- A pair seen r times has r / n, where n is how often its first word came,
  discounted for r up to five by Good-Turing estimates.
- Other pairs back off to the probability of the second word by itself, times a
  weight of the first that makes the sum over all words exactly one. Words that
  training doesn't have count as one, which no pair has.

What is known of the most frequent words goes to all tasks. Pairs, whose number grows
with the corpus, stay in partitions by their first word, which so hold all that is known
of other words too: each token is the first of one pair. The texts' pairs are brought to
them, and what is found goes back to the slice of texts that asked, as sums for each text.
Pairs and answers travel as packed arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved
from changeflow.llm.words import in_slices, mix, words

#: Words that all tasks know, 36 MB. What is known of others lies with their pairs.
FREQUENT = 1_000_000
#: Pairs that a partition holds about, before equal ones are added up.
PART_PAIRS = 500_000
#: Bytes of text that are looked at together.
SLICE = 4 << 20
#: Counts above this are taken as they are.
DISCOUNTED = 5
#: Set in the hash of every word. Frequent words have their rank as code, others the hash.
_HASHED = np.uint64(1 << 63)
_END = np.uint64(0x5851F42D4C957F2D) | _HASHED
#: Sums of logarithms travel as whole numbers of this part of one.
_UNIT = 2.0**-30


class Vocabulary(NamedTuple):
    keys: np.ndarray  #: hashes of the most frequent tokens, sorted
    ranks: np.ndarray  #: their ranks by count, from 0
    counts: np.ndarray  #: by rank
    total: int  #: training tokens
    distinct: int  #: different ones
    spread: int  #: ranks below this have too many pairs for one partition

    @property
    def base(self) -> float:
        """What a count plus a half is divided by for the probability of a single word."""
        return self.total + 0.5 * (self.distinct + 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text, an end after each, and the number of each token's text."""
    found = words(texts)
    keys = np.insert(found.key | _HASHED, found.first[1:], _END)
    return keys, np.repeat(np.arange(len(texts)), np.diff(found.first) + 1)


def _codes(vocabulary: Vocabulary, keys: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(vocabulary.keys, keys), len(vocabulary.keys) - 1)
    return np.where(vocabulary.keys[at] == keys, vocabulary.ranks[at], keys)


def _of_frequent(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The value of each frequent word by its rank; 0 for others."""
    frequent = codes < _HASHED
    return np.where(frequent, values[np.where(frequent, codes, 0).astype(np.int64)], 0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_slices(batches, most=SLICE):
        keys, counts = np.unique(_tokens(part.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow()
    keys, n = top.column("key").to_numpy().view(np.uint64), top.column("n").to_numpy()
    if not len(keys):
        keys, n = np.zeros(1, np.uint64), np.zeros(1, np.int64)
    order = np.argsort(keys)
    return Vocabulary(keys[order], order.astype(np.uint32), n, int(total), int(distinct), int((n > PART_PAIRS // 8).sum()))


def _pairs(vocabulary: Vocabulary, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codes of the token before each and of itself; before the first comes an end."""
    now = _codes(vocabulary, keys)
    before = np.roll(now, 1)
    before[np.flatnonzero(np.diff(owner, prepend=-1))] = _codes(vocabulary, np.array([_END]))
    return before, now


def _pair_hash(before: np.ndarray, now: np.ndarray) -> np.ndarray:
    return mix(before + mix(now + _HASHED))


def _dealt(vocabulary: Vocabulary, parts: int, before: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The partition of each pair: by its first word, or by both if that is very frequent."""
    return (mix(np.where(before < np.uint64(vocabulary.spread), pairs, before)) % np.uint64(parts)).astype(np.int64)


def _by_part(to: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each partition that occurs in ``to``, and where, in order."""
    order = np.argsort(to, kind="stable")
    starts = np.flatnonzero(np.diff(to[order], prepend=-1))
    return zip(to[order[starts]].tolist(), np.split(order, starts[1:]))


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit integers or floats with their first bytes first, then all second ones and
    so on, compressed: of small or frequent numbers little is left. Their count comes first."""
    data = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked_rows(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    rows = [np.zeros(0, np.uint64)]
    for b in column.drop_null().to_pylist():
        data = np.frombuffer(pa.decompress(memoryview(b)[8:], 8 * int.from_bytes(b[:8], "little"), "zstd"), np.uint8)
        rows.append(np.ascontiguousarray(data.reshape(8, -1).T).view(np.uint64).ravel())
    return rows


def _unpacked(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.concatenate(_unpacked_rows(column))


def _packed_ids(ids: np.ndarray) -> bytes:
    """Steps between ids, which are small where ids are in order."""
    return _packed(np.diff(ids, prepend=np.int64(0)))


def _unpacked_ids(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.concatenate([np.cumsum(steps.view(np.int64)) for steps in _unpacked_rows(column)])


def _packed_sums(sums: np.ndarray) -> bytes:
    """Signs come last, so that small sums have few bits."""
    whole = np.rint(sums / _UNIT).astype(np.int64)
    return _packed(whole << 1 ^ whole >> 63)


def _unpacked_sums(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    whole = _unpacked(column).view(np.int64)
    return (whole >> 1 & np.int64(2**63 - 1) ^ -(whole & 1)) * _UNIT


def _count_pairs(shared: Broadcast, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for part in in_slices(batches, most=SLICE):
            before, now = _pairs(vocabulary, *_tokens(part.column("text")))
            pairs, first, counts = np.unique(_pair_hash(before, now), return_index=True, return_counts=True)
            before, now, counts = before[first], now[first], counts.astype(np.uint64)
            rows = [
                {"part": p, "before": _packed(before[own]), "now": _packed(now[own]), "counts": _packed(counts[own])}
                for p, own in _by_part(_dealt(vocabulary, parts, before, pairs))
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return run


def _add_pairs(group: pa.Table) -> pa.Table:
    """Add up equal pairs and sort them by hash."""
    before, now, counts = (_unpacked(group.column(c)) for c in ("before", "now", "counts"))
    pairs, first, number = np.unique(_pair_hash(before, now), return_index=True, return_inverse=True)
    counts = np.bincount(number, counts, len(pairs)).astype(np.uint64)
    return pa.table({"part": pa.array([group.column("part")[0].as_py()], pa.int64()), "before": [_packed(before[first])], "now": [_packed(now[first])], "counts": [_packed(counts)]})


def good_turing(times: np.ndarray) -> np.ndarray:
    """Discounts for counts up to DISCOUNTED, at their index, from ``times[r]``, how
    many pairs came r times. A discount that the data don't support is 1."""
    discounts, most = np.ones(DISCOUNTED + 1), DISCOUNTED + 1
    if times[1]:
        rest = most * times[most] / times[1]
        for r in range(1, most):
            if times[r] and rest < 1:
                found = ((r + 1) * times[r + 1] / times[r] / r - rest) / (1 - rest)
                discounts[r] = found if 0 < found < 1 else 1
    return discounts


def _discounted(discounts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.where(counts <= DISCOUNTED, counts, 0).astype(np.int64)]


def _discounts(table: DataFrame) -> np.ndarray:
    def times(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.bincount(np.minimum(_unpacked(batch.column("counts")), DISCOUNTED + 2).astype(np.int64), minlength=DISCOUNTED + 3)
            yield pa.RecordBatch.from_pydict({"r": np.arange(len(found)), "n": found})

    found = dict(table.select("counts").mapInArrow(times, "r long, n long").groupBy("r").agg(F.sum("n")).collect())
    return good_turing(np.array([found.get(r, 0) for r in range(DISCOUNTED + 3)], float))


def _backoff(n: np.ndarray, kept: np.ndarray, seen: np.ndarray, base: float) -> tuple[np.ndarray, np.ndarray]:
    """Two decimal logarithms for words that came ``n`` times: the weight by which each
    multiplies the probability of words not seen after it, and the gain by which a
    discounted count of one after it exceeds that weight. ``kept`` is the sum of the
    discounted counts, ``seen`` the probability of the words seen after it by themselves."""
    # Without a discount (all counts high) seen and unseen share as if one more pair had come.
    rest = np.where(kept < n, 1 - kept / n, 1 / (n + 1))
    # Unknown words are never seen, so their share at least is left.
    weight = np.log10(rest / np.maximum(1 - seen, 0.5 / base))
    return weight, np.log10((1 - rest) / kept) - weight


def _repeated_others(vocabulary: Vocabulary, table: DataFrame, counts: DataFrame) -> DataFrame:
    """How often (``n``) words came that aren't frequent, but came more than once: for each
    pair with such a word (``key``) as the second, with its first (``code``) and partition."""

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            before, now = (_unpacked(row.column(c)) for c in ("before", "now"))
            own = now >= _HASHED
            part = np.full(own.sum(), row.column("part")[0].as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(x[own].view(np.int64)) for x in (before, now))], ["part", "code", "key"])

    schema = "part long, code long, key long"
    if vocabulary.distinct <= FREQUENT or vocabulary.counts[-1] == 1:
        return table.sparkSession.createDataFrame([], schema + ", n long")
    return saved(table.select("part", "before", "now").mapInArrow(others, schema).join(counts.where("n > 1"), "key").select("part", "code", "key", "n"))


def _by_rank(shared: Broadcast, discounts: np.ndarray, table: DataFrame, repeated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weight and gain of the frequent words."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            before, now, times = (_unpacked(row.column(c)) for c in ("before", "now", "counts"))
            own = before < _HASHED
            before, now, times = before[own], now[own], times[own]
            codes, number = np.unique(before, return_inverse=True)
            # Words that aren't frequent came once at least; what they came more often is added below.
            single = np.where(now < _HASHED, _of_frequent(vocabulary.counts, now) + 0.5, 1.5) / vocabulary.base
            columns = [np.bincount(number, x, len(codes)) for x in (times, _discounted(discounts, times), single)]
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *map(pa.array, columns)], ["code", "n", "kept", "seen"])

    vocabulary, zero = shared.value, F.lit(0.0)
    rows = table.mapInArrow(sums, "code long, n double, kept double, seen double").union(
        repeated.where("code >= 0").select("code", zero, zero, (F.col("n") - 1) / F.lit(vocabulary.base))
    )
    found = rows.groupBy("code").agg(*(F.sum(c).alias(c) for c in ("n", "kept", "seen"))).toArrow()
    weight, gain = np.zeros(len(vocabulary.counts)), np.zeros(len(vocabulary.counts))
    at = found.column("code").to_numpy()
    weight[at], gain[at] = _backoff(*(found.column(c).to_numpy() for c in ("n", "kept", "seen")), vocabulary.base)
    return weight, gain


def _sum_texts(shared: Broadcast, by_rank: Broadcast):
    """For each text the tokens, those of frequent words, and sums of these words' logarithms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (weight, _) = shared.value, by_rank.value
        logs = np.log10(vocabulary.counts + 0.5)
        for part in in_slices(batches, most=SLICE):
            keys, owner = _tokens(part.column("text"))
            codes = _codes(vocabulary, keys)
            known = codes < _HASHED
            add = lambda x: np.bincount(owner, x, part.num_rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(add(np.ones(len(owner))).astype(np.int64)), pa.array(add(known).astype(np.int64)), pa.array(add(_of_frequent(logs, codes))), pa.array(add(_of_frequent(weight, codes)))],
                ["doc_id", "n_tokens", "n_known", "logs", "weights"],
            )

    return run


def _text_pairs(shared: Broadcast, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        for part in in_slices(batches, most=SLICE):
            keys, owner = _tokens(part.column("text"))
            before, now = _pairs(vocabulary, keys, owner)
            pairs = _pair_hash(before, now)
            _, first, times = np.unique(pairs ^ mix(owner.astype(np.uint64)), return_index=True, return_counts=True)
            order = np.argsort(first)
            first, times = first[order], times[order].astype(np.uint64)
            before, now, owner = before[first], now[first], owner[first]
            docs, to = part.column("doc_id").to_numpy(), _dealt(vocabulary, parts, before, pairs[first])
            rows = []
            for p, at in _by_part(to):
                there, sizes = np.unique(owner[at], return_counts=True)
                rows.append({"part": p, "slice": int(docs[0]), "docs": _packed_ids(docs[there]), "sizes": _packed(sizes), "before": _packed(before[at]), "now": _packed(now[at]), "times": _packed(times[at])})
            yield pa.RecordBatch.from_pylist(rows)

    return run


def _score_pairs(shared: Broadcast, discounts: np.ndarray, by_rank: Broadcast):
    """For each slice of texts, sums for its ``docs``: their tokens of words that training
    has but that aren't frequent (``known``), the logarithms of these words' counts
    (``logs``), and by how much backing off and seen pairs change that (``gains``)."""

    def run(table: pa.Table, texts: pa.Table) -> pa.Table:
        vocabulary, (_, gain) = shared.value, by_rank.value
        before, now, counts = (_unpacked(table.column(c)) for c in ("before", "now", "counts"))
        rows = []
        if len(before):
            pairs, kept = _pair_hash(before, now), _discounted(discounts, counts)
            # How often the second word came. Those that aren't frequent came once, if nothing else is said.
            often, first = np.unique(table.column("key").drop_null().to_numpy().view(np.uint64), return_index=True)
            single = np.where(now < _HASHED, _of_frequent(vocabulary.counts, now), 1)
            if len(often):
                at = np.minimum(np.searchsorted(often, now), len(often) - 1)
                single = np.where(often[at] == now, table.column("n").drop_null().to_numpy()[first][at], single)
            single = (single + 0.5) / vocabulary.base
            own = np.flatnonzero(before >= _HASHED)
            others, number = np.unique(before[own], return_inverse=True)
            n, *sums = (np.bincount(number, x[own], len(others)) for x in (counts, kept, single))
            weight, more = _backoff(n, *sums, vocabulary.base)
            gains = _of_frequent(gain, before) + np.log10(kept) - np.log10(single)
            gains[own] += more[number]
            single = np.log10(n + 0.5)
        for batch in texts.to_batches(max_chunksize=1) if len(before) else ():
            docs, (sizes, first, second, times) = _unpacked_ids(batch.column("docs")), (_unpacked(batch.column(c)) for c in ("sizes", "before", "now", "times"))
            owner, asked = np.repeat(np.arange(len(docs)), sizes.view(np.int64)), _pair_hash(first, second)
            at = np.minimum(np.searchsorted(pairs, asked), len(pairs) - 1)
            found = np.where(pairs[at] == asked, gains[at], 0)
            known, logs = np.zeros(len(docs), np.int64), np.zeros(len(docs))
            if len(others):
                at = np.minimum(np.searchsorted(others, first), len(others) - 1)
                own = np.flatnonzero(others[at] == first)
                at = at[own]
                found[own] += weight[at]
                known = np.bincount(owner[own], times[own], len(docs)).astype(np.int64)
                logs = np.bincount(owner[own], single[at] * times[own], len(docs))
            found = np.bincount(owner, found * times, len(docs))
            some = (found != 0) | (known > 0)
            rows.append([batch.column("slice")[0].as_py(), _packed_ids(docs[some]), _packed(known[some]), _packed_sums(logs[some]), _packed_sums(found[some])])
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, [pa.int64()] + [pa.binary()] * 4)], ["slice", "docs", "known", "logs", "gains"])

    return run


def _add_answers(group: pa.Table) -> pa.Table:
    """Add up what the partitions of pairs found for each text of one slice."""
    docs, number = np.unique(_unpacked_ids(group.column("docs")), return_inverse=True)
    known, logs, gains = (
        np.bincount(number, x, len(docs)) for x in (_unpacked(group.column("known")), *(_unpacked_sums(group.column(c)) for c in ("logs", "gains")))
    )
    return pa.table({"doc_id": docs, "more_known": known.astype(np.int64), "more_logs": logs.astype(float), "gains": gains.astype(float)})


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Learn from the whole texts of ``training`` (``text``) and score those of
    ``docs`` (``doc_id`` long and unique, ``text``).

    Tokens are what white space separates, with A-Z in lower case, and an end
    after each text; a null text is empty. Returns ``doc_id``, ``n_tokens``,
    ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (the
    decimal logarithm of the text's probability by smoothed counts of single
    tokens) and ``score`` (by this model; all unknown words count as one).
    Without training texts all words are unknown and both scores 0. Other columns are ignored.
    """
    docs, training = docs.select("doc_id", "text"), training.select("text")
    counts = saved(training.mapInArrow(_count_words, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    vocabulary = _vocabulary(counts)
    # Sent once for all steps.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    parts = 1 + vocabulary.total // PART_PAIRS
    schema = "part long, before binary, now binary, counts binary"
    packed = training.mapInArrow(_count_pairs(shared, parts), schema)
    table = saved(packed.groupBy("part").applyInArrow(_add_pairs, schema), "pairs")
    discounts = _discounts(table)
    repeated = _repeated_others(vocabulary, table, counts)
    by_rank = docs.sparkSession.sparkContext.broadcast(_by_rank(shared, discounts, table, repeated))

    texts = saved(docs.mapInArrow(_sum_texts(shared, by_rank), "doc_id long, n_tokens long, n_known long, logs double, weights double"))
    pairs = docs.mapInArrow(_text_pairs(shared, parts), "part long, slice long, docs binary, sizes binary, before binary, now binary, times binary")
    known = table.unionByName(repeated.select("part", "key", "n"), allowMissingColumns=True)
    answers = known.groupBy("part").cogroup(pairs.groupBy("part")).applyInArrow(
        _score_pairs(shared, discounts, by_rank), "slice long, docs binary, known binary, logs binary, gains binary"
    )
    scored = saved(answers.groupBy("slice").applyInArrow(_add_answers, "doc_id long, more_known long, more_logs double, gains double"))

    zero = lambda c: F.coalesce(c, F.lit(0))
    known = F.col("n_known") + zero("more_known")
    logs = F.col("logs") + zero("more_logs") + (F.col("n_tokens") - known) * F.log10(F.lit(0.5))
    base = logs - F.col("n_tokens") * F.log10(F.lit(vocabulary.base))
    return texts.join(scored, "doc_id", "left").select(
        "doc_id", "n_tokens", known.alias("n_known"), F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        base.alias("base_score"), (base + F.col("weights") + zero("gains")).alias("score"),
    )

"""The languages of a text, as a mixture.

A text may hold several languages. Each of its words comes from one of them, with a
likelihood given by the word's n-grams. Expectation-maximisation finds the shares of
the languages that explain all words best. A language only counts if the text
becomes so much likelier with it that this outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from changeflow.llm.words import buffer, in_slices, mix, words

BITS = 16  #: n-grams are counted in 2**16 bins, which bounds the model
GRAM = 4  #: bytes in an n-gram
#: Words are runs of letters: ASCII a-z and everything beyond ASCII.
NOT_LETTERS = bytes(b for b in range(0x80) if not 97 <= b <= 122)


class Languages(NamedTuple):
    """The log probability of each n-gram bin (column) in each language (row)."""

    names: list[str]
    chances: np.ndarray


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of each word, with a space before and after it, as bins; where
    each word's n-grams begin; where each text's words begin and end. An n-gram
    ends at every byte; the first ones of a word are shorter."""
    data, _ = buffer(texts)
    found = words(texts, NOT_LETTERS)
    if not len(found.start):
        return np.zeros(0, np.int64), found.start, found.first
    sizes = found.stop - found.start + 2
    ends = np.cumsum(sizes)
    first = ends - sizes
    place = np.arange(ends[-1]) + np.repeat(found.start - first - 1, sizes)
    code = data[np.clip(place, 0, len(data) - 1)].astype(np.uint64)
    code[(code >= 65) & (code <= 90)] += np.uint64(32)
    code[first] = code[ends - 1] = 32
    inside = np.arange(ends[-1]) - np.repeat(first, sizes)
    grams = code.copy()
    for back in range(1, GRAM):
        grams[back:] |= (code[:-back] << np.uint64(8 * back)) * (inside[back:] >= back)
    return (mix(grams) >> np.uint64(64 - BITS)).astype(np.int64), first, found.first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in in_slices(batches, most=8 << 20):
        bins, first, text_first = _grams(part.column("text"))
        names = part.column("lang").dictionary_encode()
        lang = np.repeat(names.indices.to_numpy(), np.diff(np.append(first, len(bins))[text_first]))
        keys, counts = np.unique(lang.astype(np.int64) << BITS | bins, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [names.dictionary.take(pa.array(keys >> BITS)), pa.array(keys & (1 << BITS) - 1), pa.array(counts)], ["lang", "bin", "n"]
        )


def learn(docs: DataFrame, least_share: float = 0.001) -> Languages:
    """Learn the languages named in ``lang`` from all whole ``text``s.

    Null languages and texts teach nothing. A language with fewer than
    ``least_share`` of all n-grams isn't learned. So there are at most a thousand
    languages with 65,536 numbers each, whatever the size of ``docs``; that is what
    reaches the driver. No documents give no languages.
    """
    labelled = docs.where("lang is not null and text is not null").select("text", F.col("lang").cast("string"))
    counts = labelled.mapInArrow(_count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.collect_list("bin").alias("bins"), F.collect_list("n").alias("counts"))
    counts = counts.withColumn("share", F.expr("total / sum(total) over ()")).where(F.col("share") >= least_share).orderBy("lang")
    rows = counts.toArrow()
    chances = np.full((len(rows), 1 << BITS), 0.5)
    for row, bins, found in zip(chances, rows.column("bins"), rows.column("counts")):
        row[bins.values.to_numpy()] += found.values.to_numpy()
    return Languages(rows.column("lang").to_pylist(), np.log(chances / chances.sum(1, keepdims=True)).astype(np.float32))


def _fit(chance: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for several texts at once: the shares of the
    languages ``allowed`` for each text, and the text's log likelihood. Text ``i``
    has the words, rows of ``chance``, from ``first[i]`` to before ``first[i + 1]``."""
    sizes = np.diff(first)
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        parts = chance * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(1, keepdims=True)
        shares = np.add.reduceat(parts, first[:-1], axis=0) / sizes[:, None]
    return shares, np.add.reduceat(np.log((chance * np.repeat(shares, sizes, axis=0)).sum(1)), first[:-1])


def mixtures(model: Languages, texts: pa.Array, penalty: float = 3.0) -> np.ndarray:
    """The share of each language (column) in each text (row); all 0 for a text without words."""
    bins, first, text_first = _grams(texts)
    out = np.zeros((len(texts), len(model.names)))
    full = np.flatnonzero(np.diff(text_first))
    if not len(full) or not model.names:
        return out
    # Each byte is in several n-grams, so a word is as likely as their geometric mean for each byte.
    chance = np.stack([np.add.reduceat(row[bins], first) for row in model.chances], 1).astype(np.float64) / GRAM
    top = chance.max(1, keepdims=True)
    chance = np.exp(np.maximum(chance - top, -60))
    text_first = text_first[np.append(full, len(texts))]
    sizes, every = np.diff(text_first), np.ones((len(full), len(model.names)))
    shares, _ = _fit(chance, text_first, every)
    single = np.add.reduceat(np.log(chance), text_first[:-1], axis=0)
    best, found = single.max(1), np.eye(len(model.names))[single.argmax(1)]
    order, left = np.argsort(-shares, axis=1), np.arange(len(full))
    for n in range(2, len(model.names) + 1):  # texts that don't gain from one more language are done
        allowed = np.zeros((len(left), len(model.names)))
        np.put_along_axis(allowed, order[left, :n], 1, 1)
        rows = np.repeat(text_first[left] - np.cumsum(sizes[left]) + sizes[left], sizes[left]) + np.arange(sizes[left].sum())
        shares, likely = _fit(chance[rows], np.concatenate([[0], np.cumsum(sizes[left])]), allowed)
        likely -= penalty * (n - 1) * np.log(sizes[left] + 1)
        gain = likely > best[left]
        left = left[gain]
        if not len(left):
            break
        best[left], found[left] = likely[gain], shares[gain]
    out[full] = found
    return out


def languages(docs: DataFrame, model: Languages) -> DataFrame:
    """Add ``languages`` to ``docs``: the languages of each whole ``text`` with their
    shares, the greatest first (of equal ones the first by name).

    Null texts, and texts without a letter, have none. All columns stay; one named
    ``languages`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded, see learn

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in in_slices(batches, most=1 << 20):
            found = [
                [{"lang": model.names[i], "share": float(row[i])} for i in np.argsort(-row, kind="stable") if row[i] > 0]
                for row in mixtures(model, part.column("text"))
            ]
            yield part.append_column("languages", pa.array(found, pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))))

    docs = docs.drop("languages")
    kind = ArrayType(StructType([StructField("lang", StringType()), StructField("share", DoubleType())]))
    schema = StructType([*docs.schema, StructField("languages", kind)])
    found = docs.mapInArrow(run, schema)
    return found.withColumn("languages", F.when(F.col("text").rlike(r"\p{L}"), F.col("languages")).otherwise(F.array().cast(kind)))

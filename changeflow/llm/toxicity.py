"""Toxicity in grades, by cumulative-link ordinal regression on the words of a text.

A text with word features x reaches grade k or more with probability
``sigmoid(w.x - t[k])``. All grades share the weights w; only the thresholds t
differ, and they ascend. So the few texts of a high grade also learn from those
of lower ones. The score is the expected grade, the sum of these probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.words import PUNCTUATION, in_slices, words
from changeflow.session import work_dir

#: Words are hashed to so many features.
FEATURES = 1 << 18


class Model(NamedTuple):
    weights: np.ndarray  #: float32, one for each feature
    thresholds: np.ndarray  #: ascending, one for each grade above 0


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: text number and feature, one pair each."""
    found = words(texts, PUNCTUATION)
    owner = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(found.first))
    pairs = np.unique(owner * FEATURES + (found.key % np.uint64(FEATURES)).astype(np.int64))
    return pairs // FEATURES, pairs % FEATURES


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(owner: np.ndarray, feature: np.ndarray, grade: np.ndarray, steps: int = 400, rate: float = 1.0, shrink: float = 0.002) -> Model:
    """Maximise the likelihood by gradient steps over all rows. After each step every
    weight is moved towards 0 by ``shrink``, which leaves only the few hundred words
    that tell grades apart in many texts. Rare grades count as much as common ones."""
    grades = int(grade.max(initial=1))
    reached = grade[:, None] >= np.arange(1, grades + 1)
    share = np.clip(reached.mean(axis=0), 1e-3, 1 - 1e-3)
    cost = np.where(reached, 0.5 / share, 0.5 / (1 - share)) / len(grade) / grades
    # Thresholds ascend as they are the first one plus exponentials.
    weights, first, steps_up = np.zeros(FEATURES), 0.0, np.zeros(grades - 1)
    for _ in range(steps):
        gaps = np.exp(steps_up)
        limits = first + np.concatenate([[0], np.cumsum(gaps)])
        error = (_sigmoid(np.bincount(owner, weights[feature], len(grade))[:, None] - limits) - reached) * cost
        weights -= rate * np.bincount(feature, error.sum(axis=1)[owner], FEATURES)
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * shrink, 0)
        first += rate * error.sum()
        steps_up += rate * np.array([error[:, k:].sum() for k in range(1, grades)]) * gaps
    return Model(weights.astype(np.float32), first + np.concatenate([[0], np.cumsum(np.exp(steps_up))]))


def fit(docs: DataFrame, grades: DataFrame, most: int = 20_000) -> Model:
    """Learn from documents (``doc_id``, ``text``) with a grade (``doc_id``,
    ``grade``: 0 for harmless, then ascending). ``most`` bounds the rows used, chosen
    by a hash of ``doc_id``; more don't help and one task must hold their words."""
    work_dir(docs.sparkSession)
    chosen = grades.where("grade is not null").select("doc_id", F.col("grade").cast("int"))
    chosen = chosen.orderBy(F.xxhash64("doc_id")).limit(most).checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            owner, feature = _features(part.column("text"))
            own = np.split(feature.astype(np.int32), np.searchsorted(owner, np.arange(1, part.num_rows)))
            yield pa.RecordBatch.from_arrays([part.column("grade"), pa.array(own, pa.list_(pa.int32()))], ["grade", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(b.column("grade").to_numpy(), np.diff(b.column("features").offsets.to_numpy()), b.column("features").flatten().to_numpy()) for b in batches]
        if rows:
            grade, sizes, feature = (np.concatenate(x) for x in zip(*rows))
            model = train(np.repeat(np.arange(len(grade)), sizes), feature, grade)
            yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "thresholds": [model.thresholds.tolist()]})

    # Bounded by `most` ids of eight bytes, so they may go to all tasks.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "grade")
    rows = labelled.mapInArrow(count, "grade int, features array<int>").repartition(1)
    found = rows.mapInArrow(learn, "weights binary, thresholds array<double>").first()
    if found is None:
        return Model(np.zeros(FEATURES, np.float32), np.full(1, np.inf))
    return Model(np.frombuffer(found.weights, np.float32), np.array(found.thresholds))


def severity(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole documents (``doc_id``, ``text``). Returns ``doc_id``, ``severity``
    (the expected grade) and ``grade`` (the highest that is more likely reached than
    not). A null or empty text is judged as one without words. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            owner, feature = _features(part.column("text"))
            chance = _sigmoid(np.bincount(owner, model.weights[feature], part.num_rows)[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(chance.sum(axis=1)), pa.array((chance > 0.5).sum(axis=1), pa.int32())], ["doc_id", "severity", "grade"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, severity double, grade int")

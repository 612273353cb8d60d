"""Quality rules whose limits follow the data of each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import saved
from changeflow.llm.words import WHITE, buffer, in_slices, mix, sequence_hash, words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]
SYMBOLS = b"#*$%&|<>"
#: What is measured of a document, and the least distance from the middle half
#: of its group that counts as odd, so that groups without any spread don't
#: reject a text for one symbol.
MEASURES = {
    "n_symbols / n_words": 0.1,
    "n_upper / word_chars": 0.1,
    "n_dup_lines / n_lines": 0.5,
    "n_repeat_words / n_words": 0.3,
    "word_chars / n_words": 2.0,
}


def _per_text(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
    return sums[ends[1:]] - sums[ends[:-1]]


def _distinct_in_texts(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal keys of the same text alike; how often each number comes."""
    _, number, count = np.unique(mix(keys + mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    return number, count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    white, symbol, upper = (np.isin(np.arange(256), list(x)) for x in (WHITE, SYMBOLS, range(65, 91)))
    for part in in_slices(batches):
        texts = part.column("text")
        data, ends = buffer(texts)
        found, lines = words(texts, fold=False), words(texts, b"\n", fold=False)
        n_words = np.diff(found.first)
        owner = np.repeat(np.arange(len(texts)), n_words)

        repeated = np.zeros(len(owner), bool)
        if len(owner) > 2:
            whole = np.flatnonzero(owner[:-2] == owner[2:])
            number, count = _distinct_in_texts(sequence_hash(found.key, 3)[whole], owner[whole])
            again = whole[count[number] > 1]
            for i in range(3):
                repeated[again + i] = True

        line_owner = np.repeat(np.arange(len(texts)), np.diff(lines.first))
        full = np.searchsorted(found.start, lines.start) < np.searchsorted(found.start, lines.stop)
        line_owner, keys = line_owner[full], lines.key[full]
        number, count = _distinct_in_texts(keys, line_owner)
        first = np.zeros(len(keys), bool)
        first[np.unique(number, return_index=True)[1]] = True
        per_line = lambda x: np.bincount(x, minlength=len(texts))
        columns = [
            n_words, _per_text(((data & 0xC0) != 0x80) & ~white[data], ends), _per_text(symbol[data], ends), _per_text(upper[data], ends),
            per_line(line_owner), per_line(line_owner[~first]), _per_text(repeated, found.first),
        ]
        yield pa.RecordBatch.from_arrays(
            [part.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(c, pa.int64()) for c in columns], ["doc_id", "lang", "source", *COUNTS]
        )


def _limits(sketch: Column, slack: float, reach: float) -> Column:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    room = F.greatest(F.lit(slack), reach * (high - low))
    return F.struct((low - room).alias("low"), (high + room).alias("high"))


def quality(docs: DataFrame, least_docs: int = 200, reach: float = 3.0) -> DataFrame:
    """Judge documents (``doc_id``, ``text``, ``lang``, ``source``) by counts over their whole texts.

    ``base_failed``: fewer than 50 words, or over half of them in three-word
    windows that the text repeats. The others are held against their group, one
    language in one source: a document is rejected if one of MEASURES is farther
    from the middle half of the group's documents than ``reach`` times its width.
    The quartiles come from quantile sketches, which merge: a group with fewer
    than ``least_docs`` documents takes those of its language, and that failing
    those of all. Returns ``doc_id``, the counts, ``base_failed`` and ``kept``.

    Null or empty texts have no words and fail. A null language or source is a
    group like others. Other columns are ignored.
    """
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    counted = docs.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string")).mapInArrow(_count, schema)
    counted = saved(
        counted.withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
    )
    names = [f"m{i}" for i in range(len(MEASURES))]
    passed = counted.where("not base_failed").select("lang", "source", *(F.expr(m).alias(c) for m, c in zip(MEASURES, names)))
    groups = passed.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in names))
    groups = saved(groups)
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(c).alias(c) for c in names)]
    limits = lambda by: F.struct(*(_limits(F.col(f"{by}.{c}"), slack, reach).alias(c) for c, slack in zip(names, MEASURES.values())))
    row = lambda name: F.struct("n", *names).alias(name)
    everything = groups.agg(*merged).select(row("whole"))
    languages = groups.groupBy(F.col("lang").alias("of")).agg(*merged).select("of", row("language"))
    chosen = (
        groups.select("lang", "source", row("own"))
        .join(languages, F.col("lang").eqNullSafe(F.col("of"))).crossJoin(F.broadcast(everything))
        .select(
            F.col("lang").alias("l"), F.col("source").alias("s"),
            F.when(F.col("own.n") >= least_docs, limits("own")).when(F.col("language.n") >= least_docs, limits("language")).otherwise(limits("whole")).alias("limits"),
        )
    )
    joined = counted.join(saved(chosen), F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    fits = [F.expr(f"try_divide({m.replace(' / ', ', ')})").between(F.col(f"limits.{c}.low"), F.col(f"limits.{c}.high")) for m, c in zip(MEASURES, names)]
    usual = fits[0]
    for fit in fits[1:]:
        usual &= fit
    return joined.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))

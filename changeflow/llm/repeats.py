"""Passages that several documents share, found by MinHash of paragraphs.

Line breaks don't tell where a copied passage begins, so paragraphs are cut by
content: one of 32 words starts at every five-word shingle whose hash is the least
among 18 in a row. A passage of 49 words or more thus has a paragraph that
begins at the same word wherever it is copied to, and a longer one has several.

The band key of a paragraph is that shingle with the minimum of another hash
function over all its shingles. Copies always collide; a passage that was edited,
but is still 80 % alike, has a try with each of its paragraphs. In each band,
different paragraphs are compared with one of them by their exact Jaccard
similarity, and those unlike it with all others, in blocks that fit a task. What
is linked makes a cluster: its first document keeps the passage and all others
lose it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.near_copies import few, in_blocks
from changeflow.llm.tables import saved
from changeflow.llm.words import in_slices, mix, sequence_hash, window_hash, words

SHINGLE, PARAGRAPH, STRIDE = 5, 32, 18
#: Paragraphs that a block of comparisons holds on either side.
BLOCK = 1024
_SPAN = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))


def _paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    inside = np.arange(PARAGRAPH - SHINGLE + 1)
    for part in in_slices(batches, most=4 << 20):
        found = words(part.column("text"))
        owner = np.repeat(np.arange(part.num_rows), np.diff(found.first))
        items = sequence_hash(found.key, SHINGLE)
        starts = np.zeros(0, np.int64)
        if len(owner) >= PARAGRAPH:
            rows = np.lib.stride_tricks.sliding_window_view(items[: len(owner) - PARAGRAPH + 1], min(STRIDE, len(owner) - PARAGRAPH + 1))
            starts = np.unique(rows.argmin(axis=1) + np.arange(len(rows)))
            whole = owner[starts] == owner[starts + PARAGRAPH - 1]
            again = (starts > 0) & (items[starts] == items[starts - 1])  # one word over and over
            starts = starts[whole & ~again]
        second = mix(items[starts[:, None] + inside] ^ np.uint64(SHINGLE)).min(axis=1) if len(starts) else items[:0]
        columns = [mix(items[starts] + mix(second)), window_hash(found.key, starts, PARAGRAPH)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(c.view(np.int64)) for c in columns), part.column("doc_id").take(pa.array(owner[starts])), pa.array((starts - found.first[owner[starts]]).astype(np.int32))],
            ["band", "content", "doc_id", "start"],
        )


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of the paragraphs that begin at ``starts``."""
    for part in in_slices(batches):
        found = words(part.column("text"))
        rows = [
            (content, np.unique(sequence_hash(found.key[first + start :][:PARAGRAPH], SHINGLE)).view(np.int64))
            for first, wanted in zip(found.first.tolist(), part.column("wanted").to_pylist()) for content, start in ((w["content"], w["start"]) for w in wanted)
        ]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["content", "shingles"])


def _alike(threshold: int):
    """Connect members and others that are alike but in different clusters: at most one pair for each of them."""

    def run(members: pa.Table, others: pa.Table) -> pa.Table:
        ids = np.concatenate([t.column("node").to_numpy() for t in (members, others)])
        cluster, label = members.column("component").to_numpy(), np.arange(len(ids))
        sets = members.column("shingles").combine_chunks()
        sizes, items = np.diff(sets.offsets.to_numpy()), sets.flatten().to_numpy()
        owner, order = np.repeat(np.arange(len(sizes)), sizes), np.argsort(items)
        items, owner = items[order], owner[order]
        rows = others.column("shingles").combine_chunks()
        cuts, wanted = np.cumsum([0, *np.diff(rows.offsets.to_numpy())]), rows.flatten().to_numpy()
        low, high = np.searchsorted(items, wanted), np.searchsorted(items, wanted, "right")
        for k, own in enumerate(others.column("component").to_pylist()):
            at = range(cuts[k], cuts[k + 1])
            both = np.bincount(np.concatenate([owner[low[i] : high[i]] for i in at]), minlength=len(sizes))
            near = np.flatnonzero((100 * both >= threshold * (sizes + len(at) - both)) & (cluster != own))
            if len(near):
                joined = np.unique(label[[*near, len(sizes) + k]])
                label[np.isin(label, joined)] = joined[0]
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return pa.table({"a": ids[moved], "b": ids[label[moved]]})

    return run


def _left_over(pairs: DataFrame, shingles: DataFrame, links: DataFrame, threshold: int) -> DataFrame:
    """Links between paragraphs of a band of which one at least is not in its lead's cluster."""
    # Where a lead has met a single other paragraph, no pair is left.
    crowded = pairs.groupBy("lead").count().where("count > 1").select("lead")
    members = pairs.join(crowded, "lead").select("lead", F.col("content").alias("node")).union(crowded.select("lead", "lead"))
    members = members.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = saved(members)
    main = members.where("node = lead").select("lead", F.col("component").alias("main"))
    mixed = members.join(main, "lead").where("component != main").select("lead").distinct()
    members = saved(members.join(mixed, "lead").join(main, "lead").join(shingles.withColumnRenamed("content", "node"), "node"))
    left, right = in_blocks(members.drop("main"), members.where("component != main").drop("main"), "lead", BLOCK)
    return left.groupBy("lead", "i", "j").cogroup(right.groupBy("lead", "i", "j")).applyInArrow(_alike(threshold), "a long, b long")


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, total = [], []
        for starts in batch.column("starts").to_pylist():
            own: list[dict] = []
            for start in sorted(starts):
                if own and start <= own[-1]["last"]:
                    own[-1]["last"] = start + PARAGRAPH
                else:
                    own.append({"first": start, "last": start + PARAGRAPH})
            spans.append(own)
            total.append(sum(s["last"] - s["first"] for s in own))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(spans, _SPAN), batch.column("copied_from")], ["doc_id", "n_words", "spans", "copied_from"])


def repeated_passages(docs: DataFrame, threshold: int = 80) -> DataFrame:
    """Find what documents (``doc_id`` long and unique, ``text``) share with earlier
    ones, that is with lower ids.

    Returns a row for each document that has such passages: ``doc_id``, ``n_words``
    (words in them), ``spans`` (``first`` word and the one after the ``last``,
    counted from 0) and ``copied_from`` (ids of the documents that keep them).
    Repeats within a document don't count, nor do passages of fewer than 32 words;
    from 49 on every exact copy is found. At either end of a passage up to
    17 words may be left out. Words are what white space separates, with A-Z
    in lower case. Null and empty texts have none. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    found = saved(docs.mapInArrow(_paragraphs, "band long, content long, doc_id long, start int"), "paragraphs")
    # Written first, so that the join has a shuffle of its own, which adaptive execution splits where a band is very common.
    shared = saved(found.groupBy("band").agg(
        F.min("content").alias("lead"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    ).where("low < high").select("band", "lead"))
    found = saved(found.join(shared, "band").select("content", "lead", "doc_id", "start"), "shared")

    pairs = saved(found.where("content != lead").select("content", "lead").distinct())
    needed = pairs.select("content").union(pairs.select("lead")).distinct()
    places = found.groupBy("content").agg(F.min("doc_id").alias("doc_id"), F.min_by("start", "doc_id").alias("start"))
    wanted = saved(places.join(needed, "content").groupBy("doc_id").agg(F.collect_list(F.struct("content", "start")).alias("wanted")))
    shingles = saved(docs.join(few(wanted), "doc_id").select("text", "wanted").mapInArrow(_cut_out, "content long, shingles array<long>"))
    both = F.size(F.array_intersect("shingles", "others"))
    links = saved(
        pairs.join(shingles, "content").join(shingles.toDF("lead", "others"), "lead")
        .where(100 * both >= threshold * (F.size("shingles") + F.size("others") - both))
        .select(F.col("content").alias("a"), F.col("lead").alias("b"))
    )
    links = links.union(_left_over(pairs, shingles, links, threshold))
    clusters = saved(components(links).withColumnRenamed("node", "content"))

    found = found.join(clusters, "content", "left").select("doc_id", "start", F.coalesce("component", "content").alias("cluster"))
    keepers = saved(found.groupBy("cluster").agg(F.min("doc_id").alias("keeper")))
    copies = found.join(keepers, "cluster").where("doc_id > keeper").groupBy("doc_id").agg(
        F.collect_set("start").alias("starts"), F.array_sort(F.collect_set("keeper")).alias("copied_from")
    )
    return copies.mapInArrow(_merge, "doc_id long, n_words long, spans array<struct<first: long, last: long>>, copied_from array<long>")


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Take the ``spans`` of ``repeats`` out of the texts. Other columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in in_slices(batches):
            found, texts = words(part.column("text")), part.column("text").to_pylist()
            base = 0
            for i, spans in enumerate(part.column("_spans").to_pylist()):
                raw = (texts[i] or "").encode()
                if spans:
                    kept, at, first = [], 0, found.first[i]
                    for span in spans:
                        kept.append(raw[at : found.start[first + span["first"]] - base])
                        at = found.stop[first + span["last"] - 1] - base
                    texts[i] = b"".join([*kept, raw[at:]]).decode()
                base += len(raw)
            yield part.drop_columns(["_spans"]).set_column(part.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))

    spans = repeats.select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    return docs.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id").mapInArrow(run, docs.schema)

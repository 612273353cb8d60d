"""Groups of nearly equal documents, by b-bit MinHash.

Two documents are linked if their sets of word shingles have a Jaccard
similarity of at least ``threshold`` (in percent); a group is what links connect.

1. Each document gets 256 minima of hash functions over its shingles. Six
   minima at a time make a band key, 42 in all: documents with a similarity of
   0.8 share no band once in 400,000 pairs. Only the two lowest bits of each
   minimum are kept besides, packed into 64 bytes.
2. Equal sets are one class, so exact copies cost one row.
3. In each band, every class meets one leader instead of all others: the first
   in a random order of all classes, so that a large group has few leaders. The
   share of equal packed bits, less what chance gives, estimates the similarity.
   Each class is checked on whole texts against the closest leader and against
   the first that is likely to be linked.
4. Where a band still holds classes of several groups, the ones outside the
   leader's group are compared with all members, packed bits first and then
   whole texts, in blocks that fit a task and return one row per class. So no
   link is lost, while a group of n copies costs about n comparisons and not n
   squared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import components
from changeflow.llm.tables import saved
from changeflow.llm.words import Words, in_slices, mix, sequence_hash, words
from changeflow.session import work_dir

MINIMA, ROWS = 256, 6
BANDS = MINIMA // ROWS
_SEEDS = mix(np.arange(1, 2 * MINIMA + 1, dtype=np.uint64))
_FLIP, _TIMES = (_SEEDS[:MINIMA] >> np.uint64(32)).astype(np.uint32), _SEEDS[MINIMA:].astype(np.uint32) | np.uint32(1)
#: Rows up to which a table of ids is sent to all tasks: about 24 MB.
BROADCAST_ROWS = 1_000_000
#: Classes, and texts, that a block of comparisons holds on either side.
SKETCH_BLOCK, TEXT_BLOCK = 1024, 128


def shingles(found: Words, i: int, n: int) -> np.ndarray:
    """The distinct runs of ``n`` words of text ``i``, hashed and sorted. A text
    of fewer words has one, the whole; without words it has none."""
    keys = found.key[found.first[i] : found.first[i + 1]]
    return np.unique(sequence_hash(keys, min(n, len(keys)))) if len(keys) else keys


def minima(items: np.ndarray) -> np.ndarray:
    """The least value of each hash function over ``items``, which aren't empty."""
    x, out = (items >> np.uint64(32)).astype(np.uint32)[:, None], None
    for at in range(0, len(x), 1024):
        least = ((x[at : at + 1024] ^ _FLIP) * _TIMES).min(axis=0)
        out = least if out is None else np.minimum(out, least)
    return out


def _sketches(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        numbers = np.arange(BANDS, dtype=np.uint64)
        for part in in_slices(batches):
            found = words(part.column("text"))
            sizes, sets, packed, bands = [], [], [], []
            for i in range(part.num_rows):
                items = shingles(found, i, n)
                sizes.append(len(items))
                sets.append(int(mix(items).sum(dtype=np.uint64).view(np.int64)))
                if not len(items):
                    packed.append(None)
                    bands.append(None)
                    continue
                least = minima(items)
                bits = np.packbits([least & 1, least >> 1 & 1], axis=1)
                packed.append(bits.view(np.int64).ravel())
                rows = least[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
                bands.append(mix((rows * powers).sum(axis=1) + numbers).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(packed, longs), pa.array(bands, longs)],
                ["doc_id", "n_shingles", "set_key", "packed", "bands"],
            )

    return run


def _same_bits(a: str, b: str) -> Column:
    """How many of the minima of two packed sketches agree in both bits."""
    half = MINIMA // 64
    differ = [F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]).bitwiseOR(F.col(a)[i + half].bitwiseXOR(F.col(b)[i + half]))) for i in range(half)]
    return F.lit(MINIMA) - sum(differ[1:], differ[0])


def same_bits_at(threshold: int, deviations: int = 0) -> int:
    """Minima that agree in both bits at a similarity of ``threshold`` percent,
    less some standard deviations. Unequal minima agree by chance once in four."""
    agree = threshold / 100 * 3 / 4 + 1 / 4
    return int(MINIMA * agree - deviations * (MINIMA * agree * (1 - agree)) ** 0.5)


def _linked(a: np.ndarray, b: np.ndarray, threshold: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= threshold * (len(a) + len(b) - both)


def few(ids: DataFrame) -> DataFrame:
    """Send a checkpointed table of ids to all tasks if it is small; else let it be shuffled."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def confirm(pairs: DataFrame, docs: DataFrame, n: int, threshold: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``: ids of ``docs``) that are linked, by their whole texts."""
    pairs = pairs.checkpoint()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_slices(in_slices([batch], "text_a"), "text_b"):
                left, right = words(part.column("text_a")), words(part.column("text_b"))
                good = [_linked(shingles(left, i, n), shingles(right, i, n), threshold) for i in range(part.num_rows)]
                yield part.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")).join(few(pairs), "a")
    leaders = pairs.select("b").distinct().checkpoint()
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")).join(few(leaders), "b")
    return left.join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _blocks(size: Column, most: int) -> Column:
    return F.ceil(size / F.lit(most)).cast("int")


def in_blocks(members: DataFrame, others: DataFrame, key: str, most: int) -> tuple[DataFrame, DataFrame]:
    """Number both sides' rows with blocks ``i`` (members) and ``j`` (others) of
    about ``most`` rows, and repeat each row for every block of the other side."""
    sizes = members.groupBy(key).agg(_blocks(F.count("*"), most).alias("ni")).join(
        others.groupBy(key).agg(_blocks(F.count("*"), most).alias("nj")), key
    )
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = members.join(sizes, key).withColumn("i", own("ni")).withColumn("j", every("nj"))
    right = others.join(sizes, key).withColumn("j", own("nj")).withColumn("i", every("ni"))
    # toDF gives the columns identities of their own, which cogroup needs.
    return tuple(side.drop("ni", "nj").toDF(*(c for c in side.columns if c not in ("ni", "nj"))) for side in (left, right))


def _same(members: pa.Table, others: pa.Table) -> Iterator[np.ndarray]:
    """For each of the others, how many minima agree in both bits with those of every member."""
    a, b = (t.column("packed").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).view(np.uint64) for t in (members, others))
    half = MINIMA // 64
    for x in b:
        apart = a ^ x
        yield MINIMA - np.bitwise_count(apart[:, :half] | apart[:, half:]).sum(axis=1, dtype=np.int64)


def _pairs(rows: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([r[0] for r in rows], pa.int64()), "b": pa.array([r[1] for r in rows], pa.int64())})


def _alike(least: int):
    """Connect members and others that look alike but are in different groups: at most one pair for each of them."""

    def run(members: pa.Table, others: pa.Table) -> pa.Table:
        ids = np.concatenate([t.column("node").to_numpy() for t in (members, others)])
        group, label = members.column("component").to_numpy(), np.arange(len(ids))
        for k, (own, same) in enumerate(zip(others.column("component").to_pylist(), _same(members, others)), len(group)):
            near = np.flatnonzero((same >= least) & (group != own))
            if len(near):
                joined = np.unique(label[[*near, k]])
                label[np.isin(label, joined)] = joined[0]
        moved = np.flatnonzero(label != np.arange(len(ids)))
        return _pairs(list(zip(ids[moved].tolist(), ids[label[moved]].tolist())))

    return run


def _links(n: int, threshold: int, least: int):
    """Link each of the others with one member of every group that it belongs with."""

    def run(members: pa.Table, others: pa.Table) -> pa.Table:
        sets = lambda t: [shingles(f, i, n) for f in [words(t.column("text").combine_chunks())] for i in range(t.num_rows)]
        own, ids, groups = sets(members), members.column("node").to_pylist(), members.column("component").to_pylist()
        found = []
        for node, group, x, same in zip(others.column("node").to_pylist(), others.column("component").to_pylist(), sets(others), _same(members, others)):
            done = {group}
            for k in np.flatnonzero(same >= least).tolist():
                if groups[k] not in done and _linked(x, own[k], threshold):
                    done.add(groups[k])
                    found.append((node, ids[k]))
        return _pairs(found)

    return run


def _labelled(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    return nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))


def near_copies(docs: DataFrame, n: int = 5, threshold: int = 80) -> DataFrame:
    """Group documents (``doc_id`` long and unique, ``text``) whose sets of
    ``n``-word shingles are at least ``threshold`` percent alike, directly or
    through others.

    Words are what white space separates, with A-Z in lower case. Returns
    ``doc_id``, ``n_shingles`` (size of the set) and ``component`` (the least
    ``doc_id`` of the group). A document with fewer than ``n`` words has one
    shingle, all of them. One without words or with a null text has none and
    stays alone. Other columns are ignored; an empty table gives an empty one.
    """
    work_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, set_key long, packed array<long>, bands array<long>"
    sketches = docs.mapInArrow(_sketches(n), schema).checkpoint()
    full = sketches.where("n_shingles > 0")
    classes = full.groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("node")).checkpoint()
    nodes = full.join(few(classes.select("node")), F.col("doc_id") == F.col("node"), "left_semi").select(
        F.col("doc_id").alias("node"), "packed", "bands"
    )

    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    # Written first, so that the join has a shuffle of its own, which adaptive execution splits where a band is very common.
    leaders = saved(in_bands.groupBy("band").agg(
        F.min_by("node", F.xxhash64("node")).alias("leader"), F.count("*").alias("size")
    ).where("size > 1").select("band", "leader"))
    members = in_bands.join(leaders, "band").checkpoint()
    packed = nodes.select("node", "packed")
    least = same_bits_at(threshold, deviations=6)
    near = (
        members.where("node != leader").select("node", "leader").distinct()
        .join(packed, "node")
        .join(packed.toDF("leader", "packed_leader"), "leader")
        .withColumn("same", _same_bits("packed", "packed_leader"))
        .where(F.col("same") >= least)
        .groupBy("node").agg(
            F.max_by("leader", F.struct("same", "leader")).alias("closest"),
            F.min_by("leader", F.when(F.col("same") >= same_bits_at(threshold), F.xxhash64("leader"))).alias("first"),
        )
        .select("node", F.explode(F.array_distinct(F.array("closest", F.coalesce("first", "closest")))).alias("leader"))
    )
    links = confirm(near.toDF("a", "b"), docs, n, threshold).checkpoint()
    groups = saved(components(links))

    # What is left: bands with several groups, in which not every pair has met.
    crowded = _labelled(members, groups)
    mixed = crowded.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.max(F.when(F.col("node") == F.col("leader"), F.col("component"))).alias("main"),
    ).where("low != high").select("band", "main")
    crowded = crowded.join(mixed, "band").join(packed, "node").select("band", "main", "node", "component", "packed").checkpoint()
    left, right = in_blocks(crowded.drop("main"), crowded.where("component != main").drop("main"), "band", SKETCH_BLOCK)
    alike = left.groupBy("band", "i", "j").cogroup(right.groupBy("band", "i", "j")).applyInArrow(_alike(least), "a long, b long")
    families = components(alike).withColumnRenamed("component", "family")
    families = _labelled(families, groups).join(packed, "node").checkpoint()
    main = families.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    others = families.join(main, "family").where("component != main").drop("main")
    left, right = (
        docs.toDF("node", "text").join(few(side.checkpoint()), "node").groupBy("family", "i", "j")
        for side in in_blocks(families, others, "family", TEXT_BLOCK)
    )
    more = left.cogroup(right).applyInArrow(_links(n, threshold, least), "a long, b long")
    groups = components(links.union(more))
    classes = _labelled(classes, groups)
    return sketches.select("doc_id", "n_shingles", "set_key").join(classes, ["set_key", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")
    )

"""Token ids in binary files, with constant-time access by document key.

Documents are sorted by key and cut into shards. A shard is two files below one
folder: ``NAME.ids`` holds the ids of its documents one after another, as
little-endian unsigned integers of two bytes (four if the vocabulary needs
them), and ``NAME.index`` finds them. The index is a minimal perfect hash: as
many slots as documents, each with a 32-bit fingerprint, so that a key costs two
array reads and an unknown key is noticed but once in four billion times.
"""

from __future__ import annotations

import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.tables import saved
from changeflow.llm.word_ids import Learned, WordIds
from changeflow.llm.words import WHITE, buffer, in_slices, mix
from changeflow.session import new_folder

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MANIFEST = "shard string, first_id long, n_docs long, n_tokens long"


class Encoder:
    """Encodes texts, looking repeated words up instead of encoding them again.

    A byte-level tokenizer that leaves texts as they are never joins what stands
    before white space with the white space. So a word with the white space
    before it has the same ids in any text. Texts with white space beyond ASCII,
    and all texts of other tokenizers, are encoded whole.

    ``plain`` takes the names of special tokens inside texts for ordinary text.
    """

    _OTHER_SPACE = "[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

    def __init__(self, path: str, plain: bool = False):
        from tokenizers import Tokenizer

        self.machine = Tokenizer.from_file(path)
        self.machine.encode_special_tokens = plain
        plan = json.loads(self.machine.to_str())
        first = plan["pre_tokenizer"] or {}
        self.by_word = (
            not plan["normalizer"] and first.get("type") == "ByteLevel" and not first["add_prefix_space"] and first.get("use_regex", True)
            and not any(re.search(r"\s", token["content"]) or token["lstrip"] or token["rstrip"] for token in plan["added_tokens"])
        )
        # Byte-level tokens are written with one character for each byte.
        self.sizes = np.array([len(self.machine.id_to_token(i) or "") for i in range(self.machine.get_vocab_size())])
        self.odd = re.compile(self._OTHER_SPACE)
        self.words = WordIds(self._learn, WHITE)

    def whole(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, straight from the tokenizer."""
        return [np.array(found.ids, np.uint32) for found in self.machine.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[bytes]) -> Learned:
        """Encode words, a thousand in a row where white space keeps them apart."""
        texts = [word.decode() for word in new]
        apart = np.array([text[0] in " \t\n\v\f\r" and text[-1] not in " \t\n\v\f\r" and not self.odd.search(text) for text in texts])
        rows, rest = np.flatnonzero(apart), np.flatnonzero(~apart)
        found = self.whole(["".join([texts[i] for i in rows[at : at + 1000]]) for at in range(0, len(rows), 1000)])
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        ends = np.cumsum([len(new[i]) for i in rows], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        alone = self.whole([texts[i] for i in rest])
        sizes = np.concatenate([np.diff(cuts, prepend=0), [len(found) for found in alone]]).astype(np.int64)
        return np.concatenate([rows, rest]), sizes, np.concatenate([ids, *alone])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each begin and end."""
        data, ends = buffer(texts)
        if self.by_word:
            odd = pc.fill_null(pc.match_substring_regex(texts, self._OTHER_SPACE), False)
            return self.words(data, ends, odd.to_numpy(zero_copy_only=False))
        found = self.whole([text or "" for text in texts.to_pylist()])
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])


@lru_cache(maxsize=1)
def encoder(path: str, plain: bool = False) -> Encoder:
    """One for each Python worker, which keeps what it learned in earlier tasks."""
    return Encoder(path, plain)


def _slot(keys: np.ndarray, seed: np.ndarray | int, n: int) -> np.ndarray:
    return (mix(keys + np.asarray(seed, np.uint64) * _STEP) % np.uint64(n)).astype(np.int64)


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by which ``n`` distinct keys fall into ``n`` slots without collision,
    and which key is in which slot. Keys are put in small buckets; the fullest
    buckets come first and try seeds until all their keys find free slots. A
    bucket with one key takes any free slot, noted as a negative number."""
    n = len(keys)
    seeds, holds = np.zeros(n // 3 + 1, np.int64), np.full(n, -1, np.int64)
    bucket = _slot(keys, 0, len(seeds))
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(len(seeds) + 1))
    sizes = np.diff(edges)
    for b in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        own, seed = order[edges[b] : edges[b + 1]], 1
        while True:
            tries = np.sort(_slot(keys[own], np.arange(seed, seed + 16)[:, None], n), axis=1)
            good = (holds[tries] < 0).all(axis=1) & (np.diff(tries, axis=1) > 0).all(axis=1)
            if good.any():
                seeds[b] = seed + int(good.argmax())
                holds[_slot(keys[own], seeds[b], n)] = own
                break
            seed += 16
    alone, free = np.flatnonzero(sizes == 1), np.flatnonzero(holds < 0)
    seeds[alone] = -1 - free
    holds[free] = order[edges[alone]]
    return seeds, holds


class Shard:
    """One shard, opened for reading by key."""

    def __init__(self, path: str):
        self.files, path = FileSystem.from_uri(path)
        with self.files.open_input_file(f"{path}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        self.seeds, self.prints, self.starts, self.sizes = (index[k] for k in ("seeds", "prints", "starts", "sizes"))
        self.keys, self.type, self.ids = index["keys"], index["type"].dtype, f"{path}.ids"

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key (int64), or -1."""
        keys = keys.view(np.uint64)
        seed = self.seeds[_slot(keys, 0, len(self.seeds))]
        slot = np.where(seed < 0, -1 - seed, _slot(keys, np.maximum(seed, 0), len(self.prints)))
        return np.where(self.prints[slot] == _print(keys), slot, -1)

    def read(self, slots: np.ndarray) -> Iterator[np.ndarray]:
        """The ids of the documents in these slots."""
        with self.files.open_input_file(self.ids) as file:
            for slot in slots:
                file.seek(int(self.starts[slot]) * self.type.itemsize)
                yield np.frombuffer(file.read(int(self.sizes[slot]) * self.type.itemsize), self.type)


def _print(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ _STEP) >> np.uint64(32)).astype(np.uint32)


def _write(folder: str, path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A repeated task writes files of its own; only those of the one that counts get into the list of shards.
        name, keys, sizes, encode = f"{folder}/{uuid.uuid4().hex}", [], [], encoder(path)
        files, target = FileSystem.from_uri(name)
        files.create_dir(target.rpartition("/")[0])
        kind = np.dtype("<u2" if encode.machine.get_vocab_size() <= 1 << 16 else "<u4")
        with files.open_output_stream(f"{target}.ids") as out:
            for part in in_slices(batches, most=1 << 20):
                found, first = encode(part.column("text"))
                out.write(np.insert(found.astype(kind), first[1:], end).tobytes())
                sizes += (np.diff(first) + 1).tolist()
                keys += part.column("doc_id").to_pylist()
        if keys:
            keys, sizes = np.array(keys, np.int64), np.array(sizes, np.int64)
            starts = np.cumsum(sizes) - sizes
            distinct, first = np.unique(keys, return_index=True)
            seeds, holds = perfect_hash(distinct.view(np.uint64))
            index = io.BytesIO()
            np.savez(index, seeds=seeds, prints=_print(distinct.view(np.uint64))[holds], starts=starts[first][holds], sizes=sizes[first][holds], keys=distinct, type=np.zeros(0, kind))
            with files.open_output_stream(f"{target}.index") as out:
                out.write(index.getvalue())
            yield pa.RecordBatch.from_pylist([{"shard": name, "first_id": int(keys[0]), "n_docs": len(keys), "n_tokens": int(sizes.sum())}])

    return run


def write_tokens(docs: DataFrame, tokenizer_path: str, end: int, folder: str | None = None) -> DataFrame:
    """Encode whole texts (``doc_id`` long and unique, ``text``) and write them in
    ascending order of ``doc_id``, each followed by the id ``end``.

    ``folder`` must be one that all executors share; the default is a new one
    below ``spark.checkpoint.dir``. Returns the list of shards: ``shard`` (its
    path without ending), ``first_id``, ``n_docs``, ``n_tokens`` and ``start``
    (tokens in all shards before it). A null or empty text has only ``end``. Of
    a repeated ``doc_id`` the index finds one. No documents make no shard.
    """
    folder = folder or new_folder(docs.sparkSession, "tokens")
    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    shards = saved(ranged.mapInArrow(_write(folder, tokenizer_path, end), _MANIFEST))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_digests(shards: DataFrame) -> DataFrame:
    """Look every document up in its shard and read it back: ``doc_id``, ``start``
    (ids before it in all shards), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian four-byte integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("shard").to_pylist(), batch.column("start").to_pylist()):
                shard = Shard(path)
                for at in range(0, len(shard.keys), 10_000):
                    keys = shard.keys[at : at + 10_000]
                    slots = shard.find(keys)
                    sums = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in shard.read(slots)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(shard.starts[slots] + start), pa.array(shard.sizes[slots]), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # With a number given, Spark doesn't merge the few bytes that the list takes into one task.
    return shards.repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")

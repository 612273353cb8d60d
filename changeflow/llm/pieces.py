"""Encoding with a public SentencePiece model, over a lattice of pieces, and decoding.

The words that a batch has for the first time are encoded together: their
substrings, up to the longest piece, are joined by hash to the table of pieces,
and the matches are the edges of each word's lattice. A fold over the lattice
then picks the path. The public models are merge models: starting from single
characters, the two neighbours that make the best-ranked piece are joined until
no pair makes one. That gives the same ids as the sentencepiece library, whereas
the path with the highest sum of scores does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from changeflow.llm.word_ids import Learned, WordIds
from changeflow.llm.words import buffer, in_slices, mix

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.int32).max


@lru_cache(maxsize=1)
def model(path: str) -> Pieces:
    return Pieces(path)


class Pieces:
    """The table of pieces and the words encoded so far."""

    BLOCK = 1 << 16  #: characters whose lattice is held at once
    SHORT = 100  #: longer words go to the library, whose time doesn't grow with the square of the length

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = found = SentencePieceProcessor(model_file=path)
        texts = [found.id_to_piece(i) for i in range(found.get_piece_size())]
        self.raw = [b"" if found.is_control(i) else t.encode() for i, t in enumerate(texts)]
        self.bytes = {}
        for i, text in enumerate(texts):
            if found.is_byte(i):
                self.raw[i] = bytes([int(text[3:5], 16)])
                self.bytes[self.raw[i][0]] = i
        plain = [i for i in range(len(texts)) if not (found.is_control(i) or found.is_byte(i) or found.is_unknown(i))]
        self.longest = max(len(texts[i]) for i in plain)
        keys = np.concatenate([self._hashes(np.array([[ord(c) for c in texts[i]]], np.uint64))[len(texts[i]) - 1][0, :1] for i in plain])
        order = np.argsort(keys)
        # A better score comes first; so do lower ids, in the order of training.
        self.keys, self.ids = keys[order], np.array(plain, np.int32)[order]
        rank = np.full(len(texts), _NONE, np.int32)
        rank[sorted(plain, key=lambda i: (-found.get_score(i), i))] = np.arange(len(plain))
        self.rank = rank
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[keys >> np.uint64(44)] = True
        # Only characters inside longer pieces can be joined with others.
        joined = {c for i in plain if len(texts[i]) > 1 for c in texts[i]}
        alone = bytes(c for c in range(0x80) if chr(c) not in joined and c != 0x20)
        self.words = WordIds(self._learn, b" ", alone)

    def _hashes(self, codes: np.ndarray) -> list[np.ndarray]:
        """By length from 1 up, the hashes of the substrings from every character on."""
        out, last = [], np.zeros_like(codes)
        for size in range(1, min(codes.shape[1], getattr(self, "longest", 1 << 10)) + 1):
            last = last[:, : codes.shape[1] - size + 1] * _BASE + codes[:, size - 1 :] + np.uint64(1)
            out.append(mix(last))
        return out

    def lattice(self, codes: np.ndarray) -> np.ndarray:
        """The id of the piece from each character on, by length; -1 if there is none."""
        edges = np.full((*codes.shape, self.longest + 1), -1, np.int32)
        for size, keys in enumerate(self._hashes(codes), 1):
            row, column = np.nonzero(self.maybe[keys >> np.uint64(44)])
            wanted = keys[row, column]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            edges[row, column, size] = np.where(self.keys[at] == wanted, self.ids[at], -1)
        return edges

    def fold(self, edges: np.ndarray) -> np.ndarray:
        """Join neighbours by rank. Returns the length of the piece that begins at
        each character, 0 inside pieces."""
        n, width, _ = edges.shape
        sizes = np.ones((n, width), np.int64)
        rank = np.where(edges >= 0, self.rank[edges], _NONE)
        active, place = np.arange(n), np.arange(width)
        while len(active) and width > 1:
            own = sizes[active]
            follow = np.minimum(place + own, width - 1)
            both = own + np.take_along_axis(own, follow, 1)
            able = (own > 0) & (place + own < width) & (both <= self.longest)
            cost = np.where(able, rank[active[:, None], place, np.where(able, both, 0)], _NONE)
            best = cost.argmin(axis=1)
            row = np.arange(len(active))
            good = cost[row, best] < _NONE
            active, row, best = active[good], row[good], best[good]
            sizes[active, follow[row, best]] = 0
            sizes[active, best] = both[row, best]
        return sizes

    def _learn(self, new: list[bytes]) -> Learned:
        texts = [word.decode().replace(" ", SPACE) for word in new]
        lengths = np.array([len(text) for text in texts])
        order, sizes, out = [], [], []
        for length in np.unique(lengths[lengths <= self.SHORT]):
            group = np.flatnonzero(lengths == length)
            step = max(1, self.BLOCK // int(length))
            for part in np.split(group, range(step, len(group), step)):
                found, counts = self._path([texts[i] for i in part], int(length))
                order.append(part)
                sizes.append(counts)
                out.append(found)
        for i in np.flatnonzero(lengths > self.SHORT):
            # The library puts a space before a text; the line feed keeps it apart.
            found = self.library.encode("\n" + texts[i])[2:]
            order.append([i])
            sizes.append([len(found)])
            out.append(np.array(found, np.int32))
        return np.concatenate(order), np.concatenate(sizes), np.concatenate(out)

    def _path(self, words: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of equal length, in a row, and how many each has."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length)
        edges = self.lattice(codes.astype(np.uint64))
        sizes = self.fold(edges)
        row, start = np.nonzero(sizes)
        ids = edges[row, start, sizes[row, start]]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):  # characters without a piece are spelt in bytes
            spelt = [[self.bytes[b] for b in chr(codes[row[i], start[i]]).encode()] for i in unknown]
            more = np.array([len(x) - 1 for x in spelt])
            ids[unknown] = [x[0] for x in spelt]
            ids = np.insert(ids, np.repeat(unknown + 1, more), [b for x in spelt for b in x[1:]])
            row = np.insert(row, np.repeat(unknown + 1, more), np.repeat(row[unknown], more))
        return ids, np.bincount(row, minlength=len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where those of each begin and end."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        return self.words(*buffer(spaced))

    def encode(self, texts: list[str]) -> list[list[int]]:
        ids, first = self(pa.array(texts, pa.string()))
        return [ids[a:b].tolist() for a, b in zip(first, first[1:])]

    def decode(self, ids: list[int]) -> str:
        raw = self.raw
        text = b"".join([raw[i] for i in ids]).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text[:1] == " " else text


def encode(docs: DataFrame, path: str) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, by the SentencePiece merge
    model at ``path`` (a file that every executor has). All columns stay; a column
    named ``ids`` is replaced. A null or empty text has no ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for part in in_slices(batches, most=2 << 20):
            ids, first = pieces(part.column("text"))
            yield part.append_column("ids", pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32())))

    docs = docs.drop("ids")
    schema = StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))])
    return docs.mapInArrow(run, schema)


def decode(tokens: DataFrame, path: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for. It equals the encoded text,
    except that the model's own sign for a space comes back as a space. Null or no
    ids give an empty text; a column named ``decoded`` is replaced."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = model(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                yield part.append_column("decoded", pa.array([pieces.decode(ids or []) for ids in part.column("ids").to_pylist()], pa.string()))

    tokens = tokens.drop("decoded")
    schema = StructType([*tokens.schema, StructField("decoded", StringType())])
    return tokens.mapInArrow(run, schema)

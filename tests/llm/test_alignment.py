"""Aligned tokens against a walk over both sequences."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changeflow.llm.alignment import align


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _texts():
    """Made up of parts that both tokenizers cut in different places."""
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "a", "é", "12", "ing", "the", "中", "\r", "\0", "😀", "</s>", "<|endoftext|>", "ción", "\x85", "Ñja"]
    out = ["".join(rng.choices(parts, k=rng.randint(0, 45))) for _ in range(400)]
    return out + [out[1], None, "", " ", "the▁sign", "x" * 3000, "ab " * 20_000]


def _walk(text, byte_level, pieces):
    """Groups and links of one text."""
    if not text or "▁" in text:
        return [], []
    a = byte_level.encode(" " + text, add_special_tokens=False).ids
    b = pieces.encode(text)
    a_sizes = [len(byte_level.id_to_token(i)) for i in a]
    b_sizes = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
    groups, links, i, j = [([a[0]], [b[0]])], [(a[0], b[0])], 0, 0
    a_end, b_end = a_sizes[0], b_sizes[0]
    while (i, j) != (len(a) - 1, len(b) - 1):
        step_a, step_b = a_end <= b_end, b_end <= a_end
        if step_a and step_b:
            groups.append(([], []))
        if step_a:
            i += 1
            a_end += a_sizes[i]
            groups[-1][0].append(a[i])
        if step_b:
            j += 1
            b_end += b_sizes[j]
            groups[-1][1].append(b[j])
        links.append((a[i], b[j]))
    return groups, links


def test_alignment_equals_a_walk(spark, paths):
    byte_level, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    walked = [_walk(text, byte_level, pieces) for text in _texts()]
    counts = Counter(link for _, links in walked for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(_texts())], "doc_id long, text string, slice int, pair int").repartition(3)
    found = {r.doc_id: r for r in align(docs, *paths).collect()}
    assert len(found) == len(walked)
    for i, (groups, links) in enumerate(walked):
        write = lambda ids: ",".join(map(str, ids))
        digest = hashlib.sha256(";".join(f"{write(a)}|{write(b)}" for a, b in groups).encode()).hexdigest() if groups else ""
        sizes = [sum(len(g[k]) for g in groups) for k in (0, 1)]
        sums = [sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)]
        assert tuple(found[i]) == (i, *sizes, len(groups), len(links), *sums, digest)


def test_no_tokens(spark, paths):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [tuple(r)[1:] for r in align(docs, *paths).collect()] == [(0,) * 6 + ("",)] * 3
    assert align(docs.limit(0), *paths).count() == 0

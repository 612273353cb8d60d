"""Filters in all orders against a plain count of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from changeflow.llm.filter_audit import Trie, audit_filters

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _rows():
    """Made-up texts: few words, repeats, capitals, symbols, copies, common openings and odd rows."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choices("abcdeé中", k=rng.randint(2, 6)))
    opening = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(rng.choice([5, 199, 200, 400]))) for _ in range(40)]
    texts += [f"{opening} {i} " + "x y " * rng.randint(0, 150) for i in range(40)] + [opening, opening[:100]]
    texts += [t.upper() if rng.random() < 0.5 else t + " #" for t in texts[:20]] + rng.choices(texts, k=60) + [texts[0]] * 80
    texts += [None, "", None, " ", "X" * 50_000]
    rng.shuffle(texts)
    return [(i, t, rng.choice(["en", "de", None])) for i, t in enumerate(texts)]


def _expected(rows, labels):
    seen, parts = set(), defaultdict(list)
    for number, text, part in rows:
        text = text or ""
        found = WORD.findall(text)
        tests = [len(found) < 200, 100 * len(set(found)) < 50 * len(found), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search(r"[#$%&*|]", text), text in seen]
        seen.add(text)
        parts[part or ""].append(("".join(f for f, t in zip("ABCDE", tests) if t), *labels.get(number, (0, 0))))
    out = {}
    for part, docs in parts.items():
        total, own = Counter(), {}
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if name in d[0]], [d for d in left if name not in d[0]]
                failing = [d for d in docs if name in d[0]]
                own[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(d[0] == name for d in docs), sum(d[1] for d in gone), sum(d[2] for d in gone)]
                total[name] += len(gone)
        out |= {key: (*sums, total[key[1][key[2] - 1]]) for key, sums in own.items()}
    return out


def test_audit_equals_plain_counts(spark):
    rows = _rows()
    labels = {i: (i % 2, int(i % 5 == 0)) for i in range(0, len(rows), 3)}
    docs = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, part string, failed int, least int").repartition(5)
    known = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(0, *labels[0]), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, known).collect()} == _expected(rows, labels)


def test_no_documents_and_no_ids(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = [(None, "x", "a"), (None, "x", "a"), (3, "x", "a"), (3, "x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    assert audit_filters(docs.limit(0), labels).count() == 0
    first = audit_filters(docs, labels).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in first] == [(2, 2)]


def test_trie_keeps_the_least_id():
    trie, texts = Trie(), [b"", b"ab", b"abc", b"abd", b"a", b"ab", b"b", b"", b"abcdef", b"abcxef"]
    ends = [trie.insert(text, 100 - i) for i, text in enumerate(texts)]
    assert [end.least for end in ends] == [93, 95, 98, 97, 96, 95, 94, 93, 92, 91]

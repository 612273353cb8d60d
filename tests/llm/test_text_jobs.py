"""The text jobs against plain statements of their rules, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from changeflow.llm import jobs, language_model, repeats
from changeflow.llm.chat import link_tool_calls
from changeflow.llm.components import components
from changeflow.llm.contamination import contamination
from changeflow.llm.language_model import score_texts
from changeflow.llm.near_copies import near_copies
from changeflow.llm.pieces import Pieces
from changeflow.llm.quality import quality
from changeflow.llm.repeats import repeated_passages, without_repeats
from changeflow.llm.token_files import Encoder, perfect_hash, read_digests, write_tokens
from changeflow.llm.toxicity import Model, fit, severity
from changeflow.llm.url_rules import judge_urls

UP = {65 + i: 97 + i for i in range(26)}
WHITE = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, band string, key string, node string, start string"


def _words(text):
    return WHITE.findall((text or "").translate(UP))


def _texts():
    """Invented words: unrelated texts, copies with edits, a shared passage and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéß中") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    out, passage = [], some(60)
    for _ in range(25):
        out.append(" ".join(some(rng.randint(40, 200))))
    base = some(150)
    for edits in range(25):
        copy = list(base)
        for _ in range(edits // 2):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        out.append(" ".join(copy))
    for _ in range(4):
        out.append(" ".join(some(30)) + ".\n" + " ".join(some(9) + passage + some(11)))
    return out + [None, "", " \n\t ", "one", "one", "One  two", "the " * 300, "x" * 5000, "a\nb\na\n\n \na", " ".join(some(20000)), out[0], out[0].upper() + " !"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", "s", 0, "x", "x", "x", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_components(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1300)] + [(5, 5), (None, 3), (9, 8), (8, 9)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100}
    assert {found[i] for i in range(1000, 1300)} == {7}
    assert found[9] == 8 and not {5, 3} & found.keys()


def test_near_copies(docs, empty):
    sets = {i: {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if (w := _words(t)) else set() for i, t in enumerate(_texts())}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    found = near_copies(docs, n=2).collect()
    assert {r.doc_id: r.component for r in found} == group and len(found) == len(group)
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert near_copies(empty).count() == 0


def test_repeated_passages(docs, empty):
    texts, found = _texts(), repeated_passages(docs)
    rows, runs, must = {r.doc_id: r for r in found.collect()}, {}, set()
    for i, text in enumerate(texts):
        w = _words(text)
        own = {tuple(w[k : k + 49]) for k in range(len(w) - 48)}
        must |= {i for run in own if run in runs}
        runs.update((run, i) for run in own if run not in runs)
    junk = {i for i, t in enumerate(texts) if len(set(_words(t))) == 1}
    assert must - junk <= rows.keys() and not rows.keys() & set(range(25))
    left = {r.doc_id: r for r in without_repeats(docs, found).collect()}
    assert len(left) == len(texts)
    for i, text in enumerate(texts):
        if i not in rows:
            assert left[i].text == text
        else:
            assert len(_words(left[i].text)) <= len(_words(text)) - rows[i].n_words + 1
    assert repeated_passages(empty).count() == 0


def test_paragraphs_unlike_the_lead_meet(spark):
    # Made-up shingles: 1 leads the band and is like 2 only; 3 and 4 are alike, 5 is like 2, 6 like none.
    sets = {1: range(0, 28), 2: range(3, 31), 3: range(100, 128), 4: range(102, 130), 5: range(6, 34), 6: range(200, 228)}
    shingles = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "content long, shingles array<long>")
    pairs = spark.createDataFrame([(k, 1) for k in sets if k != 1], "content long, lead long")
    links = spark.createDataFrame([(2, 1)], "a long, b long")
    found = components(links.union(repeats._left_over(pairs, shingles, links, 80))).collect()
    assert {r.node: r.component for r in found} == {1: 1, 2: 1, 5: 1, 3: 3, 4: 3}


def test_contamination(spark, docs, empty):
    texts = _texts()
    items = [(1, " ".join(_words(texts[3])[5:40])), (2, "one"), (2, "one"), (None, "two"), (3, None), (4, "..."), (10, "ONE, two!")]
    found = {r.doc_id: r for r in contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[3].n_hit, found[3].items) == (35, [1])
    text = texts[3]
    assert [_words(text[s.start : s.stop]) for s in found[3].spans] == [_words(text)[5:40]]
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in (54, 57, 59)] == [(0, 0, []), (1, 1, [2]), (2, 2, [2, 10])]
    assert contamination(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_quality_counts(docs, empty):
    found = {r.doc_id: r for r in quality(docs).collect()}
    for i, text in enumerate(_texts()):
        words = WHITE.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WHITE.search(line)]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 100 * len(again) > 50 * len(words)) and not (row.base_failed and row.kept)
    assert quality(empty).count() == 0


def test_language_model_adds_up(spark, docs, empty):
    texts = ["a b a c", "b a b", None, "a"]
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    ask = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "c", "never seen", None])], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(ask, train).collect()}
    counts = Counter(w for t in texts for w in [*_words(t), None])
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(["a", "b", "c", "never seen", None]):
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in [*_words(text), None])
        assert found[i].base_score == pytest.approx(want) and found[i].score < 0
    assert found[3].n_known == 1 and found[0].train_tokens == total
    assert score_texts(docs, empty).where("score is null").count() == 0
    assert score_texts(empty, docs).count() == 0


@pytest.mark.parametrize("frequent", [1_000_000, 50])
def test_every_word_has_its_own_contexts(spark, docs, monkeypatch, frequent):
    """Also words that aren't among the frequent ones, which all tasks know."""
    monkeypatch.setattr(language_model, "FREQUENT", frequent)
    monkeypatch.setattr(language_model, "PART_PAIRS", 10_000)
    tokens = lambda text: [None, *_words(text), None]
    pairs = Counter(p for t in _texts() for p in zip(tokens(t), tokens(t)[1:]))
    counts, after = Counter(), defaultdict(dict)
    for (before, now), n in pairs.items():
        counts[now] += n
        after[before][now] = n
    times = Counter(pairs.values())
    discounts = language_model.good_turing(np.array([times[r] for r in range(8)], float))
    single = lambda w: (counts[w] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))

    @cache
    def chances(before):
        seen = {w: n * (discounts[n] if n <= 5 else 1) / counts[before] for w, n in after[before].items()}
        rest = 1 - sum(seen.values()) if before in counts else 1
        if rest <= 0:
            rest = 1 / (counts[before] + 1)
            seen = {w: p * (1 - rest) for w, p in seen.items()}
        return seen, rest / (1 - sum(map(single, seen)))

    def chance(before, now):
        seen, weight = chances(before)
        return seen[now] if now in seen else weight * single(now)

    for before in [None, "the", "one", "unknown", *list(counts)[::100]]:
        assert sum(chance(before, w) for w in [*counts, "unknown"]) == pytest.approx(1)
    asked = [*_texts(), "unknown", "one unknown the", " ".join(w for w in list(counts)[::-1] if w)]
    found = score_texts(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), docs).collect()
    assert len(found) == len(asked)
    for r in found:
        w = tokens(asked[r.doc_id])
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip(w, w[1:])))
        assert r.n_known == sum(x in counts for x in w[1:])


def test_answers_come_back_once_for_each_text(spark, docs, monkeypatch):
    """However many partitions the pairs lie in. Words that came once need no join to be counted."""
    steps, saved = [], language_model.saved
    monkeypatch.setattr(language_model, "saved", lambda df, *name: steps.append((df, saved(df, *name))) or steps[-1][1])
    monkeypatch.setattr(language_model, "PART_PAIRS", 500)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    once = [(i, " ".join(f"w{i}x{k}" for k in range(100))) for i in range(30)]
    rows = spark.createDataFrame(once, "doc_id long, text string")
    assert score_texts(rows, rows).where("score < 0 and n_known = 101").count() == len(once)
    assert not any("Join" in df._jdf.queryExecution().optimizedPlan().toString() for df, _ in steps)
    assert steps[-1][1].select("doc_id").count() == len(once)


def test_rare_words_add_no_rows(spark, monkeypatch):
    """Texts of words that came twice, and so aren't frequent, get one answer each too."""
    steps, saved = [], language_model.saved
    monkeypatch.setattr(language_model, "saved", lambda df, *name: steps.append(saved(df, *name)) or steps[-1])
    monkeypatch.setattr(language_model, "PART_PAIRS", 500)
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    twice = [(i, " ".join(f"w{i // 2}x{k}" for k in range(100))) for i in range(60)]
    rows = spark.createDataFrame(twice, "doc_id long, text string")
    assert score_texts(rows, rows).where("score < 0 and n_known = 101").count() == len(twice)
    answers = [df for df in steps if "doc_id" in df.columns]
    assert answers[-1].count() == len(twice)


def test_pieces_equal_the_library():
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng, parts = random.Random(3), [" ", "  ", "\n", "a", "é", "12", "ing", "the", "中", "\r", "\0", "😀", "</s>", "ﬁ", "▁"]
    texts = [t or "" for t in _texts()] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    pieces = Pieces(path)
    ids = pieces.encode(texts)
    assert ids == SentencePieceProcessor(model_file=path).encode(texts)
    assert [pieces.decode(i) for i in ids] == [t.replace("▁", " ") for t in texts]


def test_token_files(docs, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in read_digests(write_tokens(docs, path, end=2)).collect()}
    for i, text in enumerate(_texts()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert read_digests(write_tokens(empty, path, end=2)).count() == 0


@pytest.mark.parametrize("plain", [False, True])
def test_encoder_equals_the_library(plain):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    library.encode_special_tokens = plain
    parts = [" ", "  ", "\n", "\t", "a", "é", "12", "ing", "the", "中", "\r", "\0", "😀", "\xa0", "\x1c", "<|endoftext|>", "'s"]
    texts = [t or "" for t in _texts()] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    encode, want = Encoder(path, plain), [found.ids for found in library.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):  # the second time words are remembered
        ids, first = encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == want


@pytest.mark.parametrize("n", [1, 2, 10, 3000])
def test_perfect_hash_fills_every_slot(n):
    keys = np.arange(n, dtype=np.uint64) * np.uint64(50)
    assert sorted(perfect_hash(keys)[1]) == list(range(n))


def test_severity_learns_grades(spark):
    rng = random.Random(5)
    rows = []
    for i in range(900):  # made-up texts: 'bad' words stand for insults
        grade = rng.choice([0, 0, 0, 1, 2])
        rows.append((i, " ".join(rng.choices([f"w{k}" for k in range(80)], k=30) + ["bad", "worse"][:grade]), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit(docs.select("doc_id", "text"), docs.where("doc_id % 4 != 1").select("doc_id", "grade"))
    assert isinstance(model, Model) and (np.diff(model.thresholds) > 0).all()
    held_out = severity(docs, model).join(docs.select("doc_id", F.col("grade").alias("is")), "doc_id").where("doc_id % 4 = 1")
    means = dict(held_out.groupBy("is").agg(F.avg("severity")).collect())
    assert means[0] + 0.4 < means[1] < means[2] - 0.4
    assert severity(spark.createDataFrame([(1, None)], "doc_id long, text string"), model).count() == 1


def test_url_rules(spark):
    link = '<head><link rel="canonical" href="https://good.org/x"></head>'
    pages = [(1, "http://A.B.org/es/1?q", None), (2, "http://www.c.net/de/1/", link), (3, "https://c.net/de/1", None), (4, None, ""), (5, "no scheme", ""), (6, "http://bad.com/p", None), (7, "http://m.net/", '<link href=http://bad.com/p rel=canonical>')]
    rules = [("allow", "org", "/"), ("block", "b.org", "/es/"), ("block", "bad.com", "/")]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(pages + [(8, "http://good.org/x", "")], "page_id long, url string, html string"), rules).collect()}
    assert found[1] == ("a.b.org", "/es/1", "b.org/es/", "block")
    assert [found[i][3] for i in (2, 3, 4, 5, 6, 7)] == ["allow", "allow", "allow", "allow", "block", "block"]
    assert found[4][:3] == ("", "", None)


def test_relative_links_connect_pages(spark):
    link = '<head>{}<link rel="canonical" href="{}"></head>'
    to = ["/no/page", "../no/page?ref=a", "//x.com/no/page", "./../../../no/./page", "https://x.com/a/../no/page"]
    pages = [(0, "http://x.com/no/page", "")] + [(i, f"http://x.com/a/{i}", link.format("", t)) for i, t in enumerate(to, 1)]
    pages += [(10, "http://y.com/b", link.format('<base href="//x.com/no/">', "page")), (11, "http://x.com/a/c", '<meta http-equiv="refresh" content="0; url=/no/page">')]
    pages += [(20, "http://x.com/other", link.format("", "mailto:no/page")), (21, "http://x.com/more", link.format("", "#no/page")), (22, "http://z.com/a", link.format("", "/no/page"))]
    found = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), [("block", "x.com", "/no/")])
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {*range(len(to) + 1), 10, 11}


def test_tool_calls(spark):
    # Made-up turns: call 'a' uses the result of 'b', which is made later.
    schema = "conv_id long, turn long, role string, text string, call struct<id: string, name: string, arguments: string, uses: array<string>>, call_id string"
    rows = [
        (1, 0, "user", "hi", None, None), (1, 1, "assistant", None, ("a", "find", '{"n": 2, "at": "x"}', ["b"]), None),
        (1, 2, "assistant", None, ("b", "find", '{"at": 5, "z": 1}', None), None), (1, 3, "tool", "B", None, "b"), (1, 4, "tool", "A", None, "a"),
        (2, 0, "tool", None, None, "lost"), (2, 1, "assistant", None, ("c", "other", "{", []), None), (None, None, None, None, None, None),
    ]
    found = link_tool_calls(spark.createDataFrame(rows, schema), {"find": {"at": "string", "n": "integer?"}}).orderBy("conv_id", "place").collect()
    assert [r.place.own_turn for r in found if r.conv_id == 1] == [0, 2, 3, 1, 4]
    assert found[4].message == '{"call":{"arguments":{"at":"x","n":2},"id":"a","name":"find"},"role":"assistant"}'
    assert found[2].problems == ["not string: at", "unknown: z"] and found[6].problems == ["no call"]
    assert found[7].problems == ["no result", "arguments aren't an object"] and len(found) == len(rows)


def test_calls_in_long_chains_and_circles(spark):
    # Made-up calls: each uses the next one's result, in conversation 2 the last one the first's.
    schema = "conv_id long, turn long, role string, text string, call struct<id: string, name: string, arguments: string, uses: array<string>>, call_id string"
    chain = lambda conv, n, last: [(conv, i, "assistant", None, (f"c{i}", "find", "{}", [f"c{i + 1}"] if i < n else last), None) for i in range(n + 1)]
    rows = chain(1, 23, []) + chain(2, 3, ["c0"]) + [(2, 9, "assistant", None, ("x", "find", "{}", ["c0"]), None)]
    found = link_tool_calls(spark.createDataFrame(rows, schema), {"find": {}}).orderBy("conv_id", "place").collect()
    assert [r.place.own_turn for r in found if r.conv_id == 1] == list(range(23, -1, -1))
    circles = {(r.conv_id, r.place.call) for r in found if "circle" in r.problems}
    assert circles and {conv for conv, _ in circles} == {2} and (2, "x") not in circles
    assert link_tool_calls(spark.createDataFrame([], schema), {"find": {}}).isEmpty()


def test_null_urls_connect_nothing(spark):
    # Made-up pages: two without a URL name addresses of two sites as theirs.
    link = lambda url: f'<link rel="canonical" href="{url}">'
    rows = [(1, None, link("http://bad.com/")), (2, None, link("http://good.net/")), (3, "http://bad.com/", ""), (4, "http://good.net/", "")]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "bad.com", "/")])
    assert {r.page_id: r.verdict for r in found.collect()} == {1: "allow", 2: "allow", 3: "block", 4: "allow"}


def test_jobs_over_odd_tables(spark, odd):
    n = spark.read.parquet(f"{odd}/documents.parquet").count()
    rows = jobs.contaminated_documents(spark, odd).collect()
    assert len(rows) == n and {r.items_sha256 for r in rows if not r.n_items} == {hashlib.sha256(b"").hexdigest()}
    assert jobs.piece_ids(spark, odd).where("decodes").count() == n
    assert 0 < corpus_pipeline.run(spark, odd).count() < n

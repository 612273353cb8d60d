"""Languages on held-out and mixed texts of invented words."""

from __future__ import annotations

import random

import pytest

from changeflow.llm.languages import languages, learn

PARTS = {"aa": "ka lo mi nu ta re".split(), "bb": "sch rü ang ost ein zu".split(), "cc": "ción ña ue llo es qui".split(), "日": "日 本 語 の は を".split()}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(_text(rng, lang, 80), lang) for lang in PARTS for _ in range(30)] + [(None, "aa"), ("nobody says", None), ("", "bb")]
    return learn(spark.createDataFrame(rows, "text string, lang string"))


def test_mixtures_are_found(spark, model):
    rng = random.Random(2)
    single = [(_text(rng, lang, rng.choice([3, 40, 300])), {lang: 1.0}) for lang in PARTS for _ in range(20)]
    mixed = [(_text(rng, a, 60) + "\n" + _text(rng, b, 30), {a: 2 / 3, b: 1 / 3}) for a in PARTS for b in PARTS if a != b]
    texts = single + mixed
    docs = spark.createDataFrame([(i, t, "x", 0) for i, (t, _) in enumerate(texts)], "doc_id long, text string, languages string, share int")
    for row in languages(docs, model).collect():
        found, want = {x.lang: x.share for x in row.languages}, texts[row.doc_id][1]
        assert found.keys() == want.keys() and row.languages[0].lang == max(want, key=want.get) and row.share == 0
        assert all(found[lang] == pytest.approx(share, abs=0.07) for lang, share in want.items())


def test_odd_texts(spark, model):
    texts = [None, "", "12 - 3", "KALO", "ka " * 100_000, "ka"]
    found = {r.doc_id: r.languages for r in languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert [len(found[i]) for i in range(6)] == [0, 0, 0, 1, 1, 1] and {found[i][0].lang for i in (3, 4, 5)} == {"aa"}
    nothing = spark.createDataFrame([], "text string, lang string")
    assert languages(nothing, model).count() == 0 and learn(nothing).names == []
    assert languages(spark.createDataFrame([("ka",)], "text string"), learn(nothing)).first().languages == []

"""Languages of documents. All texts are made up for the tests from syllables of their own language."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from trendcast.llm import languages

SCHEMA = "doc_id long, text string, lang string, source string, row int, certainty string"
SYLLABLES = {"aa": ["ka", "to", "mi", "ren"], "bb": ["sch", "über", "ung", "heit"], "cc": ["ción", "los", "ña", "que"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randint(1, 80)), lang, "s", 1, "clash")
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=900))]
    return spark.createDataFrame([*rows, (5000, "no label", None, "s", 1, "x"), (5001, None, "aa", "s", 1, "x")], SCHEMA)


@pytest.fixture(scope="module")
def model(docs):
    return languages.train_languages(docs, per_language=200)


def found(spark, model, texts):
    df = spark.createDataFrame([(i, t, None, None, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    rows = sorted(languages.identify_languages(df, model).collect(), key=lambda r: r.row.doc_id)
    return [({x.lang: x.share for x in r.languages}, r.certainty) for r in rows]


def test_held_out_documents(docs, model):
    assert model.names == ("aa", "bb", "cc")
    held = [r for r in languages.identify_languages(docs, model).collect()
            if zlib.crc32(str(r.row.doc_id).encode()) % 3 == 1 and r.row.lang and r.row.text]
    assert len(held) > 200 and np.mean([r.languages[0].lang == r.row.lang for r in held]) > 0.98


def test_mixed_texts_have_the_shares_of_their_languages(spark, model):
    rng = random.Random(5)
    mixed = prose(rng, "aa", 300) + " " + prose(rng, "cc", 100)
    few = prose(rng, "bb", 400) + " " + prose(rng, "aa", 1)
    (shares, _), (main, certainty) = found(spark, model, [mixed, few])
    assert set(shares) == {"aa", "cc"} and shares["aa"] == pytest.approx(0.75, abs=0.03)
    assert main == {"bb": 1.0} and certainty == pytest.approx(1.0)


def test_results_do_not_depend_on_other_rows_and_odd_texts_are_defined(spark, model):
    rng = random.Random(7)
    texts = [prose(rng, "aa", 9), "", None, "12 % ☃ _", "KATO", prose(rng, "bb", 60_000), "x", "a" * 100_000, prose(rng, "cc", 3)]
    together = found(spark, model, texts)
    assert together == [found(spark, model, [t])[0] for t in texts]
    assert [together[i] for i in (1, 2, 3)] == [({}, 0.0)] * 3 and "aa" in together[4][0]
    assert found(spark, model, texts[::-1]) == together[::-1]


def test_without_rows_or_languages(spark, docs):
    empty = docs.filter("doc_id < 0")
    nothing = languages.train_languages(empty)
    assert nothing.names == () and languages.identify_languages(empty, nothing).count() == 0
    assert found(spark, nothing, ["kato"]) == [({}, 0.0)]


def test_likelihoods_choose_the_set_of_languages():
    # Ten words, each certain to be of the first or the second language, made up for the test.
    certain = np.array([[0.0, -9.0, -9.0]] * 5 + [[-9.0, 0.0, -9.0]] * 5)
    shares = languages.mixtures(certain, np.array([0, 10]), np.array([0.4, 0.3, 0.3]))
    assert shares[0] == pytest.approx([0.5, 0.5, 0.0], abs=0.02)

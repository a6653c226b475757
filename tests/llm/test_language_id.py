"""Language identification on texts made up from the syllables of three invented languages."""

from __future__ import annotations

import random

import pytest

from fleetflow.llm import language_id

SYLLABLES = {"aa": ["ka", "lo", "mi", "tan"], "bb": ["sch", "ung", "erz", "pf"], "cc": ["ção", "éi", "qu", "ão"]}


def invented(lang: str, words: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def network(spark):
    rows = [(i, invented(lang, 60, i), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa", "x"), (901, "", "bb", "x"), (902, "no language", None, "x"), (None, invented("aa", 9, 1), "aa", "x")]
    return language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string, score string"))


def test_unseen_texts(spark, network):
    rows = [(i, invented(lang, 20, i), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 30, start=1000)]
    found = language_id.detect(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), network).collect()
    right = {i: lang for i, _, lang in rows}
    assert sum(right[r.doc_id] == r.lang_pred for r in found) >= 88
    assert all(0.34 < r.score <= 1 for r in found)


def test_odd_texts(spark, network):
    long = invented("bb", 60_000, 5)
    rows = [(1, None), (2, ""), (3, " 12 + 3 !\n"), (4, long), (4, long), (None, long), (5, "k")]
    found = language_id.detect(spark.createDataFrame(rows, "doc_id long, text string"), network).collect()
    by_id = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == 7 and by_id[1] == by_id[2] == by_id[3] == ("und", 0.0)
    assert by_id[4] == by_id[None] and by_id[4][0] == "bb" and by_id[5][0] in SYLLABLES


def test_the_whole_text_counts(spark, network):
    text = invented("aa", 20, 1) + " " + invented("cc", 400, 2)
    assert language_id.detect(spark.createDataFrame([(1, text)], "doc_id long, text string"), network).first().lang_pred == "cc"


def test_empty_tables(spark, network):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.detect(none, network).count() == 0
    assert language_id.train(none) is None
    some = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert tuple(language_id.detect(some, None).first()) == (1, "und", 0.0)

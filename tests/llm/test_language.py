"""Language identification: accuracy on documents left out of training, and odd texts."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coachline.llm import language


def test_held_out_accuracy(spark, sf001):
    got = language.document_languages(spark, sf001)
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = got.join(docs, "doc_id").filter("held_out and lang_pred <> 'und'")
    right, n = rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double")), F.count("*")).first()
    assert n > 200
    assert right > 0.97
    assert got.filter("score < 0 or score > 1 or lang_pred is null").count() == 0


def test_odd_texts(spark):
    model = language.train(
        spark.createDataFrame([("aa bb", "x"), ("éé üü", "y"), (None, "z"), ("q", None)], "text string, lang string")
    )
    assert model.languages == ["x", "y"]
    for text in (None, "", "12 _!", "½ ²", "Ⅷ", "①"):
        assert model.predict(text) == ("und", 0.0, 0.0)
    long = "é ü " * 200_000
    assert model.predict(long)[0] == "y"
    docs = spark.createDataFrame([(1, "aa", 7), (2, None, 8)], "doc_id long, text string, score int")
    kept = language.in_known_language(docs, model)
    assert [tuple(r) for r in kept.collect()] == [(1, "aa", 7)]


def test_windows_count_every_run_once(monkeypatch):
    whole = sorted(x for part in language.slots("abcdefghij") for x in part)
    monkeypatch.setattr(language, "WINDOW", 4)
    assert sorted(x for part in language.slots("abcdefghij") for x in part) == whole


def test_no_training_rows(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert language.train(empty).predict("abc") == ("und", 0.0, 0.0)


def test_scores_equal_a_plain_naive_bayes(spark):
    texts = {"x": ["the boat is in", "a boat and the sea"], "y": ["das boot ist im see", "und das"], "z": ["el barco está en el mar"]}
    model = language.train(spark.createDataFrame([(t, lang) for lang, all_ in texts.items() for t in all_], "text string, lang string"))

    def grams(text):
        return [int(x) for part in language.slots(text) for x in part]

    counts = {lang: Counter(g for t in all_ for g in grams(t)) for lang, all_ in texts.items()}
    for text in ("the sea", "das", "el mar", "b"):
        logs = {
            lang: sum(math.log((c[g] + 0.5) / (c.total() + 0.5 * 2**15)) for g in grams(text)) for lang, c in counts.items()
        }
        best = max(logs, key=logs.get)
        lang, score, _ = model.predict(text)
        assert lang == best
        assert score == pytest.approx(1 / sum(math.exp(x - logs[best]) for x in logs.values()), rel=1e-4)


def test_texts_in_a_language_never_learned_are_rejected(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("length(text) > 200 and lang is not null")
    for unknown in ("de", "es"):
        model = language.train(docs.filter((F.col("lang") != unknown) & ~language.held_out()))
        others = docs.filter(language.held_out())
        kept = {r.lang: r[1] for r in language.in_known_language(others, model).groupBy("lang").count().collect()}
        all_ = {r.lang: r[1] for r in others.groupBy("lang").count().collect()}
        assert kept.get(unknown, 0) <= 0.1 * all_[unknown]
        assert all(kept[x] == n for x, n in all_.items() if x != unknown)


def test_a_sample_without_rows_is_an_error(spark):
    rows = spark.range(50).select(F.lit("the same text").alias("text"), F.lit("x").alias("lang"))
    with pytest.raises(ValueError):
        language.train(rows, max_rows=0)

"""Tokenising, padding, scoring, vocabulary fitting and the trained model."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kalam.operators import sentiment as S
from kalam.plans import model
from kalam.schema import TOKEN_WEIGHTS_SCHEMA, VOCABULARY_SCHEMA

VOCAB = [("good", 1), ("news", 2), ("bad", 3), ("خبر", 4)]


def _encode(spark, texts, maxlen=4):
    comments = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)],
                                     "id string, user_comment string")
    vocab = spark.createDataFrame(VOCAB, VOCABULARY_SCHEMA)
    enc = S.encode_tokens(comments, vocab).withColumn("padded", S.pad_ids(F.col("token_ids"), maxlen))
    return {int(r.id): (r.token_ids, r.padded) for r in enc.collect()}


def test_token_ids_and_padding(spark):
    got = _encode(spark, ["Good, GOOD news!", "zzz bad", "", "خبر، خبر", "bad good news good news", None])
    assert got[0] == ([1, 1, 2], [0, 1, 1, 2])
    assert got[1] == ([3], [0, 0, 0, 3])
    assert got[2] == ([], [0, 0, 0, 0])
    assert got[3] == ([4], [0, 0, 0, 4])
    assert got[4] == ([3, 1, 2, 1, 2], [1, 2, 1, 2])
    assert got[5] == ([], [0, 0, 0, 0])


def test_scoring_reads_the_comments_once(spark, sf01):
    scored = model.score_comment_sentiment(spark, sf01)
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    # The log and the master store, and the vocabulary.
    assert plan.count("Relation [") == 3


def test_scores_and_ties(spark):
    weights = spark.createDataFrame([(0, 1, 0, 0), (1, 0, 0, 3), (3, 2, 0, 0)], TOKEN_WEIGHTS_SCHEMA)
    vocab = spark.createDataFrame(VOCAB, VOCABULARY_SCHEMA)
    model = S.LinearSentimentModel(vocab, weights, maxlen=4)
    comments = spark.createDataFrame([("a", "good"), ("b", "bad"), ("c", "news"), ("d", None)],
                                     "id string, user_comment string")
    got = {r.id: (r.scores, r.model_sentiment) for r in model.scored(comments).collect()}
    assert got["a"] == ([1, 0, 3], "positive")
    assert got["b"] == ([3, 0, 0], "negative")
    assert got["c"] == ([1, 0, 0], "negative")
    assert got["d"] == ([1, 0, 0], "negative")
    ties = spark.createDataFrame([([2, 2, 1],), ([0, 1, 1],)], "s array<bigint>")
    assert [r.l for r in ties.select(S.argmax_label(F.col("s")).alias("l")).collect()] == \
        ["negative", "neutral"]


def test_vocabulary_matches_brute_force(spark):
    # Made-up texts with ties in frequency, broken by first occurrence.
    texts = [(1, "b a, c"), (2, "A b! d"), (3, ""), (4, "d c e"), (5, "e\tf")]
    df = spark.createDataFrame(texts, "sample_id bigint, text string")
    got = {r.word: (r.token_id, r.word_count) for r in S.build_vocabulary(spark, df).collect()}
    counts, first = {}, {}
    for sid, text in texts:
        pieces = [w for w in text.lower().replace(",", " ").replace("!", " ")
                  .replace("\t", " ").split(" ") if w]
        for pos, w in enumerate(pieces):
            counts[w] = counts.get(w, 0) + 1
            first.setdefault(w, (sid, pos))
    order = sorted(counts, key=lambda w: (-counts[w], first[w]))
    assert got == {w: (i + 1, counts[w]) for i, w in enumerate(order)}


@pytest.fixture(scope="module")
def training(spark, sf01):
    from kalam.sources.tables import read_table

    usable = S.exact_labels(read_table(spark, sf01, "training_comments"), "label")
    return usable.where(~S.held_out()), usable.where(S.held_out())


def test_trained_model_accuracy_and_reload(spark, training, scratch_dir):
    from kalam.plans.model import train_and_save

    train, test = training
    model = train_and_save(spark, train, os.path.join(scratch_dir, "model"))
    seen = train.select(F.explode(S.tokenize(F.col("text"))).alias("word")).distinct().count()
    assert model.where("word <> ''").count() == seen
    fresh = S.predict_labels(S.word_counts(train), test).select("sample_id", "predicted")
    again = S.predict_labels(model, test).select("sample_id", "label", "predicted")
    assert sorted(fresh.collect()) == sorted(again.select("sample_id", "predicted").collect())
    accuracy = again.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    assert accuracy >= 0.7
    metrics = S.class_metrics(again).collect()
    assert sum(m.recall for m in metrics) / 3 >= 0.6
    assert sum(m.support for m in metrics) == test.count()


def test_bayes_equals_brute_force(spark):
    # Made-up comments; the label neutral has none.
    train = [("good good day", "positive"), ("bad day", "negative"), ("bad bad night", "negative"), ("", "positive")]
    texts = ["good", "bad", "day night", "unseen", "", "good bad bad"]
    counts = {x: Counter(w for t, y in train if y == x for w in t.split()) for x in ("negative", "positive")}
    kinds = len(set(counts["negative"]) | set(counts["positive"]))

    def score(text, x):
        size = sum(counts[x].values()) + kinds
        return math.log(2) + sum(math.log((counts[x][w] + 1) / size) for w in text.split() if any(c[w] for c in counts.values()))
    want = [max(("negative", "positive"), key=lambda x, t=t: score(t, x)) for t in texts]
    df = spark.createDataFrame(list(enumerate(texts)), "sample_id int, text string")
    model = S.word_counts(spark.createDataFrame(train, "text string, label string"))
    assert [r.predicted for r in S.predict_labels(model, df).orderBy("sample_id").collect()] == want


def test_joined_weights_give_the_same_scores(spark, sf01, monkeypatch):
    from kalam.sources.tables import read_table

    tables = [read_table(spark, sf01, name) for name in ("vocabulary", "token_weights")]
    texts = read_table(spark, sf01, "training_comments").where("sample_id % 20 = 0")

    def scores():
        scored = S.LinearSentimentModel(*tables).scored(texts, "text", "sample_id")
        return sorted((r.sample_id, r.scores, r.model_sentiment) for r in scored.collect())
    dense = scores()
    monkeypatch.setattr(S, "MAX_LOOKUP_ENTRIES", 100)
    assert scores() == dense

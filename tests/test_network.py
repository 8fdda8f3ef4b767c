"""The neural sentiment model: gradients, the word order it reads, and promotion."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from kalam.operators import network
from kalam.plans import model
from kalam.schema import LABELS, VOCABULARY_SCHEMA


def test_gradient_equals_differences():
    rng = np.random.default_rng(1)
    p = network.initial_parameters(12, seed=2)
    ids = rng.integers(0, 13, (5, 7))
    ids[0] = 0
    labels = rng.integers(0, 3, 5)

    def loss():
        out = network._forward(p, network._vector_rows(p, ids))[-1]
        return np.mean(np.log(np.exp(out).sum(axis=1)) - out[np.arange(5), labels])
    gradient = network.loss_gradient(p, ids, labels)
    for name, weights in p.items():
        for _ in range(20):
            cell = tuple(rng.integers(0, n) for n in weights.shape)
            kept, step = weights[cell], 1e-5
            weights[cell] = kept + step
            above = loss()
            weights[cell] = kept - step
            slope = (above - loss()) / (2 * step)
            weights[cell] = kept
            assert abs(slope - gradient[name][cell]) < 1e-6, (name, cell)


def test_word_order_and_odd_texts(spark):
    # Made-up comments: only the order of the words tells the labels apart.
    vocabulary = spark.createDataFrame([("not", 1), ("good", 2), ("bad", 3), ("so", 4)], VOCABULARY_SCHEMA)
    texts = {"not good so bad": "negative", "not bad so good": "positive", "so so": "neutral"}
    rows = [(i, *list(texts.items())[i % 3]) for i in range(900)]
    labelled = spark.createDataFrame(rows, "sample_id long, text string, label string")
    parameters = network.train(labelled, vocabulary, maxlen=6, rounds=25)
    fitted = network.NetworkSentimentModel(vocabulary, parameters, maxlen=6)
    asked = [*texts, None, "", "unknown words", "so " * 5000]
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(asked)], "id string, user_comment string")
    got = {int(r.id): r.model_sentiment for r in fitted.scored(df).collect()}
    assert [got[i] for i in range(3)] == list(texts.values())
    assert got[3] == got[4] == got[5]
    assert set(got.values()) <= set(LABELS)
    assert fitted.scored(df.where("false")).count() == 0
    untrained = network.train(labelled.where("false"), vocabulary, maxlen=6)
    assert untrained.where("name = 'words'").count() == 5


def test_training_without_arrow_for_pandas(spark):
    # Made-up comments.
    vocabulary = spark.createDataFrame([("good", 1), ("bad", 2)], VOCABULARY_SCHEMA)
    labelled = spark.createDataFrame([(i, *[("good", "positive"), ("bad", "negative")][i % 2]) for i in range(400)],
                                     "sample_id long, text string, label string")
    setting = "spark.sql.execution.arrow.pyspark.enabled"
    kept = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        fitted = network.NetworkSentimentModel(vocabulary, network.train(labelled, vocabulary, maxlen=3), maxlen=3)
        got = fitted.scored(labelled.limit(10), "text", "sample_id").where("model_sentiment = label").count()
    finally:
        spark.conf.set(setting, kept)
    assert got == 10


def test_ids_beyond_the_vectors_share_them(monkeypatch):
    monkeypatch.setattr(network, "MAX_VECTORS", 4)
    p = network.initial_parameters(1000, seed=1)
    assert network._vector_rows(p, np.array([[0, 1, 3, 4, 1000]])).tolist() == [[0, 1, 3, 1, 1]]


def test_challenger_is_promoted_once_it_wins(spark, sf01, scratch_dir):
    root = os.path.join(scratch_dir, "models")
    first = model.challenge_sentiment_model(spark, sf01, root)
    right = first.agg(*[F.avg((F.col(c) == F.col("label")).cast("int")) for c in ("current", "candidate")]).first()
    assert first.where("promoted").count() == first.count()
    assert right[1] >= 0.75 > right[0]
    linear, promoted = (model.score_comment_sentiment(spark, sf01, r) for r in (None, root))
    assert linear.count() == promoted.count()
    assert linear.exceptAll(promoted).count() > 0
    # The same training again does not beat the promoted network, which stays.
    second = model.challenge_sentiment_model(spark, sf01, root)
    assert second.where("promoted").count() == 0
    assert second.where("current <> candidate").count() == 0
    assert model._promoted(spark, root).read().first().candidate == 1
    texts = model._split(spark, sf01)[1].select("sample_id", "text")
    per_text = second.join(texts, "sample_id").groupBy("text").agg(F.count_distinct("candidate").alias("n"))
    assert per_text.where("n > 1").count() == 0

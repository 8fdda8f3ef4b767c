"""A small neural network that labels comments from their padded word ids.

Every id has a learned vector. A convolution over each word and its neighbours reads
short phrases, so word order counts; phrases and words are summed over the text and
mapped to one score per label.

Training averages models: in each round every task improves the current parameters
on its own texts, one Arrow batch after the other, and Spark averages the results,
weighted by texts. The driver only ever holds one set of parameters, whose size
depends on ``MAX_VECTORS`` and not on the texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from kalam.operators.sentiment import argmax_label, encode_tokens, pad_ids
from kalam.schema import LABELS
from kalam.session import written_once

WIDTH = 16
# Larger ids share vectors, so that a vocabulary of any size can be used.
MAX_VECTORS = 262_144
# Fewer texts than this are not worth a task of their own.
TEXTS_PER_TASK = 1_000
PARAMETERS = "name string, row int, weights array<double>"

Parameters = dict[str, np.ndarray]


def initial_parameters(largest_id: int, seed: int) -> Parameters:
    rng = np.random.default_rng(seed)
    return {"words": rng.normal(0, 0.1, (min(largest_id + 1, MAX_VECTORS), WIDTH)),
            "phrases": rng.normal(0, 0.2, (3 * WIDTH, WIDTH)), "phrase_bias": np.zeros((1, WIDTH)),
            "labels": rng.normal(0, 0.1, (2 * WIDTH, len(LABELS))), "label_bias": np.zeros((1, len(LABELS)))}


def _vector_rows(p: Parameters, ids: np.ndarray) -> np.ndarray:
    """Rows of the word vectors; row 0 is the padding's and stays unused."""
    return np.where(ids > 0, 1 + (ids - 1) % (len(p["words"]) - 1), 0) if len(p["words"]) > 1 else 0 * ids


def _forward(p: Parameters, rows: np.ndarray) -> tuple[np.ndarray, ...]:
    real = (rows > 0)[..., None]
    words = p["words"][rows] * real
    around = np.pad(words, ((0, 0), (1, 1), (0, 0)))
    windows = np.concatenate([around[:, :-2], words, around[:, 2:]], axis=2)
    phrases = np.maximum(windows @ p["phrases"] + p["phrase_bias"], 0) * real
    # Long texts have larger sums, but not in proportion.
    scale = np.sqrt(np.maximum(real.sum(axis=1), 1))
    summed = np.concatenate([phrases.sum(axis=1), words.sum(axis=1)], axis=1) / scale
    return real, windows, phrases, scale, summed, summed @ p["labels"] + p["label_bias"]


def scores(p: Parameters, ids: np.ndarray) -> np.ndarray:
    """One score per text and label. Rounded, so that equal texts tie in any batch."""
    return np.round(_forward(p, _vector_rows(p, ids))[-1], 6)


def loss_gradient(p: Parameters, ids: np.ndarray, labels: np.ndarray) -> Parameters:
    """Gradient of the mean cross-entropy of the texts' labels (positions in ``LABELS``)."""
    rows = _vector_rows(p, ids)
    real, windows, phrases, scale, summed, out = _forward(p, rows)
    d_out = np.exp(out - out.max(axis=1, keepdims=True))
    d_out /= d_out.sum(axis=1, keepdims=True)
    d_out[np.arange(len(labels)), labels] -= 1
    d_out /= len(labels)
    d_summed = d_out @ p["labels"].T / scale
    d_phrases = d_summed[:, None, :WIDTH] * (phrases > 0)
    d_windows = d_phrases @ p["phrases"].T
    d_words = d_windows[..., WIDTH:2 * WIDTH] + d_summed[:, None, WIDTH:]
    d_words[:, :-1] += d_windows[:, 1:, :WIDTH]
    d_words[:, 1:] += d_windows[:, :-1, 2 * WIDTH:]
    cells = (rows[..., None] * WIDTH + np.arange(WIDTH)).ravel()
    return {"words": np.bincount(cells, (d_words * real).ravel(), p["words"].size).reshape(p["words"].shape),
            "phrases": windows.reshape(-1, 3 * WIDTH).T @ d_phrases.reshape(-1, WIDTH),
            "phrase_bias": d_phrases.sum(axis=(0, 1))[None],
            "labels": summed.T @ d_out, "label_bias": d_out.sum(axis=0, keepdims=True)}


class _Adam:
    """Steps by the gradient's running mean over its running size."""

    def __init__(self, p: Parameters, rate: float):
        self.p, self.rate, self.steps = p, rate, 0
        self.mean = {name: np.zeros_like(w) for name, w in p.items()}
        self.square = {name: np.zeros_like(w) for name, w in p.items()}

    def step(self, gradient: Parameters) -> None:
        self.steps += 1
        for name, g in gradient.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.01 * (g * g - self.square[name])
            mean = self.mean[name] / (1 - 0.9 ** self.steps)
            self.p[name] -= self.rate * mean / (np.sqrt(self.square[name] / (1 - 0.99 ** self.steps)) + 1e-8)


def _improve(start, rate: float, seed: int, batch: int = 64) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A task's part of a round: its parameters, row by row, with the number of its texts."""
    def task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = {name: weights.copy() for name, weights in start.value.items()}
        adam, rng, texts = _Adam(p, rate), np.random.default_rng(seed), 0
        for frame in frames:
            ids, labels = np.stack(frame["padded"].to_numpy()), frame["label_row"].to_numpy()
            order = rng.permutation(len(frame))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                adam.step(loss_gradient(p, ids[chosen], labels[chosen]))
            texts += len(frame)
        if texts:
            for name, weights in p.items():
                yield pd.DataFrame({"name": name, "row": np.arange(len(weights)), "weights": list(weights), "texts": float(texts)})
    return task


def _collected(parameters: DataFrame) -> Parameters:
    rows = parameters.toArrow().to_pandas().sort_values(["name", "row"])
    return {name: np.stack(part["weights"].to_numpy()) for name, part in rows.groupby("name")}


def train(labelled: DataFrame, vocabulary: DataFrame, text_col: str = "text", label_col: str = "label",
          key: str = "sample_id", maxlen: int = 100, rounds: int = 4, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """Fit the network; returns its parameters as a table.

    ``labelled`` holds only exact labels and is unique on ``key``. Without rows the
    parameters stay as they were drawn.
    """
    spark = labelled.sparkSession
    context = spark.sparkContext
    tasks = max(1, min(context.defaultParallelism, labelled.count() // TEXTS_PER_TASK))
    label_row = F.array_position(F.array(*[F.lit(x) for x in LABELS]), F.col(label_col)) - 1
    encoded = encode_tokens(labelled.select(key, text_col, label_col), vocabulary, text_col, key)
    # Every round reads the texts again, so they are encoded and dealt out once. Their
    # order decides the result, so it is fixed.
    texts = written_once(encoded.select(key, pad_ids(F.col("token_ids"), maxlen).alias("padded"), label_row.alias("label_row"))
                         .repartition(tasks, key).sortWithinPartitions(key).drop(key))
    p = initial_parameters(vocabulary.agg(F.max("token_id")).first()[0] or 0, seed)
    for turn in range(rounds):
        start = context.broadcast(p)
        improved = texts.mapInPandas(_improve(start, rate, seed + turn), PARAMETERS + ", texts double")
        mean = Summarizer.mean(array_to_vector("weights"), F.col("texts"))
        p = _collected(improved.groupBy("name", "row").agg(vector_to_array(mean).alias("weights"))) or p
        start.unpersist()
    # Arrow tables become rows alike in every session, whatever its settings for pandas.
    rows = pa.concat_tables([pa.table({"name": [name] * len(w), "row": pa.array(range(len(w)), pa.int32()), "weights": list(w)})
                             for name, w in p.items()])
    return spark.createDataFrame(rows, PARAMETERS)


class NetworkSentimentModel:
    """A trained network with its vocabulary; scores comments as the linear model does."""

    def __init__(self, vocabulary: DataFrame, parameters: DataFrame, maxlen: int = 100):
        self.vocabulary = vocabulary
        self.maxlen = maxlen
        self.parameters = parameters.sparkSession.sparkContext.broadcast(_collected(parameters))

    def _scores(self, padded: Column) -> Column:
        parameters = self.parameters

        def load():
            return lambda ids: scores(parameters.value, ids.astype(np.int64))
        return predict_batch_udf(load, return_type=ArrayType(DoubleType()), batch_size=256,
                                 input_tensor_shapes=[[self.maxlen]])(padded)

    def scored(self, df: DataFrame, text_col: str = "user_comment", key: str = "id") -> DataFrame:
        """Add ``token_ids``, ``padded``, ``scores`` and ``model_sentiment``."""
        return (encode_tokens(df, self.vocabulary, text_col, key)
                .withColumn("padded", pad_ids(F.col("token_ids"), self.maxlen))
                .withColumn("scores", self._scores(F.col("padded")))
                .withColumn("model_sentiment", argmax_label(F.col("scores"))))

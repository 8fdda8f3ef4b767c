"""Sentiment-model jobs: tokenise, pad, score and label comments; fit and
evaluate classifiers.

The scoring jobs use the fitted tokenizer (``vocabulary``) and the linear
model (``token_weights``) stored in ``data_dir``; the training jobs
count the words of each label and store the counts as a naive Bayes classifier.
A neural network can challenge the model in use and take its place.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kalam.functions.text import TOKEN_FILTERS
from kalam.operators import latest, network
from kalam.operators import sentiment as S
from kalam.session import join_path, work_dir, written_once
from kalam.sources.store import VersionedTable
from kalam.sources.tables import read_table

log = logging.getLogger(__name__)

MAXLEN = 100


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest.current_comments(read_table(spark, data_dir, "comment_log"),
                                   read_table(spark, data_dir, "master_comments"))


def linear_model(spark: SparkSession, data_dir: str) -> S.LinearSentimentModel:
    """The stored tokenizer and linear weights, loaded once for a job."""
    return S.LinearSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                  read_table(spark, data_dir, "token_weights"), maxlen=MAXLEN)


def _promoted(spark: SparkSession, models_root: str) -> VersionedTable:
    return VersionedTable(spark, join_path(models_root, "promoted"), StructType().add("candidate", "long"))


def _candidates(spark: SparkSession, models_root: str) -> VersionedTable:
    return VersionedTable(spark, join_path(models_root, "candidates"),
                          StructType.fromDDL(network.PARAMETERS))


def scoring_model(spark: SparkSession, data_dir: str, models_root: str | None = None
                  ) -> S.LinearSentimentModel | network.NetworkSentimentModel:
    """The model in use: the last network promoted under ``models_root``, else the stored linear one."""
    last = _promoted(spark, models_root).read().first() if models_root else None
    if last is None:
        return linear_model(spark, data_dir)
    return network.NetworkSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                         _candidates(spark, models_root).read(last.candidate), MAXLEN)


def encode_comment_tokens(spark: SparkSession, data_dir: str,
                          num_words: int | None = None) -> DataFrame:
    """Word ids of each current comment's text."""
    enc = S.encode_tokens(_current(spark, data_dir).select("id", "user_comment"),
                          read_table(spark, data_dir, "vocabulary"), num_words=num_words)
    return enc.select("id", "token_ids")


def pad_comment_tokens(spark: SparkSession, data_dir: str, maxlen: int = MAXLEN) -> DataFrame:
    """Each current comment's ids fixed to ``maxlen``."""
    enc = encode_comment_tokens(spark, data_dir)
    return enc.select("id", S.pad_ids(F.col("token_ids"), maxlen).alias("padded"))


def predict_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three class scores per current comment from the linear model."""
    scored = linear_model(spark, data_dir).scored(
        _current(spark, data_dir).select("id", "user_comment"))
    return scored.select("id", "scores")


def score_comment_sentiment(spark: SparkSession, data_dir: str,
                            models_root: str | None = None) -> DataFrame:
    """Model label of every current comment (the stored label is ignored).

    With ``models_root``, the network promoted there scores, if there is one.
    """
    scored = scoring_model(spark, data_dir, models_root).scored(
        _current(spark, data_dir).select("id", "user_comment"))
    return scored.select("id", F.col("model_sentiment").alias("sentiment"))


def relabel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored label against a fresh model label, counted per pair."""
    scored = linear_model(spark, data_dir).scored(
        _current(spark, data_dir).select("id", "user_comment", "sentiment"))
    return (scored.groupBy(F.col("sentiment").alias("stored"),
                           F.col("model_sentiment").alias("model"))
            .agg(F.count(F.lit(1)).alias("comments")))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tokenizer vocabulary on the labelled training comments."""
    return S.build_vocabulary(spark, read_table(spark, data_dir, "training_comments"))


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    usable = S.exact_labels(read_table(spark, data_dir, "training_comments"), "label")
    return usable.where(~S.held_out()), usable.where(S.held_out())


def train_and_save(spark: SparkSession, train: DataFrame, model_dir: str) -> DataFrame:
    """Count the words of each label, store the counts, and return them as stored."""
    S.word_counts(train).write.mode("overwrite").parquet(model_dir)
    return spark.read.parquet(model_dir)


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled comments and predict the held-out ones with the
    saved-and-reloaded model."""
    train, test = _split(spark, data_dir)
    model = train_and_save(spark, train, join_path(work_dir(spark, "models"), "sentiment"))
    return S.predict_labels(model, test).select("sample_id", "label", "predicted")


def evaluate_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class support, precision and recall on the held-out comments."""
    return S.class_metrics(train_sentiment_model(spark, data_dir))


def retrain_from_history(spark: SparkSession, data_dir: str,
                         models_root: str | None = None) -> DataFrame:
    """Retrain from stored, labelled current comments; check on the curated
    held-out comments; save as the next model version."""
    root = models_root or join_path(work_dir(spark, "models"), "retrained")
    # Model versions: one folder per version, visible once committed.
    registry = VersionedTable(spark, root, schema=None)
    version = (registry.latest_version() or 0) + 1
    history = S.exact_labels(_current(spark, data_dir), "sentiment").select(
        F.coalesce(F.col("user_comment"), F.lit("")).alias("text"),
        F.col("sentiment").alias("label"))
    model = train_and_save(spark, history, registry.path(version))
    registry.commit(version)
    _, test = _split(spark, data_dir)
    return S.predict_labels(model, test).select("sample_id", "label", "predicted")


def challenge_sentiment_model(spark: SparkSession, data_dir: str,
                              models_root: str | None = None) -> DataFrame:
    """Train a neural network and promote it if it beats the model in use on the held-out comments.

    The candidate is saved as the next version under ``models_root`` and judged as read
    back from there. It learns from no text that is also held out. Once promoted, it is
    what ``scoring_model`` returns, and the model that the next candidate has to beat.
    """
    root = models_root or join_path(work_dir(spark, "models"), "networks")
    vocabulary = read_table(spark, data_dir, "vocabulary")
    train, test = _split(spark, data_dir)
    unseen = train.join(test.select(F.col("text").alias("_held_out")), F.col("text").eqNullSafe(F.col("_held_out")), "left_anti")
    candidates = _candidates(spark, root)
    version = (candidates.latest_version() or 0) + 1
    candidates.write(network.train(unseen, vocabulary, maxlen=MAXLEN), version)

    current = scoring_model(spark, data_dir, root).scored(test, "text", "sample_id")
    candidate = network.NetworkSentimentModel(vocabulary, candidates.read(version), MAXLEN).scored(test, "text", "sample_id")
    both = written_once(current.select("sample_id", "label", F.col("model_sentiment").alias("current"))
                        .join(candidate.select("sample_id", F.col("model_sentiment").alias("candidate")), "sample_id"))
    right = both.agg(*[F.count_if(F.col(c) == F.col("label")).alias(c) for c in ("current", "candidate")]).first()
    better = right.candidate > right.current
    log.info("held-out comments labelled right: current %d, candidate %d", right.current, right.candidate)
    if better:
        _promoted(spark, root).write(spark.createDataFrame([(version,)], "candidate long"), version)
    return both.withColumn("promoted", F.lit(better))


# --- the same results in SQL ---------------------------------------------------

def _sql_string(text: str) -> str:
    parts = []
    for ch in text:
        if ch in "\t\n":
            parts.append(f"chr({ord(ch)})")
        else:
            parts.append("'" + ch.replace("'", "''") + "'")
    return " || ".join(parts)


_FILTERS = _sql_string(TOKEN_FILTERS)
_SPACES = f"repeat(' ', {len(TOKEN_FILTERS)})"

_CURRENT = """
current_comments AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY side DESC, seq DESC NULLS LAST) AS rn
    FROM (SELECT seq, id, user_comment, sentiment, 1 AS side FROM comment_log
          UNION ALL SELECT NULL, id, user_comment, sentiment, 0 FROM master_comments))
  WHERE rn = 1
)"""

def token_sql(source: str) -> str:
    """SQL CTEs tokenising ``source`` (columns id, sentiment, user_comment)
    and matching the words against the vocabulary."""
    return f"""
tok AS (
  SELECT id, sentiment, list_filter(string_split(translate(lower(coalesce(user_comment, '')),
         {_FILTERS}, {_SPACES}), ' '), lambda w: w <> '') AS words
  FROM {source}
), pieces AS (
  SELECT id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM tok
), matched AS (
  SELECT p.id, p.pos, v.token_id,
         row_number() OVER (PARTITION BY p.id ORDER BY p.pos DESC) AS from_end
  FROM pieces p JOIN vocabulary v ON v.word = p.word
)"""


_TOKENS = token_sql("current_comments")

ENCODE_COMMENT_TOKENS_SQL = f"""
WITH {_CURRENT}, {_TOKENS},
ids AS (SELECT id, list(token_id ORDER BY pos) AS token_ids FROM matched GROUP BY id)
SELECT t.id, coalesce(i.token_ids, []::INTEGER[]) AS token_ids
FROM tok t LEFT JOIN ids i ON i.id = t.id
"""

PAD_COMMENT_TOKENS_SQL = f"""
WITH {_CURRENT}, {_TOKENS},
ids AS (SELECT id, list(token_id ORDER BY pos) AS token_ids FROM matched WHERE from_end <= {MAXLEN}
        GROUP BY id),
full_ids AS (SELECT t.id, coalesce(i.token_ids, []::INTEGER[]) AS token_ids
             FROM tok t LEFT JOIN ids i ON i.id = t.id)
SELECT id, list_concat(list_resize([]::INTEGER[], {MAXLEN} - len(token_ids), 0), token_ids) AS padded
FROM full_ids
"""

SCORING_SQL = _SCORES = f"""
kept AS (
  SELECT m.id, sum(coalesce(w.w_negative, 0)) AS n, sum(coalesce(w.w_neutral, 0)) AS u,
         sum(coalesce(w.w_positive, 0)) AS p
  FROM matched m LEFT JOIN token_weights w ON w.token_id = m.token_id
  WHERE m.from_end <= {MAXLEN} AND m.token_id > 0 GROUP BY m.id
), bias AS (
  SELECT w_negative AS bn, w_neutral AS bu, w_positive AS bp FROM token_weights WHERE token_id = 0
), scored AS (
  SELECT t.id, t.sentiment,
         CAST(b.bn + coalesce(k.n, 0) AS BIGINT) AS sn,
         CAST(b.bu + coalesce(k.u, 0) AS BIGINT) AS su,
         CAST(b.bp + coalesce(k.p, 0) AS BIGINT) AS sp
  FROM tok t CROSS JOIN bias b LEFT JOIN kept k ON k.id = t.id
), labelled AS (
  SELECT *, CASE WHEN sn >= su AND sn >= sp THEN 'negative'
                 WHEN su >= sp THEN 'neutral' ELSE 'positive' END AS model
  FROM scored
)"""

PREDICT_SENTIMENT_SCORES_SQL = f"""
WITH {_CURRENT}, {_TOKENS}, {_SCORES}
SELECT id, [sn, su, sp] AS scores FROM labelled
"""

SCORE_COMMENT_SENTIMENT_SQL = f"""
WITH {_CURRENT}, {_TOKENS}, {_SCORES}
SELECT id, model AS sentiment FROM labelled
"""

RELABEL_DRIFT_SQL = f"""
WITH {_CURRENT}, {_TOKENS}, {_SCORES}
SELECT sentiment AS stored, model, count(*) AS comments FROM labelled GROUP BY 1, 2
"""

BUILD_VOCABULARY_SQL = f"""
WITH tok AS (
  SELECT sample_id, list_filter(string_split(translate(lower(coalesce(text, '')),
         {_FILTERS}, {_SPACES}), ' '), lambda w: w <> '') AS words
  FROM training_comments
), pieces AS (
  SELECT sample_id, generate_subscripts(words, 1) AS pos, unnest(words) AS word FROM tok
), firsts AS (
  SELECT word, count(*) OVER (PARTITION BY word) AS word_count, sample_id, pos,
         row_number() OVER (PARTITION BY word ORDER BY sample_id, pos) AS rn
  FROM pieces
)
SELECT word, CAST(row_number() OVER (ORDER BY word_count DESC, sample_id, pos) AS INTEGER) AS token_id,
       word_count
FROM firsts WHERE rn = 1
"""

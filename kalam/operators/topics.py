"""Aggregates over comments: per topic, per article, per time window.

Every aggregate is one ``groupBy().agg()`` with partial aggregation before the
shuffle, so a dominant topic or a viral article only ever contributes one
partial row per map task. Only results that are already aggregated (a few
rows per topic) meet an unpartitioned window for ranking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalam.functions.labels import count_label, two_place_percentage
from kalam.schema import DISPLAY_LABELS
from kalam.session import written_once

TRENDING_COLUMNS = ["topic", "times_mentioned", "score_sum", "mean_score",
                    "positive_count", "negative_count", "neutral_count"]


def _score_sum() -> Column:
    # Sum of non-null scores as a double; 0 when every score is null.
    return F.coalesce(F.sum(F.col("score").cast("double")), F.lit(0.0))


def _label_counts() -> list[Column]:
    return [count_label("positive").alias("positive_count"),
            count_label("negative").alias("negative_count"),
            count_label("neutral").alias("neutral_count")]


def rank_by(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` column in ``order`` over an aggregated result.

    The window has no partition key, so use it only on results bounded by a
    small number of groups (topics, labels, a top-k).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def topic_aggregates(comments: DataFrame) -> DataFrame:
    """Per non-null topic: mention count, reaction sum and mean, label counts."""
    return (comments.where(F.col("topic").isNotNull())
            .groupBy("topic")
            .agg(F.count(F.lit(1)).alias("times_mentioned"),
                 _score_sum().alias("score_sum"),
                 F.avg(F.col("score").cast("double")).alias("mean_score"),
                 *_label_counts()))


def trending_order() -> list[Column]:
    return [F.col("times_mentioned").desc(), F.col("topic").asc()]


def trending_topics(comments: DataFrame) -> DataFrame:
    """The dashboard's trending table, most mentioned first, ties by topic."""
    return rank_by(topic_aggregates(comments), trending_order()).select(*TRENDING_COLUMNS, "rank")


def topic_rollup(comments: DataFrame) -> DataFrame:
    """Per topic including null: the sums both trending and insights need.

    Trending and insights computed from one rollup share a single scan and
    shuffle of the comments (the second use reads the same exchange).
    """
    return (comments.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("times_mentioned"),
                 F.sum(F.col("score").cast("double")).alias("_score_sum"),
                 F.count("score").alias("_score_n"),
                 *_label_counts()))


def trending_from_rollup(rollup: DataFrame) -> DataFrame:
    """The trending table from ``topic_rollup``."""
    per_topic = (rollup.where(F.col("topic").isNotNull())
                 .withColumn("score_sum", F.coalesce(F.col("_score_sum"), F.lit(0.0)))
                 .withColumn("mean_score", F.try_divide(F.col("_score_sum"),
                                                        F.col("_score_n").cast("double"))))
    return rank_by(per_topic, trending_order()).select(*TRENDING_COLUMNS, "rank")


def insights_from_rollup(rollup: DataFrame) -> DataFrame:
    """The sentiment insights from ``topic_rollup`` (all topics, null included)."""
    totals = rollup.agg(F.sum("times_mentioned").alias("n"),
                        *[F.sum(f"{lbl}_count").alias(lbl) for lbl in DISPLAY_LABELS])
    stacked = totals.where(F.col("n") > 0).select(
        "n", F.explode(F.array(*[
            F.struct(F.lit(lbl).alias("sentiment"), F.col(lbl).alias("total"))
            for lbl in DISPLAY_LABELS])).alias("s"))
    return stacked.select(
        F.col("s.sentiment").alias("sentiment"),
        two_place_percentage(F.col("s.total"), F.col("n")).alias("percentage"),
        F.col("s.total").alias("total"))


def topic_stats(comments: DataFrame) -> DataFrame:
    """Per non-null topic: comments with an id, reaction sum and mean."""
    return (comments.where(F.col("topic").isNotNull())
            .groupBy("topic")
            .agg(F.count("id").alias("comment_count"),
                 _score_sum().alias("score_sum"),
                 F.avg(F.col("score").cast("double")).alias("score_mean")))


def topic_sentiment_counts(comments: DataFrame) -> DataFrame:
    """Per non-null topic: exact positive, negative and neutral counts."""
    return (comments.where(F.col("topic").isNotNull())
            .groupBy("topic").agg(*_label_counts()))


def sentiment_insights(comments: DataFrame) -> DataFrame:
    """Share of each label among all comments; three rows, none when empty.

    The denominator counts every comment, unlabelled or without topic.
    """
    totals = comments.agg(F.count(F.lit(1)).alias("n"),
                          *[count_label(lbl).alias(lbl) for lbl in DISPLAY_LABELS])
    stacked = totals.where(F.col("n") > 0).select(
        "n", F.explode(F.array(*[
            F.struct(F.lit(lbl).alias("sentiment"), F.col(lbl).alias("total"))
            for lbl in DISPLAY_LABELS])).alias("s"))
    return stacked.select(
        F.col("s.sentiment").alias("sentiment"),
        two_place_percentage(F.col("s.total"), F.col("n")).alias("percentage"),
        F.col("s.total").alias("total"))


def topic_summary(observations: DataFrame) -> DataFrame:
    """Per topic value (null its own group), over rows as stored."""
    return (observations.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.avg(F.col("score").cast("double")).alias("avg_score"),
                 F.min("created_at").alias("earliest_comment"),
                 F.max("created_at").alias("latest_comment")))


def comments_per_article(observations: DataFrame) -> DataFrame:
    """Rows handled per (article_url, article_title), before deduplication."""
    return (observations.groupBy("article_url", "article_title")
            .agg(F.count(F.lit(1)).alias("handled")))


def topic_engagement(comments: DataFrame) -> DataFrame:
    """Per topic: reaction sum against positive count, with both maxima.

    The maxima come from a one-row aggregate of the per-topic result joined
    back by a broadcast of that single row.
    """
    per_topic = topic_aggregates(comments).select("topic", "score_sum", "positive_count")
    maxima = per_topic.agg(F.max("score_sum").alias("max_score_sum"),
                           F.max("positive_count").alias("max_positive_count"))
    return per_topic.crossJoin(F.broadcast(maxima))


def article_leaderboard(comments: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` articles by current comments, ties by URL.

    ``orderBy().limit(k)`` plans as a per-partition top-k before one merge,
    so only ``k`` rows per task leave the aggregate.
    """
    per_article = (comments.groupBy("article_url")
                   .agg(F.count(F.lit(1)).alias("comments"),
                        _score_sum().alias("score_sum"),
                        *_label_counts()))
    order = [F.col("comments").desc(), F.col("article_url").asc()]
    top = per_article.orderBy(*order).limit(k)
    return rank_by(top, order).select("rank", "article_url", "comments", "score_sum",
                                      "positive_count", "negative_count", "neutral_count")


def window_start(ts: Column, size: str) -> Column:
    """Start of the epoch-aligned (midnight UTC for days) window holding ``ts``."""
    return F.window(ts, size).start


def sentiment_trend(comments: DataFrame, window_size: str = "1 day") -> DataFrame:
    """Per (window, non-null topic): comments and exact label counts."""
    return (comments.where(F.col("topic").isNotNull())
            .groupBy(window_start(F.col("created_at"), window_size).alias("window_start"),
                     "topic")
            .agg(F.count(F.lit(1)).alias("comments"), *_label_counts()))


def trending_last_24h(comments: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trending table over comments scraped in the 24 hours up to ``as_of``.

    ``as_of`` defaults to the newest ``created_at`` among the comments; the
    window applies after the latest-version choice, so pass current comments.
    """
    if as_of is None:
        # Both the newest time and the window need the comments, so they are chosen once.
        comments = written_once(comments.select("topic", "score", "sentiment", "created_at"))
        bound = comments.agg(F.max("created_at").alias("as_of"))
        within = comments.crossJoin(F.broadcast(bound)).where(
            (F.col("created_at") > F.col("as_of") - F.expr("INTERVAL 24 HOURS"))
            & (F.col("created_at") <= F.col("as_of"))).drop("as_of")
    else:
        stamp = F.lit(as_of).cast("timestamp")
        within = comments.where((F.col("created_at") > stamp - F.expr("INTERVAL 24 HOURS"))
                                & (F.col("created_at") <= stamp))
    return trending_topics(within)


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to its UTC hour, whatever the session time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def new_comments_per_hour(first_seen: DataFrame) -> DataFrame:
    """Ids first seen per (UTC hour, topic); input has id, first_seen, topic."""
    return (first_seen.groupBy(hour_start(F.col("first_seen")).alias("hour_start"), "topic")
            .agg(F.count(F.lit(1)).alias("new_comments")))

"""Shapes the dashboard draws from the trending table and the insights.

Inputs here are already aggregated (one row per topic or per label), so the
unpartitioned windows below run over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalam.functions.labels import engagement_band, localize_label
from kalam.operators.topics import TRENDING_COLUMNS
from kalam.schema import DISPLAY_LABELS


def top_topics(trending: DataFrame, k: int = 7) -> DataFrame:
    """First ``k`` trending topics with mean score, colour band and count."""
    return (trending.where(F.col("rank") <= k)
            .select("rank", "topic", "mean_score",
                    engagement_band(F.col("mean_score")).alias("band"),
                    "times_mentioned"))


def top_topics_sentiment(trending: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned topics with their three label counts."""
    return (trending.where(F.col("rank") <= k)
            .select("rank", "topic", "positive_count", "negative_count", "neutral_count"))


def sentiment_stack(top_sentiment: DataFrame) -> DataFrame:
    """Stacked-bar bounds per topic: positive, then negative, then neutral.

    Each layer spans [sum of earlier layers, that plus its own count], and
    ``max_upper`` is the tallest stack among the given topics.
    """
    layers = F.array(*[
        F.struct(F.lit(i + 1).alias("layer"), F.lit(lbl).alias("sentiment"),
                 F.col(f"{lbl}_count").cast("bigint").alias("count"))
        for i, lbl in enumerate(DISPLAY_LABELS)])
    rows = top_sentiment.select("rank", "topic", F.explode(layers).alias("l")).select(
        "rank", "topic", "l.layer", "l.sentiment", "l.count")
    running = Window.partitionBy("rank").orderBy("layer").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stacked = (rows.withColumn("upper", F.sum("count").over(running))
               .withColumn("lower", F.col("upper") - F.col("count")))
    tallest = stacked.agg(F.max("upper").alias("max_upper"))
    return (stacked.crossJoin(F.broadcast(tallest))
            .select("rank", "topic", "layer", "sentiment", "lower", "upper", "max_upper"))


def sentiment_slices(insights: DataFrame) -> DataFrame:
    """Pie slices in the order positive, negative, neutral.

    Fractions are cumulative shares of the summed rounded percentages; both
    are null when that sum is 0.
    """
    order = F.array_position(F.array(*[F.lit(x) for x in DISPLAY_LABELS]),
                             F.col("sentiment")).cast("int")
    ranked = insights.withColumn("slice", order)
    running = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding,
                                                  Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    s = F.sum("percentage").over(whole)
    end = F.sum("percentage").over(running)
    # try_divide gives null for a zero divisor.
    return ranked.select("slice", "sentiment", "percentage",
                         F.try_divide(end - F.col("percentage"), s).alias("start_fraction"),
                         F.try_divide(end, s).alias("end_fraction"))


def localize_sentiment_labels(comments: DataFrame) -> DataFrame:
    """Each comment's label next to its Arabic display form."""
    return comments.select("id", "sentiment",
                           localize_label(F.col("sentiment")).alias("localized"))


def dashboard_payload(trending: DataFrame, insights: DataFrame) -> DataFrame:
    """One row holding the dashboard JSON: the trending list and insights map.

    Both inputs are aggregated results (one row per topic, three labels). The
    trending rows are gathered in rank order with ``array_sort`` on the rank.
    """
    trend_list = trending.agg(
        F.array_sort(F.collect_list(F.struct("rank", *TRENDING_COLUMNS))).alias("t"))
    insight_map = insights.agg(F.map_from_entries(F.collect_list(F.struct(
        "sentiment", F.struct("total", "percentage")))).alias("i"))
    trend_json = F.coalesce(
        F.to_json(F.transform("t", lambda r: r.dropFields("rank")),
                  {"ignoreNullFields": "false"}),
        F.lit("[]"))
    insight_json = F.when(F.size("i") > 0, F.to_json("i")).otherwise(F.lit("{}"))
    return (trend_list.crossJoin(insight_map)
            .select(F.concat(F.lit('{"trending": '), trend_json,
                             F.lit(', "insights": '), insight_json, F.lit("}"))
                    .alias("payload")))

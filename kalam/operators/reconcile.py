"""Compare what topics, pages and stores say about the same comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key

COMPARED = ["article_title", "article_url", "topic", "user_comment"]
ARRIVAL = ["timestamp", "partition", "offset", "kafka_topic"]


def latest_records(decoded: DataFrame) -> DataFrame:
    """Per non-null id, the record delivered last."""
    return latest_per_key(decoded.where(F.col("id").isNotNull()), ["id"], [F.col(c).desc() for c in ARRIVAL])


def topic_against_store(decoded: DataFrame, comments: DataFrame) -> DataFrame:
    """Ids that only the topics or only the store have, or whose fields differ between them."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*COMPARED).alias(name))
    both = side(latest_records(decoded), "sent").join(side(comments, "stored"), "id", "full")
    one_sided = F.col("sent").isNull() | F.col("stored").isNull()
    differing = F.filter(F.array(*[
        F.when(~one_sided & ~F.col("sent")[c].eqNullSafe(F.col("stored")[c]), F.lit(c)) for c in COMPARED]), lambda c: c.isNotNull())
    status = (F.when(F.col("stored").isNull(), "missing_in_store").when(F.col("sent").isNull(), "missing_on_topic")
              .when(F.size("differing") > 0, "differs"))
    return (both.withColumn("differing", differing).select("id", status.alias("status"), "differing")
            .where(F.col("status").isNotNull()))


def removed_comments(page_comments: DataFrame, comments: DataFrame) -> DataFrame:
    """Per article and comment ever shown there: when it was shown, when it was gone, and whether the store has it.

    Only fetches that show comments tell whether one is gone. Their order per article
    is found on one narrow row per fetch.
    """
    fetches = page_comments.select("article_url", "fetch_id", F.col("created_at").alias("fetched_at")).distinct()
    later = fetches.select("fetch_id", F.lead("fetched_at").over(
        Window.partitionBy("article_url").orderBy("fetched_at", "fetch_id")).alias("removed_at"))
    fetch = F.struct(F.col("created_at").alias("at"), "fetch_id")
    shown = (page_comments.where(F.col("id") != "").groupBy("article_url", "id")
             .agg(F.count_distinct("fetch_id").alias("fetches"), F.min("created_at").alias("first_shown_at"), F.max(fetch).alias("last"))
             .select("article_url", "id", "fetches", "first_shown_at", F.col("last.at").alias("last_shown_at"), F.col("last.fetch_id").alias("fetch_id")))
    stored = comments.select("id", F.lit(True).alias("_stored"))
    return (shown.join(later, "fetch_id").join(stored, "id", "left")
            .select("article_url", "id", "fetches", "first_shown_at", "last_shown_at", "removed_at",
                    F.coalesce("_stored", F.lit(False)).alias("in_store")))


def discussion_lifespan(comments: DataFrame, published: DataFrame) -> DataFrame:
    """Per article: when it was published and when its first, half, nine tenths and last of its comments were seen.

    ``comments`` has ``article_url`` and ``first_seen``. Comments of one scrape share a
    time, so a viral article has few rows by the time they are put in order.
    """
    times = comments.groupBy("article_url", "first_seen").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("article_url")
    so_far = F.sum("n").over(whole.orderBy("first_seen"))
    sums = times.select("article_url", "first_seen", so_far.alias("seen"), F.sum("n").over(whole).alias("comments"))

    def reached(tenths: int):
        return F.min(F.when(10 * F.col("seen") >= tenths * F.col("comments"), F.col("first_seen")))
    spans = sums.groupBy("article_url").agg(
        F.max("comments").alias("comments"), F.min("first_seen").alias("first_at"), reached(5).alias("half_at"),
        reached(9).alias("ninety_at"), F.max("first_seen").alias("last_at"))
    return spans.join(published, "article_url", "left").select(
        "article_url", "published_at", "comments", "first_at", "half_at", "ninety_at", "last_at")

"""Scrape operators: feed articles, their pages, and the comments on them.

The page body is by far the widest column. It is never shuffled: the latest
fetch of each wanted URL is chosen on narrow columns (url, fetch_id,
fetched_at), and the pages are then filtered by a broadcast semi-join on
those fetch ids when their count is within ``BROADCAST_ID_LIMIT``; past that,
a regular shuffle join is used instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key
from kalam.session import checkpoint_root
from kalam.sources import pages as page_src

# Most fetch ids a semi-join broadcasts (8-byte ids: about 40 MB).
BROADCAST_ID_LIMIT = 5_000_000


def feed_articles(entries: DataFrame) -> DataFrame:
    """Per non-null link: presence in the feed and its latest cleaned title.

    latest_title is the title in the latest poll listing the link (largest
    polled_at, then poll_id, then smallest position). One partial aggregate.
    """
    latest = F.struct(F.col("polled_at"), F.col("poll_id"), -F.col("position"))
    return (entries.where(F.col("link").isNotNull())
            .groupBy("link")
            .agg(F.min("polled_at").alias("first_polled_at"),
                 F.max("polled_at").alias("last_polled_at"),
                 F.count_distinct("poll_id").alias("polls"),
                 F.max_by(F.col("title"), latest).alias("latest_title")))


def article_dates(entries: DataFrame) -> DataFrame:
    """Per link, the date in its latest feed item: ``article_url, published_at``."""
    latest = F.struct(F.col("polled_at"), F.col("poll_id"), -F.col("position"))
    return (entries.groupBy(F.col("link").alias("article_url"))
            .agg(F.max_by(F.col("published_at"), latest).alias("published_at")))


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """Per URL, the id of its latest successful fetch (narrow columns only)."""
    good = page_src.successful_fetches(pages).select("url", "fetch_id", "fetched_at")
    return latest_per_key(good, ["url"], [F.col("fetched_at").desc(),
                                          F.col("fetch_id").desc()]).select("url", "fetch_id")


def select_fetches(pages: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Pages whose fetch_id is in ``fetch_ids``, without shuffling the pages
    when the id list is small enough to broadcast."""
    # The ids are written once (a narrow column), so the size check and the
    # join read the same rows without computing them twice.
    checkpoint_root(fetch_ids.sparkSession)
    ids = fetch_ids.select("fetch_id").checkpoint(eager=True)
    if ids.count() <= BROADCAST_ID_LIMIT:
        ids = F.broadcast(ids)
    return pages.join(ids, "fetch_id", "left_semi")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of every URL, with its page body."""
    chosen = select_fetches(page_src.successful_fetches(pages), latest_fetch_ids(pages))
    return chosen.select("url", "fetch_id", "fetched_at", "html")


def parsed_latest_pages_for(spark: SparkSession, pages: DataFrame,
                            links: DataFrame) -> DataFrame:
    """Parse the latest page of each link in ``links`` (column ``link``)."""
    wanted = latest_fetch_ids(pages).join(
        links.select(F.col("link").alias("url")).distinct(), "url", "left_semi")
    chosen = select_fetches(page_src.successful_fetches(pages), wanted)
    return page_src.parse_pages(spark, chosen)


def harvest(spark: SparkSession, articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Every comment of every feed article's latest page.

    ``articles`` has link and latest_title. One row per extracted comment,
    with the article's cleaned title; the same id on two articles stays two
    rows. The article list (one row per link) is checkpointed once because
    both the page choice and the title join read it.
    """
    checkpoint_root(spark)
    articles = articles.checkpoint(eager=True)
    parsed = parsed_latest_pages_for(spark, pages, articles)
    comments = page_src.page_comment_rows(parsed)
    titles = articles.select(F.col("link").alias("article_url"),
                             F.col("latest_title").alias("article_title"))
    return (comments.join(titles, "article_url")
            .select("article_url", "position", "id", "user_comment", "topic",
                    "article_title", "score", "created_at"))


def articles_with_comments(spark: SparkSession, articles: DataFrame,
                           pages: DataFrame) -> DataFrame:
    """Feed articles whose latest page yields comments, with the count."""
    checkpoint_root(spark)
    articles = articles.checkpoint(eager=True)
    parsed = parsed_latest_pages_for(spark, pages, articles)
    counts = (parsed.select(F.col("url").alias("article_url"),
                            F.size("comments").cast("bigint").alias("comments"))
              .where(F.col("comments") > 0))
    titles = articles.select(F.col("link").alias("article_url"),
                             F.col("latest_title").alias("article_title"))
    return counts.join(titles, "article_url").select("article_url", "article_title", "comments")


def feed_page_coverage(articles: DataFrame, pages: DataFrame) -> DataFrame:
    """Per feed article: fetches, successful fetches, last status, verdict."""
    latest = F.struct(F.col("fetched_at"), F.col("fetch_id"))
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    per_url = (pages.groupBy(F.col("url").alias("link"))
               .agg(F.count(F.lit(1)).alias("fetches"),
                    F.count_if(ok).alias("ok_fetches"),
                    F.max_by(F.col("http_status"), latest).alias("last_status")))
    joined = articles.select("link").join(per_url, "link", "left")
    fetches = F.coalesce(F.col("fetches"), F.lit(0)).cast("bigint")
    ok_fetches = F.coalesce(F.col("ok_fetches"), F.lit(0)).cast("bigint")
    return joined.select(
        "link", fetches.alias("fetches"), ok_fetches.alias("ok_fetches"),
        F.col("last_status").cast("int").alias("last_status"),
        F.when(fetches == 0, F.lit("missing"))
        .when(ok_fetches == 0, F.lit("failing"))
        .otherwise(F.lit("ok")).alias("status"))


def article_comment_growth(parsed: DataFrame) -> DataFrame:
    """Per successful fetch: comments and reaction total, and growth since
    the URL's previous successful fetch.

    The window runs over one small row per fetch (no page bodies).
    """
    per_fetch = parsed.select(
        "fetch_id", "url", "fetched_at",
        F.size("comments").cast("bigint").alias("comments"),
        F.aggregate("comments", F.lit(0).cast("bigint"),
                    lambda acc, c: acc + c["score"]).alias("score_total"))
    w = Window.partitionBy("url").orderBy("fetched_at", "fetch_id")
    return per_fetch.select(
        "fetch_id", "url", "fetched_at",
        F.row_number().over(w).cast("int").alias("fetch_index"),
        "comments", "score_total",
        (F.col("comments") - F.coalesce(F.lag("comments").over(w), F.lit(0)))
        .alias("new_comments"))

"""Scrape jobs: from stored feed polls and fetched pages to comment rows.

Each job takes ``(spark, data_dir)`` and reads ``feed_polls`` and/or
``article_pages`` from it with explicit schemas.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.operators import harvest as hv
from kalam.session import join_path, work_dir
from kalam.sources import feed as feed_src
from kalam.sources import pages as page_src
from kalam.sources import snapshot
from kalam.sources.tables import read_table

log = logging.getLogger(__name__)


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_src.feed_entries(feed_src.parse_polls(read_table(spark, data_dir, "feed_polls")))


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hv.feed_articles(_entries(spark, data_dir))


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per item of every well-formed stored feed poll.

    Polls without a readable body are written to a quarantine table.
    """
    rejected_feed_polls(spark, data_dir).write.parquet(work_dir(spark, "feed_quarantine"))
    return _entries(spark, data_dir)


def rejected_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of feed polls with no body or a malformed one, with the reason."""
    polls = read_table(spark, data_dir, "feed_polls")
    return feed_src.rejected_polls(polls, feed_src.parse_polls(polls))


def failed_page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of page fetches that gave no usable page, with the reason."""
    return page_src.failed_fetches(read_table(spark, data_dir, "article_pages"))


FAILED_PAGE_FETCHES_SQL = """
SELECT fetch_id, url, fetched_at, http_status,
       CASE WHEN http_status <> 200 THEN 'http status ' || CAST(http_status AS VARCHAR)
            ELSE 'empty body' END AS reason
FROM article_pages WHERE http_status <> 200 OR html IS NULL
"""


def feed_article_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed link: first and last listing poll, poll count, latest title."""
    return _articles(spark, data_dir)


def latest_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent successful fetch of every URL."""
    return hv.latest_pages(read_table(spark, data_dir, "article_pages"))


LATEST_ARTICLE_PAGES_SQL = """
SELECT url, fetch_id, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
  FROM article_pages WHERE http_status = 200 AND html IS NOT NULL
) WHERE rn = 1
"""


def _parsed_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "article_pages")
    return page_src.parse_pages(spark, page_src.successful_fetches(pages))


def page_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section of every successfully fetched page, from its breadcrumb."""
    return page_src.page_topics(_parsed_fetches(spark, data_dir))


def extract_page_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reader comment of every successfully fetched page."""
    return page_src.page_comment_rows(_parsed_fetches(spark, data_dir))


def article_comment_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and reaction total per fetch, and growth between fetches."""
    return hv.article_comment_growth(_parsed_fetches(spark, data_dir))


def articles_with_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed articles whose latest page yields at least one comment."""
    return hv.articles_with_comments(spark, _articles(spark, data_dir),
                                     read_table(spark, data_dir, "article_pages"))


def feed_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed article: how often its page was fetched and with what result."""
    return hv.feed_page_coverage(_articles(spark, data_dir),
                                 read_table(spark, data_dir, "article_pages"))


def harvest_feed_comments(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Scrape job: every comment of every feed article's latest page.

    Malformed polls and failed fetches go to quarantine tables, and the scraped
    comments are written as a table. Comments per article are written beside it,
    as there may be too many articles for a log; the totals are logged. Returns
    the scraped table as written.
    """
    out = output_dir or work_dir(spark, "harvest")
    polls = read_table(spark, data_dir, "feed_polls")
    pages = read_table(spark, data_dir, "article_pages")
    parsed = feed_src.parse_polls(polls)
    feed_src.rejected_polls(polls, parsed).write.mode("overwrite").parquet(
        join_path(out, "rejected_polls"))
    page_src.failed_fetches(pages).write.mode("overwrite").parquet(
        join_path(out, "failed_fetches"))
    articles = hv.feed_articles(feed_src.feed_entries(parsed))
    scraped = hv.harvest(spark, articles, pages)
    scraped.write.mode("overwrite").parquet(join_path(out, "scraped_comments"))
    result = spark.read.parquet(join_path(out, "scraped_comments"))
    per_article = join_path(out, "comments_per_article")
    (result.groupBy("article_url").agg(F.count(F.lit(1)).alias("comments"))
     .write.mode("overwrite").parquet(per_article))
    summary = spark.read.parquet(per_article).agg(F.count(F.lit(1)).alias("articles"),
                              F.sum("comments").alias("comments")).first()
    log.info("harvest: %s comments from %s articles", summary["comments"], summary["articles"])
    return result


def export_comments_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scrape export: harvested comments as a timestamped UTF-8 CSV
    with a byte-order mark, read back with ids as text."""
    import datetime as dt

    started = dt.datetime.now(dt.timezone.utc)
    root = work_dir(spark, "export")
    rows = harvest_feed_comments(spark, data_dir, join_path(root, "harvest"))
    folder = join_path(root, f"comments_{started:%Y%m%d_%H%M%S}")
    export = rows.select("id", F.col("user_comment").alias("comment"), "topic",
                         "article_title", "article_url", "score")
    snapshot.write_export_csv(export, folder)
    back = snapshot.read_export_csv(spark, folder)
    log.info("export: %d comments written to %s", back.count(), folder)
    return back

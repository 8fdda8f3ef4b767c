"""Fetched article pages: the latest good fetch per URL, and one parse per page.

Each page is parsed once, giving both its section (breadcrumb) and its comments
as an array, so callers either keep one row per fetch or explode the comments.
Only page bodies are shipped to Python, few at a time, and errors are kept per
page (a page that fails to parse yields no comments and a reason).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kalam.functions.html import page_comments, page_topic, parse_html
from kalam.operators.latest import latest_per_key

COMMENT_STRUCT = StructType([
    StructField("position", IntegerType()),
    StructField("id", StringType()),
    StructField("user_comment", StringType()),
    StructField("score", LongType()),
])

PAGE_CONTENT = StructType([
    StructField("topic", StringType()),
    StructField("parse_error", StringType()),
    StructField("comments", ArrayType(COMMENT_STRUCT)),
])


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a page body."""
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def failed_fetches(pages: DataFrame) -> DataFrame:
    """Quarantine of fetches that gave no usable page, with a reason."""
    return (pages.where((F.col("http_status") != 200) | F.col("html").isNull())
            .select("fetch_id", "url", "fetched_at", "http_status",
                    F.when(F.col("http_status") != 200,
                           F.concat(F.lit("http status "), F.col("http_status").cast("string")))
                    .otherwise(F.lit("empty body")).alias("reason")))


def latest_article_pages(pages: DataFrame) -> DataFrame:
    """Per URL, its most recent successful fetch (ties: larger fetch_id)."""
    good = successful_fetches(pages).select("url", "fetch_id", "fetched_at", "html")
    return latest_per_key(good, ["url"], [F.col("fetched_at").desc(), F.col("fetch_id").desc()])


def _content(html: str) -> tuple[str, str | None, list[dict]]:
    try:
        root = parse_html(html)
        return page_topic(root), None, page_comments(root)
    except Exception as exc:  # one bad page must not fail the others
        return "unknown", f"{type(exc).__name__}: {exc}", []


def parse_pages(spark: SparkSession, fetches: DataFrame) -> DataFrame:
    """Parse each fetch once: fetch_id, url, fetched_at, topic, error, comments.

    ``fetches`` must hold successful fetches (see ``successful_fetches``).
    When the input has fewer partitions than the cluster has cores, it is
    spread out first so the Python parse runs on every core.
    """
    cols = fetches.where(F.col("html").isNotNull()).select("fetch_id", "url", "fetched_at", "html")
    cores = spark.sparkContext.defaultParallelism
    if cols.rdd.getNumPartitions() < cores:
        cols = cols.repartition(cores, "fetch_id")
    # Pages are long. A function of single rows gets about a hundred of them at a time,
    # an Arrow batch has 10,000. Called nondeterministic, it runs once per page, however
    # many of its fields are used.
    content = F.udf(_content, PAGE_CONTENT, useArrow=False).asNondeterministic()
    return (cols.select("fetch_id", "url", "fetched_at", content("html").alias("page"))
            .select("fetch_id", "url", "fetched_at", "page.*"))


def page_topics(parsed: DataFrame) -> DataFrame:
    return parsed.select("fetch_id", "url", "topic")


def page_comment_rows(parsed: DataFrame) -> DataFrame:
    """One row per extracted comment, with the page's topic and fetch time."""
    return (parsed.select("fetch_id", "url", "fetched_at", "topic",
                          F.explode("comments").alias("c"))
            .select("fetch_id", F.col("c.position").alias("position"),
                    F.col("c.id").alias("id"), F.col("c.user_comment").alias("user_comment"),
                    "topic", F.col("url").alias("article_url"),
                    F.col("c.score").alias("score"), F.col("fetched_at").alias("created_at")))

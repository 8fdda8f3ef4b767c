"""Batch ingest job: scrape, label and upsert both stores.

The scrape job's comments get a model label and are upserted by id into the
master store and into the processed table. Both stores are versioned, so a
retried run writes the same versions again instead of adding rows; if either
write fails, the job fails and neither store advances past its committed
version.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key
from kalam.operators.reconcile import latest_records
from kalam.operators.sentiment import LinearSentimentModel
from kalam.plans.scrape import extract_page_comments, feed_article_presence, harvest_feed_comments
from kalam.plans.stores import MasterStore, ProcessedTable
from kalam.schema import COMMENT_COLUMNS
from kalam.session import join_path, work_dir
from kalam.sources import events
from kalam.sources.tables import read_table

log = logging.getLogger(__name__)

# Per id, the scraped row that wins: latest scrape, then position, then URL.
WINNER_KEYS = ["created_at", "position", "article_url"]


def labelled_harvest(spark: SparkSession, data_dir: str, harvest_dir: str) -> DataFrame:
    """Scraped comments with their model label, plus the ordering columns."""
    harvested = harvest_feed_comments(spark, data_dir, harvest_dir)
    model = LinearSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                 read_table(spark, data_dir, "token_weights"))
    keyed = harvested.withColumn("_key", F.concat_ws("/", "article_url",
                                                     F.col("position").cast("string")))
    scored = model.scored(keyed, text_col="user_comment", key="_key")
    return scored.select(*[c for c in COMMENT_COLUMNS if c != "sentiment"],
                         F.col("model_sentiment").alias("sentiment"), "position")


def ingest_pages_to_master(spark: SparkSession, data_dir: str,
                           root: str | None = None) -> DataFrame:
    """Harvest, label and upsert; returns the master store afterwards."""
    root = root or work_dir(spark, "ingest_pages")
    master = read_table(spark, data_dir, "master_comments")
    store = MasterStore(spark, root, base=master)
    processed = ProcessedTable(spark, root)
    processed.ensure(master, dt.datetime.now(dt.timezone.utc))
    batch = labelled_harvest(spark, data_dir, join_path(root, "harvest"))
    handled = store.apply(batch, WINNER_KEYS)
    processed.upsert(batch, dt.datetime.now(dt.timezone.utc), batch_keys=WINNER_KEYS)
    log.info("ingest: %d scraped comments upserted into both stores", handled)
    return store.read()


def rebuild_master_from_raw(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild a lost master store from all archived pages and the comment topics.

    Per id the version that arrived last wins, a page before a record at the same
    time. Only winners get a title and a label. The store and the records that can't
    be decoded are written under ``root``, a new folder unless given.
    """
    root = root or work_dir(spark, "rebuild")
    records = read_table(spark, data_dir, "comment_events")
    events.rejected_records(records).write.parquet(join_path(root, "rejected_records"))
    fields = ["id", "article_url", "user_comment", "topic", F.col("score").cast("bigint").alias("score"), "created_at"]
    pages = extract_page_comments(spark, data_dir).select(
        *fields, F.lit(None).cast("string").alias("article_title"), F.lit("page").alias("source"),
        F.col("created_at").alias("arrived"), F.col("fetch_id").alias("_major"), F.col("position").cast("bigint").alias("_minor"))
    sent = latest_records(events.decode_records(records)).select(
        *fields, "article_title", F.lit("event").alias("source"), F.col("timestamp").alias("arrived"),
        F.lit(None).cast("bigint").alias("_major"), F.lit(None).cast("bigint").alias("_minor"))
    order = [F.col(c).desc() for c in ("arrived", "source", "_major", "_minor")]
    newest = latest_per_key(pages.unionByName(sent), ["id"], order)
    titles = feed_article_presence(spark, data_dir).select(F.col("link").alias("article_url"), "latest_title")
    from_page = F.col("source") == "page"
    named = newest.join(titles, "article_url", "left").withColumn(
        "article_title", F.when(from_page, F.col("latest_title")).otherwise(F.col("article_title")))
    model = LinearSentimentModel(read_table(spark, data_dir, "vocabulary"), read_table(spark, data_dir, "token_weights"))
    # The winners are scored once they are stored, so they are chosen only once.
    named.select(*[c for c in COMMENT_COLUMNS if c != "sentiment"], "source").write.parquet(join_path(root, "winners"))
    scored = model.scored(spark.read.parquet(join_path(root, "winners"))).withColumnRenamed("model_sentiment", "sentiment")
    scored.select(*COMMENT_COLUMNS, "source").write.parquet(join_path(root, "master"))
    return spark.read.parquet(join_path(root, "master"))

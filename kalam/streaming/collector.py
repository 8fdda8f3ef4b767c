"""The live collector: from feed polls and page fetches to both comment stores.

A fetched page counts once a poll from before the fetch lists its article, and the
article's title is the one in the last such poll. Polls and pages arrive on their
own and either may run ahead. So both are kept by article: ``entries`` holds the
feed items seen, ``comments`` the labelled comments of every page. A batch
brings together what it adds with what is kept for the same articles:

- comments of new pages take the title that the polls known so far give them;
- a poll that arrives after pages fetched later than it gives those pages
  their title, or a newer one.

What results is upserted into the master store and the processed table. Each
document carries the fetch and the poll it comes from, and the latest of these
wins, whatever the order of arrival. All four tables advance with one commit
per batch; a batch that fails anywhere is repeated as a whole.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.operators.sentiment import LinearSentimentModel
from kalam.operators.stores import processed_form
from kalam.schema import COMMENT_COLUMNS, PROCESSED_COLUMNS
from kalam.session import join_path, work_dir
from kalam.sources import feed, pages
from kalam.sources.tables import read_table, stream_table
from kalam.streaming.state import ChangeLog, Commits

log = logging.getLogger(__name__)

PASS_EVERY = "20 seconds"
ENTRY_COLUMNS = ["link", "polled_at", "poll_id", "position", "title"]
PAGE_COMMENT_COLUMNS = ["article_url", "fetch_id", "position", "id", "user_comment", "topic", "score",
                        "created_at", "sentiment"]
# The latest fetch of a comment wins, and for one fetch the latest poll before it.
VERSION = ["created_at", "fetch_id", "position", "listed_at", "listed_poll", "listed_place"]


def arrivals(spark: SparkSession, data_dir: str, max_polls: int | None = None,
             max_pages: int | None = None) -> DataFrame:
    """Polls and page fetches as one stream with a column for each kind, one of them null.

    The limits are files per batch.
    """
    def one(kind: str, table: str, most: int | None) -> DataFrame:
        stream = stream_table(spark, data_dir, table, most)
        return stream.select(F.struct(*stream.columns).alias(kind))
    return (one("poll", "feed_polls", max_polls)
            .unionByName(one("page", "article_pages", max_pages), allowMissingColumns=True))


def titled(comments: DataFrame, entries: DataFrame) -> DataFrame:
    """Comments of pages that a poll from before the fetch lists, with the last such poll's title.

    One pass over polls and fetches of an article in order of time.
    """
    listed = F.struct("title", "polled_at", "poll_id", (-F.col("position")).alias("place"))
    fetches = comments.select("article_url", "fetch_id", F.col("created_at").alias("at")).distinct()
    times = (entries.select(F.col("link").alias("article_url"), F.col("polled_at").alias("at"), listed.alias("listed"))
             .unionByName(fetches, allowMissingColumns=True))
    order = [F.col("at"), F.col("fetch_id").asc_nulls_first(), F.col("listed.poll_id"), F.col("listed.place")]
    last = F.last("listed", ignorenulls=True).over(
        Window.partitionBy("article_url").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    found = (times.withColumn("listed", last).where(F.col("fetch_id").isNotNull() & F.col("listed").isNotNull())
             .select("fetch_id", F.col("listed.title").alias("article_title"), F.col("listed.polled_at").alias("listed_at"),
                     F.col("listed.poll_id").alias("listed_poll"), F.col("listed.place").alias("listed_place")))
    return comments.join(found, "fetch_id")


class LiveCollector:
    """The collector's tables under ``root`` and what a batch does to them."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str):
        self.spark = spark
        self.root = root
        self.model = LinearSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                          read_table(spark, data_dir, "token_weights"))
        self.commits = Commits(spark, root)
        master = read_table(spark, data_dir, "master_comments")

        def store(name: str, columns: list[str], **more) -> ChangeLog:
            return ChangeLog(spark, root, columns, commits=self.commits, name=name, **more)
        self.entries = store("entries", ENTRY_COLUMNS, order=[], key="link",
                             unique=["link", "poll_id", "position"])
        self.comments = store("comments", PAGE_COMMENT_COLUMNS, order=[], key="article_url",
                              unique=["fetch_id", "position"])
        self.master = store("master", COMMENT_COLUMNS, order=VERSION, base=master)
        self.processed = store("processed", PROCESSED_COLUMNS, order=VERSION,
                               base=processed_form(master, dt.datetime.now(dt.timezone.utc)))

    def _page_comments(self, fetches: DataFrame) -> DataFrame:
        """Labelled comments of new pages; a page that can't be parsed has none."""
        rows = pages.page_comment_rows(pages.parse_pages(self.spark, pages.successful_fetches(fetches)))
        keyed = rows.withColumn("_key", F.concat_ws("/", "fetch_id", "position"))
        return self.model.scored(keyed, key="_key").withColumnRenamed("model_sentiment", "sentiment")

    def _known(self, store: ChangeLog, batch_id: int, keys: DataFrame) -> DataFrame | None:
        """What earlier batches stored for the given articles."""
        runs = self.commits.runs(before=batch_id).get(store.name)
        return store.view(before=batch_id, keys=keys).select(*store.columns) if runs else None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        polls = batch.where("poll IS NOT NULL").select("poll.*")
        entries = feed.feed_entries(feed.parse_polls(polls)).where("link IS NOT NULL")
        new_entries = self.entries.write(batch_id, entries)
        new_comments = self.comments.write(
            batch_id, self._page_comments(batch.where("page IS NOT NULL").select("page.*")))
        comments, listed = new_comments, new_entries
        if new_entries is not None:
            first = new_entries.groupBy(F.col("link").alias("article_url")).agg(F.min("polled_at").alias("_first"))
            earlier = self._known(self.comments, batch_id, first.select("article_url"))
            if earlier is not None:
                late = earlier.join(first, "article_url").where("created_at >= _first").drop("_first")
                comments = late if comments is None else comments.unionByName(late)
        if comments is not None:
            known = self._known(self.entries, batch_id, comments.select(F.col("article_url").alias("link")).distinct())
            if known is not None:
                listed = known if listed is None else listed.unionByName(known)
        if comments is not None and listed is not None:
            self._upsert(batch_id, titled(comments, listed))
        self.commits.commit(batch_id)

    def _upsert(self, batch_id: int, versions: DataFrame) -> None:
        versions = versions.persist()
        try:
            self.master.write(batch_id, versions)
            stored_at = dt.datetime.now(dt.timezone.utc)
            self.processed.write(batch_id, versions.withColumn("score", F.col("score").cast("double"))
                                 .withColumn("stored_at", F.lit(stored_at).cast("timestamp")))
            saved = versions.groupBy("article_url").agg(F.count(F.lit(1)).alias("comments"))
            path = join_path(self.root, "saved_per_article", f"batch={batch_id}")
            saved.write.mode("overwrite").parquet(path)
            total = self.spark.read.parquet(path).agg(F.count(F.lit(1)).alias("articles"), F.sum("comments").alias("comments")).first()
            log.info("batch %d: %s comments of %s articles saved", batch_id, total["comments"], total["articles"])
        finally:
            versions.unpersist()

    def view(self) -> DataFrame:
        """The master store."""
        return self.master.view().select(*COMMENT_COLUMNS)


def start_live_collector(spark: SparkSession, data_dir: str, root: str, trigger: str | None = PASS_EVERY,
                         max_polls: int | None = None, max_pages: int | None = None):
    """Start the collector, or resume it with the same ``root``; it makes a pass every ``trigger``.

    Without a trigger it handles what has arrived and stops. Returns the collector
    and its running query.
    """
    collector = LiveCollector(spark, data_dir, root)
    writer = (arrivals(spark, data_dir, max_polls, max_pages).writeStream.foreachBatch(collector.process)
              .option("checkpointLocation", join_path(root, "checkpoint")))
    if trigger:
        return collector, writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return collector, query


def collect_live_comments(spark: SparkSession, data_dir: str, root: str | None = None,
                          max_polls: int | None = None, max_pages: int | None = None) -> DataFrame:
    """Collect from all stored polls and pages; returns the master store."""
    collector, _ = start_live_collector(spark, data_dir, root or work_dir(spark, "collector"), None, max_polls, max_pages)
    return collector.view()

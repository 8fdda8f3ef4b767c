"""Structured Streaming jobs over the log, the comment topics and the pages.

Every job writes through ``foreachBatch`` into stores from ``state`` that are
idempotent per batch id, with its checkpoint and stores under one job folder
(a new one per run unless given). The ``(spark, data_dir)`` functions run a
job over everything currently stored (``availableNow``) and return its final
result; ``start_*`` variants take a trigger for continuous operation.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kalam.operators import topics
from kalam.operators import dashboard as dash
from kalam.operators.sentiment import LinearSentimentModel
from kalam.operators.stores import processed_form
from kalam.schema import (
    COMMENT_COLUMNS,
    MASTER_SCHEMA,
    OBSERVATION_COLUMNS,
    OBSERVATION_SCHEMA,
    PROCESSED_COLUMNS,
)
from kalam.session import join_path, work_dir
from kalam.sources import events as ev
from kalam.sources import pages as page_src
from kalam.sources.tables import read_table
from kalam.operators.latest import latest_per_key
from kalam.streaming import latest_state, sources
from kalam.streaming.state import ChangeLog, Commits, KeyedResult, VersionedAggregate

log = logging.getLogger(__name__)

DASHBOARD_TRIGGER = "5 seconds"
CHECKPOINT_TRIGGER = "5 seconds"

TOPIC_MEASURES = ["n", "score_sum", "score_n", "positive_count", "negative_count",
                  "neutral_count"]
TREND_MEASURES = ["comments", "positive_count", "negative_count", "neutral_count"]


def run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
        trigger: str | None = None, name: str | None = None, output_mode: str = "append"):
    """Start ``stream`` into ``handler`` (a foreachBatch function).

    ``trigger`` None processes everything available and stops; otherwise it
    is a processing-time interval and the running query is returned.
    """
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


# --- measures ------------------------------------------------------------------

def _flag(cond: Column, sign: Column) -> Column:
    return F.when(cond, sign).otherwise(F.lit(0)).cast("bigint")


def topic_contributions(rows: DataFrame, sign: int, per: tuple[str, ...] = ()) -> DataFrame:
    """Each comment's share of the sums per topic (null topic kept) and ``per``."""
    s = F.lit(sign).cast("bigint")
    return rows.select(
        *per, "topic", s.alias("n"),
        (F.coalesce(F.col("score"), F.lit(0)) * s).cast("bigint").alias("score_sum"),
        _flag(F.col("score").isNotNull(), s).alias("score_n"),
        _flag(F.col("sentiment") == "positive", s).alias("positive_count"),
        _flag(F.col("sentiment") == "negative", s).alias("negative_count"),
        _flag(F.col("sentiment") == "neutral", s).alias("neutral_count"))


def trend_contributions(rows: DataFrame, sign: int, window: str = "1 day") -> DataFrame:
    s = F.lit(sign).cast("bigint")
    return rows.where(F.col("topic").isNotNull()).select(
        topics.window_start(F.col("created_at"), window).alias("window_start"), "topic",
        s.alias("comments"),
        _flag(F.col("sentiment") == "positive", s).alias("positive_count"),
        _flag(F.col("sentiment") == "negative", s).alias("negative_count"),
        _flag(F.col("sentiment") == "neutral", s).alias("neutral_count"))


def topic_measures(agg: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """The trending table's columns but the rank, from the sums per topic and ``per``."""
    return (agg.where(F.col("topic").isNotNull())
            .select(*per, "topic", F.col("n").alias("times_mentioned"),
                    F.col("score_sum").cast("double").alias("score_sum"),
                    F.try_divide(F.col("score_sum").cast("double"),
                                 F.col("score_n").cast("double")).alias("mean_score"),
                    "positive_count", "negative_count", "neutral_count"))


def trending_from_measures(agg: DataFrame) -> DataFrame:
    return topics.rank_by(topic_measures(agg), topics.trending_order()).select(
        *topics.TRENDING_COLUMNS, "rank")


def insights_from_measures(agg: DataFrame) -> DataFrame:
    rollup = agg.select("topic", F.col("n").alias("times_mentioned"), "positive_count",
                        "negative_count", "neutral_count")
    return topics.insights_from_rollup(rollup)


# --- latest view over the observation log ---------------------------------------

class LogViewJob:
    """Maintains the latest comment per id over the log, on top of a base.

    Per micro-batch: copies of a seq count once, the batch's latest row per
    id is compared with the id's current version, the winners are stored as
    the batch's changes, and every registered aggregate receives minus the
    superseded version plus the new one.

    Two ways to find the current versions:

    - ``lookup="scan"`` (default): read the store for the batch's ids only.
      Change partitions are bucketed by id, so only the buckets the batch
      touches are read; all work stays in the JVM.
    - ``lookup="state"``: keep the latest version per id in the streaming
      state store (``latest_state``), seeded from the base. No store read per
      batch, but one Python call per changed id and per seeded id, so it
      suits small stores with frequent small batches.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None,
                 aggregates: list[tuple[VersionedAggregate, Callable[[DataFrame, int], DataFrame]]]
                 = (), after_batch: Callable[[int], None] | None = None,
                 lookup: str = "scan"):
        self.spark = spark
        self.base = base
        self.lookup = lookup
        self.store = ChangeLog(spark, join_path(root, "store"), COMMENT_COLUMNS, ["seq"],
                               base=base, schema=OBSERVATION_SCHEMA)
        self.aggregates = list(aggregates)
        self.after_batch = after_batch
        start = base if base is not None else spark.createDataFrame([], MASTER_SCHEMA)
        for agg, contrib in self.aggregates:
            agg.initialize(contrib(start, 1))

    def changes(self, observations: DataFrame) -> DataFrame:
        """What the batch function receives for a stream of observations."""
        if self.lookup == "state":
            return latest_state.latest_version_changes(observations, self.base)
        return observations

    def _scan_changes(self, rows: DataFrame, batch_id: int) -> DataFrame:
        old = self.store.view(before=batch_id, keys=rows.select("id"))
        old = old.select(*[F.col(c).alias(f"old_{c}") for c in old.columns])
        joined = rows.join(old, rows["id"] == old["old_id"], "left")
        wins = (F.col("old_id").isNull() | F.col("old_seq").isNull()
                | (F.col("seq") > F.col("old_seq")))
        values = [c for c in COMMENT_COLUMNS if c != "id"]
        return joined.where(wins).select(
            "id", "seq", *values, F.col("old_id").isNotNull().alias("had_old"),
            *[F.col(f"old_{c}") for c in values])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cached = []
        try:
            if self.lookup == "state":
                changes = batch.persist()
            else:
                # The batch's latest row per id is read three times (bucket
                # list, lookup, join), so it is kept for the batch.
                rows = latest_per_key(batch.dropDuplicates(["seq"]), ["id"],
                                      [F.col("seq").desc()]).persist()
                cached.append(rows)
                changes = self._scan_changes(rows, batch_id).persist()
            cached.append(changes)
            self.store.write(batch_id, latest_state.new_rows(changes))
            superseded = latest_state.old_rows(changes)
            new = latest_state.new_rows(changes).select(*COMMENT_COLUMNS)
            for agg, contrib in self.aggregates:
                agg.apply(batch_id, contrib(superseded, -1).unionByName(contrib(new, 1)))
        finally:
            for df in cached:
                df.unpersist()
        if self.after_batch:
            self.after_batch(batch_id)

    def view(self) -> DataFrame:
        return self.store.view().select(*OBSERVATION_COLUMNS)


def _log_job(spark: SparkSession, data_dir: str, name: str, with_base: bool = True,
             topic_agg: bool = False, trend_agg: bool = False, publish: bool = False,
             max_files: int | None = None, root: str | None = None, lookup: str = "scan"):
    root = root or work_dir(spark, name)
    base = read_table(spark, data_dir, "master_comments") if with_base else None
    aggs = []
    topic_table = trend_table = None
    if topic_agg:
        topic_table = VersionedAggregate(spark, join_path(root, "topics"), ["topic"],
                                         TOPIC_MEASURES, "n")
        aggs.append((topic_table, topic_contributions))
    if trend_agg:
        trend_table = VersionedAggregate(spark, join_path(root, "trend"),
                                         ["window_start", "topic"], TREND_MEASURES, "comments")
        aggs.append((trend_table, trend_contributions))

    def publish_batch(batch_id: int) -> None:
        measures = topic_table.read()
        payload = dash.dashboard_payload(trending_from_measures(measures),
                                         insights_from_measures(measures))
        payload.write.mode("overwrite").text(join_path(root, "published", f"b={batch_id}"))
        log.info("dashboard published after batch %d", batch_id)

    job = LogViewJob(spark, root, base, aggs, publish_batch if publish else None, lookup)
    run(job.changes(sources.log_stream(spark, data_dir, max_files)), job.process,
        join_path(root, "checkpoint"), output_mode="update" if lookup == "state" else "append")
    return job, topic_table, trend_table


def stream_trending_topics(spark: SparkSession, data_dir: str, max_files: int | None = None,
                           root: str | None = None, lookup: str = "scan") -> DataFrame:
    """Trending table maintained incrementally over the log as a stream."""
    _, topic_table, _ = _log_job(spark, data_dir, "stream_trending", topic_agg=True,
                                 max_files=max_files, root=root, lookup=lookup)
    return trending_from_measures(topic_table.read())


def stream_sentiment_insights(spark: SparkSession, data_dir: str,
                              max_files: int | None = None) -> DataFrame:
    """Sentiment shares maintained incrementally over the log as a stream."""
    _, topic_table, _ = _log_job(spark, data_dir, "stream_insights", topic_agg=True,
                                 max_files=max_files)
    return insights_from_measures(topic_table.read())


def stream_sentiment_trend(spark: SparkSession, data_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Daily label counts per topic, maintained over the log as a stream."""
    _, _, trend_table = _log_job(spark, data_dir, "stream_trend", trend_agg=True,
                                 max_files=max_files)
    return trend_table.read().select("window_start", "topic", "comments", "positive_count",
                                     "negative_count", "neutral_count")


def start_stream_dashboard(spark: SparkSession, data_dir: str, root: str,
                           trigger: str = DASHBOARD_TRIGGER):
    """Start the live dashboard: after every batch (every ``trigger``), the
    trending table and insights are republished under ``root/published``.
    Restarting with the same ``root`` resumes from the checkpoint."""
    base = read_table(spark, data_dir, "master_comments")
    topic_table = VersionedAggregate(spark, join_path(root, "topics"), ["topic"],
                                     TOPIC_MEASURES, "n")

    def publish_batch(batch_id: int) -> None:
        measures = topic_table.read()
        payload = dash.dashboard_payload(trending_from_measures(measures),
                                         insights_from_measures(measures))
        payload.write.mode("overwrite").text(join_path(root, "published", f"b={batch_id}"))

    job = LogViewJob(spark, root, base, [(topic_table, topic_contributions)], publish_batch)
    return run(job.changes(sources.log_stream(spark, data_dir)), job.process,
               join_path(root, "checkpoint"), trigger)


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live dashboard: republish trending and insights after every batch."""
    _, topic_table, _ = _log_job(spark, data_dir, "stream_dashboard", topic_agg=True,
                                 publish=True)
    return trending_from_measures(topic_table.read())


def replay_history(spark: SparkSession, data_dir: str, view_name: str = "comment_history",
                   max_files: int | None = None) -> DataFrame:
    """Replay the whole log with a new checkpoint into a new, empty store and
    register the latest rows as a temporary view for ad-hoc SQL."""
    job, _, _ = _log_job(spark, data_dir, "replay_history", with_base=False,
                         max_files=max_files)
    result = job.view()
    result.createOrReplaceTempView(view_name)
    return result


# --- fan-out into both stores ---------------------------------------------------

def stream_fan_out_stores(spark: SparkSession, data_dir: str, max_files: int | None = None,
                          root: str | None = None) -> DataFrame:
    """Write every log batch to the master store and the processed table.

    One commit makes both writes of a batch visible, so no reader sees one
    without the other; if either fails, the batch is replayed. Returns the
    processed table after the whole log. With an earlier run's ``root`` it goes on
    from there.
    """
    root = root or work_dir(spark, "fan_out")
    commits = Commits(spark, root)
    master = read_table(spark, data_dir, "master_comments")
    master_store = ChangeLog(spark, root, COMMENT_COLUMNS, ["seq"], base=master,
                             commits=commits, name="master")
    loaded_at = dt.datetime.now(dt.timezone.utc)
    processed_store = ChangeLog(spark, root, PROCESSED_COLUMNS, ["seq"],
                                base=processed_form(master, loaded_at), commits=commits,
                                name="processed")

    def handler(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["seq"]).persist()
        try:
            stored_at = dt.datetime.now(dt.timezone.utc)
            master_store.write(batch_id, rows.select(*OBSERVATION_COLUMNS))
            processed_store.write(batch_id, rows.select(
                *[F.col(c) for c in PROCESSED_COLUMNS if c not in ("score", "stored_at")],
                F.col("score").cast("double").alias("score"),
                F.lit(stored_at).cast("timestamp").alias("stored_at"), "seq"))
            commits.commit(batch_id)
        finally:
            rows.unpersist()

    run(sources.log_stream(spark, data_dir, max_files), handler, join_path(root, "checkpoint"))
    return processed_store.view().select(*PROCESSED_COLUMNS)


# --- comment topics -----------------------------------------------------------------

def typed_batch(batch: DataFrame, prefix: str = ev.DEFAULT_PREFIX) -> DataFrame:
    """A batch's comment records, decoded and with the reason where that fails.

    Files may hold any number of records, so they are dealt out to all tasks first.
    """
    return ev.typed_records(ev.with_prefix(batch, prefix).repartition("topic", "partition", "offset"))


class IngestJob:
    """Decode, quarantine, label and upsert comment records per batch.

    The master store's view holds, per id, the accepted record with the
    latest (timestamp, partition, offset); master_comments rows stand until a
    record for their id arrives.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame,
                 model: LinearSentimentModel, prefix: str = ev.DEFAULT_PREFIX):
        self.spark = spark
        self.root = root
        self.model = model
        self.prefix = prefix
        self.store = ChangeLog(spark, join_path(root, "master"), COMMENT_COLUMNS,
                               ["_ts", "_partition", "_offset"], base=base)
        self.quarantine = join_path(root, "quarantine")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        typed = typed_batch(batch, self.prefix).persist()
        try:
            bad = typed.where(F.col("reason").isNotNull() | F.col("id").isNull()).select(
                "kafka_topic", "partition", "offset", "value",
                F.coalesce(F.col("reason"), F.lit("missing id")).alias("reason"))
            bad.write.mode("overwrite").parquet(join_path(self.quarantine, f"batch={batch_id}"))
            good = typed.where(F.col("reason").isNull() & F.col("id").isNotNull())
            scored = self.model.scored(good.withColumn(
                "_key", F.concat_ws("/", "kafka_topic", F.col("partition").cast("string"),
                                    F.col("offset").cast("string"))), key="_key")
            rows = scored.select(
                "id", "article_title", "article_url", "user_comment", "topic",
                F.col("score").cast("bigint").alias("score"), "created_at",
                F.col("model_sentiment").alias("sentiment"),
                F.col("timestamp").alias("_ts"), F.col("partition").alias("_partition"),
                F.col("offset").alias("_offset"))
            self.store.write(batch_id, rows)
        finally:
            typed.unpersist()

    def view(self) -> DataFrame:
        return self.store.view().select(*COMMENT_COLUMNS)


def start_stream_ingest(spark: SparkSession, data_dir: str, root: str,
                        records: DataFrame | None = None, trigger: str | None = CHECKPOINT_TRIGGER,
                        max_files: int | None = None):
    """Start (or resume, with the same ``root``) the ingest of comment records.

    Checkpoint and stores live under ``root``; restarting with the same root
    continues from the last committed batch and replays an interrupted one.
    """
    model = LinearSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                 read_table(spark, data_dir, "token_weights"))
    job = IngestJob(spark, root, read_table(spark, data_dir, "master_comments"), model)
    stream = records if records is not None else sources.stored_comment_records(
        spark, data_dir, max_files)
    query = run(stream, job.process, join_path(root, "checkpoint"), trigger)
    return job, query


def stream_ingest_events(spark: SparkSession, data_dir: str,
                         max_files: int | None = None) -> DataFrame:
    """Ingest every stored comment record and return the master store."""
    job, _ = start_stream_ingest(spark, data_dir, work_dir(spark, "ingest"), trigger=None,
                                 max_files=max_files)
    return job.view()


def resume_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None
                         ) -> DataFrame:
    """Run the ingest, stop it, and resume it from its checkpoint.

    The second start finds the first's committed offsets and stores, so it
    neither loses nor repeats records; the master store is returned.
    """
    root = root or work_dir(spark, "ingest_resumable")
    _, query = start_stream_ingest(spark, data_dir, root, max_files=1)
    while query.isActive and not query.recentProgress:
        query.awaitTermination(1)
    query.stop()
    job, _ = start_stream_ingest(spark, data_dir, root, trigger=None)
    return job.view()


def _batch_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("basePath", root).parquet(root).drop("batch")


def stream_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decodable comment record, labelled by the model as it arrives."""
    root = work_dir(spark, "score_events")
    model = LinearSentimentModel(read_table(spark, data_dir, "vocabulary"),
                                 read_table(spark, data_dir, "token_weights"))

    def handler(batch: DataFrame, batch_id: int) -> None:
        typed = typed_batch(batch).persist()
        try:
            typed.where(F.col("reason").isNotNull()).select(
                "kafka_topic", "partition", "offset", "value", "reason").write.mode(
                "overwrite").parquet(join_path(root, "quarantine", f"batch={batch_id}"))
            good = typed.where(F.col("reason").isNull()).withColumn(
                "_key", F.concat_ws("/", "kafka_topic", F.col("partition").cast("string"),
                                    F.col("offset").cast("string")))
            scored = model.scored(good, key="_key").select(
                "kafka_topic", "partition", "offset", "id", "user_comment", "topic",
                "article_url", "score", "created_at",
                F.col("model_sentiment").alias("sentiment"))
            scored.write.mode("overwrite").parquet(join_path(root, "scored", f"batch={batch_id}"))
        finally:
            typed.unpersist()

    run(sources.stored_comment_records(spark, data_dir), handler, join_path(root, "checkpoint"))
    return _batch_table(spark, join_path(root, "scored"))


def stream_with_proctime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded comment records stamped with their batch's processing time."""
    root = work_dir(spark, "proctime")

    def handler(batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now(dt.timezone.utc)
        (ev.decode_records(batch)
         .select("kafka_topic", "partition", "offset", "id", "created_at",
                 F.lit(stamp).cast("timestamp").alias("proctime"))
         .write.mode("overwrite").parquet(join_path(root, "out", f"batch={batch_id}")))

    run(sources.stored_comment_records(spark, data_dir), handler, join_path(root, "checkpoint"))
    return _batch_table(spark, join_path(root, "out"))


# --- streaming aggregations over the raw log ---------------------------------------

def _running_aggregate(spark: SparkSession, data_dir: str, name: str, keys: list[str],
                       aggs: list[Column]) -> DataFrame:
    """A Spark streaming aggregation whose updated groups are merged per batch."""
    root = work_dir(spark, name)
    result = KeyedResult(spark, join_path(root, "result"), keys)
    stream = sources.log_stream(spark, data_dir).groupBy(*keys).agg(*aggs)

    def handler(updated: DataFrame, batch_id: int) -> None:
        result.merge(batch_id, updated)
        log.info("%s updated after batch %d", name, batch_id)

    query = (stream.writeStream.outputMode("update").foreachBatch(handler)
             .option("checkpointLocation", join_path(root, "checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return result.read()


def stream_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-topic summary of every log row, as a streaming aggregation."""
    return _running_aggregate(
        spark, data_dir, "stream_topic_summary", ["topic"],
        [F.count(F.lit(1)).alias("comment_count"),
         F.avg(F.col("score").cast("double")).alias("avg_score"),
         F.min("created_at").alias("earliest_comment"),
         F.max("created_at").alias("latest_comment")])


def stream_comments_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of log rows per article, as a streaming aggregation."""
    return _running_aggregate(spark, data_dir, "stream_per_article",
                              ["article_url", "article_title"],
                              [F.count(F.lit(1)).alias("handled")])


HARVESTED_SCHEMA = StructType([
    StructField("id", StringType()), StructField("fetch_id", LongType()),
    StructField("position", IntegerType()), StructField("user_comment", StringType()),
    StructField("topic", StringType()), StructField("article_url", StringType()),
    StructField("score", LongType()), StructField("created_at", TimestampType())])


# --- pages ----------------------------------------------------------------------------

def stream_harvest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract comments from page fetches as they arrive; keep the latest
    version of each comment id (latest fetch, then fetch id, then position)."""
    root = work_dir(spark, "harvest_pages")
    columns = ["id", "fetch_id", "position", "user_comment", "topic", "article_url", "score",
               "created_at"]
    store = ChangeLog(spark, join_path(root, "comments"), columns,
                      ["created_at", "fetch_id", "position"], schema=HARVESTED_SCHEMA)

    def handler(batch: DataFrame, batch_id: int) -> None:
        good = page_src.successful_fetches(batch)
        rows = page_src.page_comment_rows(page_src.parse_pages(spark, good))
        store.write(batch_id, rows.select(*columns))

    run(sources.pages_stream(spark, data_dir), handler, join_path(root, "checkpoint"))
    return store.view().select(*columns)


# --- the same final results in SQL ------------------------------------------------

def _record_scoring_sql() -> str:
    from kalam.plans.events import DECODE_COMMENT_EVENTS_SQL
    from kalam.plans.model import SCORING_SQL, token_sql

    def key(t: str) -> str:
        return (f"{t}kafka_topic || '/' || CAST({t}partition AS VARCHAR) || '/' || "
                f"CAST({t}\"offset\" AS VARCHAR)")

    return f"""
WITH decoded AS ({DECODE_COMMENT_EVENTS_SQL}),
texts AS (SELECT {key("")} AS id, CAST(NULL AS VARCHAR) AS sentiment, user_comment
          FROM decoded),
{token_sql("texts")}, {SCORING_SQL},
scored_records AS (
  SELECT d.*, l.model AS sentiment FROM decoded d JOIN labelled l ON l.id = {key("d.")}
)"""


STREAM_SCORE_EVENTS_SQL = _record_scoring_sql() + """
SELECT kafka_topic, partition, "offset", id, user_comment, topic, article_url, score, created_at,
       sentiment
FROM scored_records
"""

STREAM_INGEST_EVENTS_SQL = _record_scoring_sql() + """
, both_sides AS (
  SELECT id, article_title, article_url, user_comment, topic, CAST(score AS BIGINT) AS score,
         created_at, sentiment, 1 AS side, timestamp AS ts, partition AS p, "offset" AS o
  FROM scored_records WHERE id IS NOT NULL
  UNION ALL
  SELECT id, article_title, article_url, user_comment, topic, score, created_at, sentiment,
         0, NULL, NULL, NULL FROM master_comments
)
SELECT id, article_title, article_url, user_comment, topic, score, created_at, sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY side DESC, ts DESC NULLS LAST,
                                    p DESC NULLS LAST, o DESC NULLS LAST) AS rn
      FROM both_sides)
WHERE rn = 1
"""

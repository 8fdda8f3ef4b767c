"""The trending table of the last 24 hours, kept live over the observation log.

A comment counts from the first whole hour after its scrape until it is 24 hours
old or a later observation replaces it. Both ends are known when it arrives, so
each batch books its comments into all hours they will count in, and takes back
what it replaces. A comment then leaves on time without any new input, and a late
observation corrects the hours that have passed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.operators import topics
from kalam.operators.latest import latest_per_key
from kalam.session import join_path, work_dir
from kalam.sources.tables import read_table
from kalam.streaming import sources
from kalam.streaming.jobs import TOPIC_MEASURES, run, topic_contributions, topic_measures
from kalam.streaming.state import ChangeLog, VersionedAggregate

CLOCK_TRIGGER = "1 minute"
VERSION_COLUMNS = ["id", "hour", "seq", "topic", "score", "sentiment"]


def first_hour(ts: Column) -> Column:
    """The first whole UTC hour at or after ``ts``."""
    return topics.hour_start(ts + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"))


def hourly_versions(rows: DataFrame) -> DataFrame:
    """Per id and first hour, the version with the largest ``seq``; the others never show."""
    versions = rows.withColumn("hour", first_hour(F.col("created_at"))).select(*VERSION_COLUMNS)
    return latest_per_key(versions, ["id", "hour"], [F.col("seq").desc_nulls_last()])


def shown_hours(versions: DataFrame) -> DataFrame:
    """Repeat each version for every hour at which it is the latest and under 24 hours old.

    ``versions`` has one row per id and hour, so even an id that many comments share
    has few. A null ``seq`` marks a stored document, which any observation replaces.
    """
    newer = (Window.partitionBy("id").orderBy(F.col("seq").desc_nulls_last())
             .rowsBetween(Window.unboundedPreceding, -1))
    end = F.least(F.min("hour").over(newer), F.col("hour") + F.expr("INTERVAL 24 HOURS"))
    hour = F.expr("INTERVAL 1 HOUR")
    return (versions.withColumn("_end", end).where("hour < _end")
            .withColumn("hour", F.explode(F.sequence("hour", F.col("_end") - hour, hour))).drop("_end"))


class RecentTopicsJob:
    """Keeps the 24-hour trending table of every whole hour under ``root``.

    After each batch the table of one hour is published under ``root/published``:
    the last whole hour of ``now`` if given, else the newest hour of the log.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame,
                 now: Callable[[], dt.datetime] | None = None):
        self.root = root
        self.now = now
        stored = hourly_versions(base.withColumn("seq", F.lit(None).cast("bigint")))
        self.versions = ChangeLog(spark, join_path(root, "versions"), VERSION_COLUMNS, ["seq"],
                                  base=stored, unique=["id", "hour"])
        # Rows without a topic count the log's observations, which gives the range of hours.
        self.table = VersionedAggregate(spark, join_path(root, "hours"), ["hour", "topic"], TOPIC_MEASURES, "n")
        self.table.initialize(self._booked(stored, 1))

    def _booked(self, versions: DataFrame, sign: int) -> DataFrame:
        shown = shown_hours(versions).where(F.col("topic").isNotNull())
        return topic_contributions(shown, sign, ("hour",))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new = hourly_versions(batch.where(F.col("seq").isNotNull())).persist()
        try:
            if not new.isEmpty():
                self._book(new, batch_id)
        finally:
            new.unpersist()
        self.publish(batch_id)

    def _book(self, new: DataFrame, batch_id: int) -> None:
        old = self.versions.view(before=batch_id, keys=new.select("id")).select(*VERSION_COLUMNS).persist()
        try:
            both = latest_per_key(old.unionByName(new), ["id", "hour"], [F.col("seq").desc_nulls_last()])
            observed = topic_contributions(new.withColumn("topic", F.lit(None).cast("string")), 1, ("hour",))
            self.table.apply(batch_id, self._booked(old, -1).unionByName(self._booked(both, 1)).unionByName(observed))
            self.versions.write(batch_id, new)
        finally:
            old.unpersist()

    def publish(self, batch_id: int) -> None:
        measures = self.table.read()
        if self.now:
            hour = topics.hour_start(F.lit(self.now()).cast("timestamp"))
            current = measures.where(F.col("hour") == hour)
        else:
            newest = measures.where("topic IS NULL").agg(F.max("hour").alias("_newest"))
            current = measures.join(F.broadcast(newest), F.col("hour") == F.col("_newest"))
        self._ranked(current).write.mode("overwrite").parquet(join_path(self.root, "published", f"b={batch_id}"))

    def _ranked(self, measures: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("hour").orderBy(*topics.trending_order()))
        return topic_measures(measures, ("hour",)).select("hour", *topics.TRENDING_COLUMNS, rank.alias("rank"))

    def hours(self) -> DataFrame:
        """The 24-hour table of every whole hour from the log's first to its last."""
        measures = self.table.read()
        span = measures.where("topic IS NULL").agg(F.min("hour").alias("_first"), F.max("hour").alias("_last"))
        return self._ranked(measures.join(F.broadcast(span), F.col("hour").between(F.col("_first"), F.col("_last"))))


def start_trending_last_24h(spark: SparkSession, data_dir: str, root: str, now: Callable[[], dt.datetime],
                            trigger: str = CLOCK_TRIGGER):
    """Start the live table, or resume it with the same ``root``.

    A clock runs beside the log, so the table is published anew at every
    ``trigger``, even if nothing arrives.
    """
    job = RecentTopicsJob(spark, root, read_table(spark, data_dir, "master_comments"), now)
    log = sources.log_stream(spark, data_dir)
    ticks = spark.readStream.format("rate").load().select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in log.schema])
    return job, run(log.unionByName(ticks), job.process, join_path(root, "checkpoint"), trigger)


def stream_trending_last_24h(spark: SparkSession, data_dir: str, max_files: int | None = None,
                             root: str | None = None) -> DataFrame:
    """The 24-hour trending table at every whole hour, from the log read as a stream."""
    root = root or work_dir(spark, "trending_last_24h")
    job = RecentTopicsJob(spark, root, read_table(spark, data_dir, "master_comments"))
    run(sources.log_stream(spark, data_dir, max_files), job.process, join_path(root, "checkpoint"))
    return job.hours()


STREAM_TRENDING_LAST_24H_SQL = """
WITH span AS (
  SELECT date_trunc('hour', min(created_at) + INTERVAL 3599999999 MICROSECONDS) AS first_hour,
         date_trunc('hour', max(created_at) + INTERVAL 3599999999 MICROSECONDS) AS last_hour
  FROM comment_log
), hours AS (
  SELECT unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS hour FROM span
), observed AS (
  SELECT h.hour, l.id, arg_max(struct_pack(topic := l.topic, score := l.score, sentiment := l.sentiment,
                                           created_at := l.created_at), l.seq) AS v
  FROM hours h JOIN comment_log l ON l.created_at <= h.hour GROUP BY h.hour, l.id
), shown AS (
  SELECT hour, v.topic AS topic, v.score AS score, v.sentiment AS sentiment FROM observed
  WHERE v.created_at > hour - INTERVAL 24 HOURS
  UNION ALL
  SELECT h.hour, m.topic, m.score, m.sentiment
  FROM hours h JOIN master_comments m ON m.created_at <= h.hour AND m.created_at > h.hour - INTERVAL 24 HOURS
  WHERE NOT EXISTS (SELECT 1 FROM observed o WHERE o.hour = h.hour AND o.id = m.id)
), agg AS (
  SELECT hour, topic, count(*) AS times_mentioned, coalesce(sum(CAST(score AS DOUBLE)), 0.0) AS score_sum,
         avg(CAST(score AS DOUBLE)) AS mean_score,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM shown WHERE topic IS NOT NULL GROUP BY hour, topic
)
SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY times_mentioned DESC, topic) AS INTEGER) AS rank
FROM agg
"""

"""Loads into lasting stores, and compaction of the append-only one.

A nightly load upserts one day's observations into the master store and the
processed table and tells, from the upsert itself, which documents it inserted,
replaced or kept. Both stores live under one folder and advance with one commit
per load, so a failed load leaves both as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key
from kalam.operators.stores import processed_form
from kalam.operators.timeline import utc_date
from kalam.schema import COMMENT_COLUMNS, OBSERVATION_COLUMNS, PROCESSED_COLUMNS
from kalam.session import join_path, work_dir
from kalam.sources.tables import read_table
from kalam.streaming.state import ChangeLog, Commits

REPORT = "load_date DATE, observations BIGINT, inserted BIGINT, replaced BIGINT, kept BIGINT, store_rows BIGINT"


class LastingStores:
    """The master store and the processed table under ``root``; later calls find them as they were left."""

    def __init__(self, spark: SparkSession, root: str, master: DataFrame):
        self.spark = spark
        self.commits = Commits(spark, root)
        first = processed_form(master, dt.datetime.now(dt.timezone.utc))
        self.master = ChangeLog(spark, root, COMMENT_COLUMNS, ["seq"], base=master, commits=self.commits, name="master")
        self.processed = ChangeLog(spark, root, PROCESSED_COLUMNS, ["seq"], base=first, commits=self.commits, name="processed")

    def load(self, observations: DataFrame, day: str) -> list[Row]:
        """Upsert the observations of every ``day`` in turn, oldest first, with a commit for each.

        Returns per day its rows and how many ids it inserted, replaced and kept. Per id
        the day's largest ``seq`` counts. It replaces a document from before the first load
        or of a smaller ``seq``, so loading a day again changes nothing. What a load finds
        stored is the largest ``seq`` from the start or from the days before, so one pass
        over the observations tells the changes of all days.
        """
        newest = latest_per_key(observations.select(*OBSERVATION_COLUMNS, day), [day, "id"], [F.col("seq").desc()])
        stored = self.master.view(keys=observations.select("id")).select("id", F.col("seq").cast("bigint").alias("_seq"), F.lit(True).alias("_stored"))
        loaded = F.max("seq").over(Window.partitionBy("id").orderBy(day).rowsBetween(Window.unboundedPreceding, -1))
        outcome = (F.when(F.col("_stored").isNull() & F.col("_loaded").isNull(), "inserted")
                   .when(F.coalesce(F.greatest("_seq", "_loaded") < F.col("seq"), F.lit(True)), "replaced").otherwise("kept"))
        feed = (newest.join(stored, "id", "left").withColumn("_loaded", loaded)
                .select(*OBSERVATION_COLUMNS, day, outcome.alias("outcome")).persist())
        try:
            outcomes = feed.groupBy(day).agg(*[F.count_if(F.col("outcome") == x).alias(x) for x in ("inserted", "replaced", "kept")])
            rows = observations.groupBy(day).agg(F.count_distinct("seq").alias("observations"))
            report = rows.join(outcomes, day).orderBy(day).collect()
            new = {r[day]: r.inserted + r.replaced for r in report if r.inserted + r.replaced}
            if new:
                changed = feed.where("outcome <> 'kept'")
                stored_at = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
                master = self.master.write_runs(changed, day, new)
                processed = self.processed.write_runs(
                    changed.withColumn("score", F.col("score").cast("double")).withColumn("stored_at", stored_at), day, new)
                for value in new:
                    batch = self.commits.batches()[-1] + 1
                    self.master.add(batch, master[value], merge=value == max(new))
                    self.processed.add(batch, processed[value], merge=value == max(new))
                    self.commits.commit(batch)
            return report
        finally:
            feed.unpersist()


def load_stores_by_day(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every day of the observation log, oldest first, and report what each load changed."""
    log = read_table(spark, data_dir, "comment_log").withColumn("_day", utc_date(F.col("created_at")))
    stores = LastingStores(spark, root or work_dir(spark, "nightly"), read_table(spark, data_dir, "master_comments"))
    size = stores.master.view().count()
    report = []
    for done in stores.load(log, "_day"):
        size += done.inserted
        report.append((*done, size))
    return spark.createDataFrame(report, REPORT)


LOAD_STORES_BY_DAY_SQL = """
WITH daily AS (
  SELECT id, CAST(created_at AS DATE) AS day, max(seq) AS seq, count(DISTINCT seq) AS n
  FROM comment_log GROUP BY id, CAST(created_at AS DATE)
), compared AS (
  SELECT *, max(seq) OVER (PARTITION BY id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         id IN (SELECT id FROM master_comments) AS stored
  FROM daily
), loads AS (
  SELECT day, CAST(sum(n) AS BIGINT) AS observations,
         count(*) FILTER (WHERE before IS NULL AND NOT stored) AS inserted,
         count(*) FILTER (WHERE (before IS NULL AND stored) OR before < seq) AS replaced,
         count(*) FILTER (WHERE before > seq) AS kept
  FROM compared GROUP BY day
)
SELECT day AS load_date, observations, inserted, replaced, kept,
       CAST((SELECT count(*) FROM master_comments) + sum(inserted) OVER (ORDER BY day) AS BIGINT) AS store_rows
FROM loads
"""


def compacted(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per id of its largest ``seq``, and all other rows with the ``kept_seq`` of their id.

    The largest ``seq`` comes from one aggregate and is joined back, so the rows of
    a hot id stay spread over tasks.
    """
    kept = log.groupBy("id").agg(F.max("seq").alias("kept_seq"))
    marked = log.join(kept, "id").select(*OBSERVATION_COLUMNS, "kept_seq")
    copies = marked.where("seq = kept_seq").groupBy(*OBSERVATION_COLUMNS, "kept_seq").agg(F.count(F.lit(1)).alias("copies"))
    surplus = copies.where("copies > 1").withColumn("_", F.explode(F.sequence(F.lit(2).cast("bigint"), "copies")))
    return copies.select(*OBSERVATION_COLUMNS), marked.where("seq < kept_seq").unionByName(surplus.drop("_", "copies"))


def compact_comment_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the log's latest versions as ``store`` and all its other rows as ``archive``; list what moved."""
    root = root or work_dir(spark, "compaction")
    store, moved = compacted(read_table(spark, data_dir, "comment_log"))
    store.write.parquet(join_path(root, "store"))
    moved.write.parquet(join_path(root, "archive"))
    return (spark.read.parquet(join_path(root, "archive")).groupBy("seq", "id", "kept_seq")
            .agg(F.count(F.lit(1)).alias("moved_rows")))


COMPACT_COMMENT_STORE_SQL = """
WITH marked AS (SELECT seq, id, max(seq) OVER (PARTITION BY id) AS kept_seq FROM comment_log)
SELECT seq, id, kept_seq, count(*) - CASE WHEN seq = kept_seq THEN 1 ELSE 0 END AS moved_rows
FROM marked GROUP BY seq, id, kept_seq
HAVING count(*) > CASE WHEN seq = kept_seq THEN 1 ELSE 0 END
"""

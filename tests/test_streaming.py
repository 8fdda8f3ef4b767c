"""Streams over several files equal the batch answers, also after a replay."""

from __future__ import annotations

import glob
import os

import pytest

from kalam.operators import latest, stores, topics
from kalam.operators.sentiment import LinearSentimentModel
from kalam.schema import COMMENT_COLUMNS, KAFKA_RECORD_SCHEMA
from kalam.sources import events as ev
from kalam.sources.tables import read_table
from kalam.streaming import jobs


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_dir(spark, sf01, tmp_path_factory):
    """sf0.01's comment tables with the log and the records cut into 4 files."""
    out = str(tmp_path_factory.mktemp("split"))
    for name in ["master_comments", "vocabulary", "token_weights"]:
        read_table(spark, sf01, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    (read_table(spark, sf01, "comment_log").repartitionByRange(4, "seq")
     .write.parquet(os.path.join(out, "comment_log.parquet")))
    (read_table(spark, sf01, "comment_events").repartitionByRange(4, "timestamp")
     .write.parquet(os.path.join(out, "comment_events.parquet")))
    return out


def test_trending_over_batches_equals_batch(spark, split_dir, scratch_dir):
    root = os.path.join(scratch_dir, "trending")
    streamed = jobs.stream_trending_topics(spark, split_dir, max_files=1, root=root)
    batches = glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*"))
    assert len(batches) == 4
    cur = latest.current_comments(read_table(spark, split_dir, "comment_log"),
                                  read_table(spark, split_dir, "master_comments"))
    expected = rows(topics.trending_topics(cur))
    assert rows(streamed) == expected
    # Forget that the last batch committed: the restart replays it.
    last = max(batches, key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    again = jobs.stream_trending_topics(spark, split_dir, max_files=1, root=root)
    assert rows(again) == expected


def test_trend_and_insights_over_batches(spark, split_dir):
    cur = latest.current_comments(read_table(spark, split_dir, "comment_log"),
                                  read_table(spark, split_dir, "master_comments"))
    assert rows(jobs.stream_sentiment_trend(spark, split_dir, max_files=2)) == \
        rows(topics.sentiment_trend(cur))
    assert rows(jobs.stream_sentiment_insights(spark, split_dir, max_files=3)) == \
        rows(topics.sentiment_insights(cur))


def test_replay_history_equals_latest_log_rows(spark, split_dir):
    got = jobs.replay_history(spark, split_dir, max_files=1)
    want = latest.latest_observations(read_table(spark, split_dir, "comment_log"))
    assert rows(got) == rows(want)
    assert spark.table("comment_history").count() == got.count()


def test_ingest_equals_batch_upsert(spark, split_dir):
    got = jobs.stream_ingest_events(spark, split_dir, max_files=1)
    records = read_table(spark, split_dir, "comment_events")
    decoded = ev.decode_records(records).where("id IS NOT NULL")
    model = LinearSentimentModel(read_table(spark, split_dir, "vocabulary"),
                                 read_table(spark, split_dir, "token_weights"))
    keyed = decoded.selectExpr("*", "concat_ws('/', kafka_topic, partition, offset) AS _key")
    scored = model.scored(keyed, key="_key").selectExpr(
        "id", "article_title", "article_url", "user_comment", "topic",
        "CAST(score AS BIGINT) AS score", "created_at", "model_sentiment AS sentiment",
        "timestamp", "partition", "offset")
    want = stores.upsert_by_id(read_table(spark, split_dir, "master_comments"), scored,
                               ["timestamp", "partition", "offset"], COMMENT_COLUMNS)
    assert rows(got) == rows(want)


def test_records_of_one_file_go_to_several_tasks(spark):
    # Made-up records that arrive in one part.
    sent = [("news.comments.sport", 0, i, None, "k", f'{{"id": "{i}"}}') for i in range(100)]
    batch = spark.createDataFrame(sent, KAFKA_RECORD_SCHEMA).coalesce(1)
    # Spark would join so few rows into one part again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = jobs.typed_batch(batch).selectExpr("id", "spark_partition_id() AS part").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(int(r.id) for r in got) == list(range(100))
    assert len({r.part for r in got}) > 1


def test_state_store_lookup_gives_the_same_trending(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.001")
    cur = latest.current_comments(read_table(spark, small, "comment_log"),
                                  read_table(spark, small, "master_comments"))
    got = jobs.stream_trending_topics(spark, small, root=os.path.join(scratch_dir, "state"),
                                      lookup="state")
    assert rows(got) == rows(topics.trending_topics(cur))


def test_continuous_dashboard_publishes_after_batches(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch_dir, "live")
    query = jobs.start_stream_dashboard(spark, small, root, trigger="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    published = glob.glob(os.path.join(root, "published", "b=*", "*.txt"))
    assert published
    with open(sorted(published)[-1], encoding="utf-8") as fh:
        assert fh.read().startswith('{"trending": [')


def test_harvested_pages_stream_equals_latest_extraction(spark, sf01):
    from pyspark.sql import functions as F

    from kalam.plans.scrape import extract_page_comments

    got = jobs.stream_harvest_pages(spark, sf01)
    rows_ = extract_page_comments(spark, sf01)
    want = latest.latest_per_key(rows_, ["id"], [F.col("created_at").desc(),
                                                 F.col("fetch_id").desc(),
                                                 F.col("position").desc()])
    cols = ["id", "fetch_id", "position", "user_comment", "topic", "article_url", "score",
            "created_at"]
    assert rows(got.select(*cols)) == rows(want.select(*cols))


def test_fan_out_processed_table_equals_batch_upsert(spark, split_dir):
    import datetime as dt

    got = jobs.stream_fan_out_stores(spark, split_dir)
    master = read_table(spark, split_dir, "master_comments")
    start = stores.processed_form(master, dt.datetime(2000, 1, 1))
    want = stores.upsert_processed(start, read_table(spark, split_dir, "comment_log"),
                                   dt.datetime(2000, 1, 1))
    cols = [c for c in want.columns if c != "stored_at"]
    assert rows(got.select(*cols)) == rows(want.select(*cols))
    assert got.groupBy("id").count().where("count > 1").count() == 0

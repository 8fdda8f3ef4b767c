"""The live 24-hour trending table against plain SQL, in batches, after a restart and without input."""

from __future__ import annotations

import glob
import os
import time

import pytest
from helpers import observations, ts, write_tables
from oracle import assert_same

from kalam.operators import latest, topics
from kalam.schema import COMMENT_COLUMNS
from kalam.sources.tables import read_table
from kalam.streaming import recent


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hours_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(recent.stream_trending_last_24h(spark, data_dir), data_dir, recent.STREAM_TRENDING_LAST_24H_SQL)


def test_late_and_replayed_batches_and_restarts(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    log, master = (read_table(spark, data_dir, name) for name in ("comment_log", "master_comments"))
    root = os.path.join(scratch_dir, "job")
    # Batches in no order of time, the second one twice, each by a new job as after a restart.
    for batch_id, part in [(0, 2), (1, 0), (1, 0), (2, 1)]:
        batch = log.where(f"pmod(hash(seq), 3) = {part}")
        recent.RecentTopicsJob(spark, root, master).process(batch, batch_id)
    hours = recent.RecentTopicsJob(spark, root, master).hours()
    assert_same(hours, data_dir, recent.STREAM_TRENDING_LAST_24H_SQL)
    last = hours.agg({"hour": "max"}).first()[0]
    whole = topics.trending_last_24h(latest.current_comments(log, master), last)
    of_last = hours.where(hours.hour == last).drop("hour")
    assert sorted(of_last.collect()) == sorted(whole.collect())
    assert sorted(spark.read.parquet(os.path.join(root, "published", "b=2")).drop("hour").collect()) == sorted(whole.collect())


def test_comments_leave_without_new_input(spark, scratch_dir):
    log = observations(spark, [(1, "a", "sport", 3, "2025-03-01 10:00:00", "positive"),
                               (2, "b", "sport", 1, "2025-03-01 15:30:00", "neutral"),
                               (3, "b", "news", 1, "2025-03-01 20:00:00", "neutral")])
    data_dir = write_tables(spark, os.path.join(scratch_dir, "data"), comment_log=log,
                            master_comments=log.where("false").select(*COMMENT_COLUMNS))
    clock = [ts("2025-03-01 16:10:00")]
    root = os.path.join(scratch_dir, "job")
    job, query = recent.start_trending_last_24h(spark, data_dir, root, lambda: clock[0], trigger="1 second")

    def shown_after(instant):
        clock[0] = instant
        done = len(glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*")))
        end = time.time() + 60
        # The batch under way may still show the earlier time, the next one does not.
        while query.isActive and time.time() < end:
            batches = sorted(int(os.path.basename(p)) for p in glob.glob(os.path.join(root, "checkpoint", "commits", "[0-9]*")))
            if len(batches) >= done + 2:
                table = spark.read.parquet(os.path.join(root, "published", f"b={batches[-1]}"))
                return {r.topic: r.times_mentioned for r in table.collect()}
            time.sleep(0.2)
        raise AssertionError("the table was not published again")
    try:
        assert shown_after(ts("2025-03-01 16:10:00")) == {"sport": 2}
        assert shown_after(ts("2025-03-01 20:00:00")) == {"sport": 1, "news": 1}
        assert shown_after(ts("2025-03-02 10:00:00")) == {"news": 1}
        assert shown_after(ts("2025-03-02 20:00:00")) == {}
    finally:
        query.stop()

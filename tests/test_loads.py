"""Nightly loads, compaction, rebuild and reconciliation."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from helpers import observations, ts
from oracle import assert_same
from pyspark.sql import functions as F

from kalam.operators import reconcile
from kalam.plans import comments, ingest, loads, scrape, stores
from kalam.plans import reconcile as jobs
from kalam.schema import COMMENT_COLUMNS, OBSERVATION_COLUMNS
from kalam.sources import events
from kalam.sources.feed import rss_date
from kalam.sources.tables import read_table

CASES = [
    (loads.load_stores_by_day, loads.LOAD_STORES_BY_DAY_SQL),
    (loads.compact_comment_store, loads.COMPACT_COMMENT_STORE_SQL),
    (jobs.reconcile_topic_with_store, jobs.RECONCILE_TOPIC_WITH_STORE_SQL),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_loads_last_and_repeat_without_change(spark, data_root, scratch_dir):
    small = os.path.join(data_root, "sf0.001")
    first = loads.load_stores_by_day(spark, small, scratch_dir).collect()
    stored = loads.LastingStores(spark, scratch_dir, read_table(spark, small, "master_comments"))
    after = rows(stored.master.view().select(*COMMENT_COLUMNS))
    assert after == rows(stores.upsert_master(spark, small))
    assert rows(stored.processed.view().select("id", "user_comment")) == rows(stored.master.view().select("id", "user_comment"))
    again = loads.load_stores_by_day(spark, small, scratch_dir).collect()
    assert all(r.inserted == r.replaced == 0 and r.store_rows == first[-1].store_rows for r in again)
    assert rows(stored.master.view().select(*COMMENT_COLUMNS)) == after


def test_backlog_is_read_once_and_every_day_has_its_commit(spark, scratch_dir):
    rows_of = [(1, "a", "t", 1, "2025-03-01 10:00:00", "neutral"), (5, "b", "t", 1, "2025-03-01 11:00:00", "neutral"),
               (3, "b", "t", 2, "2025-03-02 10:00:00", "neutral"), (4, "a", "t", 2, "2025-03-02 11:00:00", "neutral"),
               (4, "a", "t", 2, "2025-03-02 11:00:00", "neutral"), (6, "c", "t", 3, "2025-03-03 10:00:00", "neutral")]
    seen = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch
    log = observations(spark, rows_of)
    log = log.mapInArrow(read, log.schema).withColumn("_day", F.to_date("created_at"))
    stores = loads.LastingStores(spark, scratch_dir, observations(spark, [(0, "a", "t", 0, "2025-02-01 10:00:00", "neutral")]).drop("seq"))
    got = [tuple(r)[1:] for r in stores.load(log, "_day")]
    assert got == [(2, 1, 1, 0), (2, 0, 1, 1), (1, 1, 0, 0)]
    # Neither the number of days nor that of stores adds to the reads.
    assert seen.value <= 3 * len(rows_of)
    after = [{r.id: r.score for r in stores.master.view(before=b).collect()} for b in (0, 1, 2, 3)]
    assert after == [{"a": 0}, {"a": 1, "b": 1}, {"a": 2, "b": 1}, {"a": 2, "b": 1, "c": 3}]


def test_compaction_keeps_every_row_once(spark, sf01, scratch_dir):
    loads.compact_comment_store(spark, sf01, scratch_dir)
    store, archive = (spark.read.parquet(os.path.join(scratch_dir, name)).select(*OBSERVATION_COLUMNS) for name in ("store", "archive"))
    log = read_table(spark, sf01, "comment_log")
    assert Counter(rows(store.unionByName(archive))) == Counter(rows(log))
    assert store.count() == log.select("id").distinct().count()
    assert loads.compacted(store)[1].isEmpty()


def test_removed_comments_equal_a_plain_computation(spark, sf01):
    shown = scrape.extract_page_comments(spark, sf01).collect()
    fetches = defaultdict(set)
    for r in shown:
        fetches[r.article_url].add((r.created_at, r.fetch_id))
    held = {r.id for r in comments.current_comments(spark, sf01).select("id").collect()}
    by_comment = defaultdict(set)
    for r in shown:
        by_comment[r.article_url, r.id].add((r.created_at, r.fetch_id))
    want = []
    for (url, cid), at in by_comment.items():
        if cid:
            later = sorted(f for f in fetches[url] if f > max(at))
            want.append((url, cid, len(at), min(at)[0], max(at)[0], later[0][0] if later else None, cid in held))
    assert rows(jobs.removed_comments(spark, sf01)) == sorted(want, key=repr)


def test_lifespan_counts_exactly(spark, sf01):
    seen = spark.createDataFrame([("u", ts(f"2025-03-0{d} 00:00:00")) for d in (1, 2, 2, 3, 4, 5, 6, 7, 8, 9)] + [("v", ts("2025-03-01 00:00:00"))] * 3,
                                 "article_url string, first_seen timestamp")
    dates = spark.createDataFrame([("u", ts("2025-02-28 08:00:00"))], "article_url string, published_at timestamp")
    got = {r.article_url: r for r in reconcile.discussion_lifespan(seen, dates).collect()}
    assert [got["u"][c].day for c in ("published_at", "first_at", "half_at", "ninety_at", "last_at")] == [28, 1, 4, 8, 9]
    assert got["v"].comments == 3 and got["v"].published_at is None
    whole = jobs.discussion_lifespan(spark, sf01)
    assert whole.agg(F.sum("comments")).first()[0] == comments.current_comments(spark, sf01).count()
    assert whole.where("published_at IS NOT NULL").count() > 0
    assert whole.where("first_at > half_at OR half_at > ninety_at OR ninety_at > last_at").isEmpty()


def test_rss_dates(spark):
    texts = ["Mon, 03 Mar 2025 00:00:00 +0000", "3 Mar 2025 02:00:00 +0200", "Mon, 03 Mar 2025 00:00:00 GMT", "2025-03-03", "", None, "Mon, 45 Mar 2025 00:00:00 +0000"]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(rss_date(F.col("t")).cast("string").alias("d")).collect()
    assert [r.d for r in got] == ["2025-03-03 00:00:00"] * 3 + [None] * 4


def test_rebuilt_store_holds_the_last_arrival(spark, sf01):
    got = {r.id: r for r in ingest.rebuild_master_from_raw(spark, sf01).collect()}
    pages = scrape.extract_page_comments(spark, sf01).collect()
    sent = events.decode_records(read_table(spark, sf01, "comment_events")).where("id IS NOT NULL").collect()
    best = {}
    for r in pages:
        best[r.id] = max(best.get(r.id, ()), (r.created_at, 1, r.fetch_id, r.position, "", r.user_comment or ""))
    for r in sent:
        best[r.id] = max(best.get(r.id, ()), (r.timestamp, 0, r.partition, r.offset, r.kafka_topic, r.user_comment or ""))
    assert {k: (v.source, v.user_comment or "") for k, v in got.items()} == {k: ("page" if v[1] else "event", v[-1]) for k, v in best.items()}
    assert {v.source for v in got.values()} == {"page", "event"} and all(v.sentiment for v in got.values())

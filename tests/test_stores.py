"""Store upserts, key checks and CSV round trips on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from helpers import empty_master, observations, ts

from kalam.operators import latest, stores
from kalam.plans.stores import MasterStore, ProcessedTable, SnapshotFolder, refresh_dashboard
from kalam.schema import COMMENT_COLUMNS, MASTER_SCHEMA
from kalam.sources import snapshot

ODD_TEXT = ' a "quoted", comma\n\tnew line and tab 😂 خبر، '


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    master = spark.createDataFrame(
        [("1", "T", "u", "old", "t", 1, ts("2025-01-01 00:00:00"), "neutral"),
         ("9", "T", "u", "kept", "t", 2, ts("2025-01-01 00:00:00"), None)], MASTER_SCHEMA)
    log = observations(spark, [(1, "1", "x", None, "2025-03-01 10:00:00", None),
                               (2, "2", "y", 3, "2025-03-01 10:01:00", "positive"),
                               (3, "1", None, 4, "2025-03-01 10:02:00", "negative")])
    once = stores.upsert_master(master, log)
    twice = stores.upsert_master(once, log)
    assert rows(once) == rows(twice)
    split = stores.upsert_master(stores.upsert_master(master, log.where("seq <= 1")),
                                 log.where("seq > 1"))
    assert rows(split) == rows(once)
    got = {r.id: r for r in once.collect()}
    assert got["1"].topic is None and got["1"].score == 4 and got["9"].user_comment == "kept"
    store = MasterStore(spark, scratch_dir, base=master)
    assert store.apply(log, ["seq"]) == 3
    assert rows(store.read()) == rows(once)


def test_key_conflicts(spark):
    target = spark.createDataFrame([("1", "T", "u", "c", "t", 1, ts("2025-01-01 00:00:00"), None)],
                                   MASTER_SCHEMA)
    batch = observations(spark, [(1, "1", "x", 1, "2025-03-01 10:00:00", None),
                                 (2, "2", "x", 1, "2025-03-01 10:00:00", None),
                                 (3, "2", "x", 1, "2025-03-01 10:00:00", None),
                                 (4, "3", "x", 1, "2025-03-01 10:00:00", None)])
    got = {r.id: (r.in_target, r.batch_rows) for r in stores.key_conflicts(target, batch).collect()}
    assert got == {"1": (True, 1), "2": (False, 2)}
    clean = batch.where("id = '3'")
    assert stores.key_conflicts(target, clean).count() == 0


def test_checked_inserts_add_files_only(spark, scratch_dir):
    table = ProcessedTable(spark, scratch_dir)
    table.ensure(empty_master(spark), ts("2025-03-01 00:00:00"))
    batch = observations(spark, [(i, str(i), "x", i, "2025-03-01 10:00:00", None) for i in range(1, 7)])
    assert table.insert(batch.where("seq <= 3"), ts("2025-03-02 00:00:00")).count() == 0
    stored = set(table.read().inputFiles())
    assert table.insert(batch.where("seq > 3"), ts("2025-03-03 00:00:00")).count() == 0
    assert stored < set(table.read().inputFiles())
    refused = table.insert(batch.where("seq = 2"), ts("2025-03-04 00:00:00")).collect()
    assert [(r.id, r.in_target, r.batch_rows) for r in refused] == [("2", True, 1)]
    assert sorted(r.id for r in table.read().collect()) == [str(i) for i in range(1, 7)]
    # An upsert writes the whole table again, on top of all that was added.
    table.upsert(batch.where("seq = 2"), ts("2025-03-05 00:00:00"))
    assert sorted(r.id for r in table.read().collect()) == [str(i) for i in range(1, 7)]


def test_snapshot_round_trip_keeps_every_value(spark, scratch_dir):
    # Made-up comments with quotes, newlines, tabs, emoji, empty and null texts.
    log = observations(spark, [(1, "007", "sport", 5, "2025-03-01 10:00:00.123456", "positive",
                                ODD_TEXT),
                               (2, "", "", None, "2025-03-01 10:00:00", None, ""),
                               (3, "8", None, -2, "2025-03-01 10:00:00", " neutral", None)])
    cur = latest.current_comments(log, empty_master(spark))
    path = os.path.join(scratch_dir, "snap")
    snapshot.write_snapshot_csv(cur, path)
    back = snapshot.load_snapshot_csv(spark, path)
    assert rows(back) == rows(snapshot.snapshot_rows(cur))
    missing = snapshot.load_snapshot_csv(spark, os.path.join(scratch_dir, "none"))
    assert missing.count() == 0 and len(missing.columns) == 8


def test_export_has_byte_order_mark(spark, scratch_dir):
    df = spark.createDataFrame([("007", ODD_TEXT, "t", "T", "u", 3)],
                               "id string, comment string, topic string, article_title string,"
                               " article_url string, score bigint")
    path = os.path.join(scratch_dir, "export")
    snapshot.write_export_csv(df, path)
    first = [f for f in sorted(os.listdir(path)) if f.endswith(".csv")][0]
    with open(os.path.join(path, first), "rb") as fh:
        assert fh.read(3) == b"\xef\xbb\xbf"
    back = snapshot.read_export_csv(spark, path)
    assert back.columns[0] == "id" and rows(back) == rows(df)


def test_refresh_merges_into_previous_snapshot(spark, scratch_dir):
    master = spark.createDataFrame(
        [("1", "T", "u", "old", "a", 1, ts("2025-01-01 00:00:00"), "positive"),
         ("2", "T", "u", "keep", "b", 2, ts("2025-01-01 00:00:00"), "negative")], MASTER_SCHEMA)
    root = os.path.join(scratch_dir, "dash")
    SnapshotFolder(spark, root).write(master)
    new = observations(spark, [(5, "1", "c", 9, "2025-03-01 10:00:00", "neutral")])
    written, payload = refresh_dashboard(spark, root, new)
    got = {r.id: (r.topic, r.score) for r in written.collect()}
    assert got == {"1": ("c", 9), "2": ("b", 2)}
    assert '"topic":"c"' in payload.first().payload
    assert {r.created_at for r in written.collect()} == {dt.datetime(2025, 1, 1),
                                                        dt.datetime(2025, 3, 1, 10)}
    assert set(written.columns) == set(COMMENT_COLUMNS)


def test_ingest_pages_upserts_the_labelled_harvest(spark, sf01, scratch_dir):
    from kalam.plans.ingest import WINNER_KEYS, ingest_pages_to_master, labelled_harvest

    root = os.path.join(scratch_dir, "ingest")
    got = ingest_pages_to_master(spark, sf01, root)
    again = ingest_pages_to_master(spark, sf01, root)
    assert rows(got) == rows(again)
    master = spark.read.parquet(os.path.join(sf01, "master_comments.parquet"))
    batch = labelled_harvest(spark, sf01, os.path.join(scratch_dir, "harvest"))
    want = stores.upsert_by_id(master, batch, WINNER_KEYS, COMMENT_COLUMNS)
    assert rows(got) == rows(want)
    assert got.groupBy("id").count().where("count > 1").count() == 0


def test_records_to_view_and_conformed_columns(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from kalam.sources.tables import comments_from_records

    rec = [("007", "T", "u", None, "t", 3, ts("2025-03-01 10:00:00"), "positive")]
    df = comments_from_records(spark, rec, view_name="fresh_comments")
    assert spark.sql("SELECT id FROM fresh_comments").first().id == "007"
    wanted = StructType([StructField("id", StringType()), StructField("comment", StringType()),
                         StructField("likes", LongType())])
    got = stores.conform_columns(df, wanted).first()
    assert tuple(got) == ("007", "", None)

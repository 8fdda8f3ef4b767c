"""Keyed streaming stores: merges, lookups and shared commits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kalam.streaming.state import ChangeLog, Commits


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "text").collect())


def test_store_with_merges_equals_a_plain_dict(spark, scratch_dir):
    rng = random.Random(3)
    state = {str(i): f"base {i}" for i in range(2000)}
    base = spark.createDataFrame(list(state.items()), "id string, text string")
    store = ChangeLog(spark, scratch_dir, ["id", "text"], ["seq"], base=base, bucket_rows=100)
    seq = 0
    for batch in range(14):
        new = [(str(rng.randrange(2200)), f"change {seq + i}", seq + i) for i in range(rng.choice([3, 60]))]
        seq += len(new)
        changes = spark.createDataFrame(new, "id string, text string, seq long")
        store.write(batch, changes)
        if batch == 9:
            # The same batch again, as after a crash before its checkpoint.
            store.write(batch, changes)
        before = dict(state)
        state.update({key: text for key, text, _ in new})
    assert rows(store.view()) == sorted(state.items())
    assert rows(store.view(before=13)) == sorted(before.items())
    assert len(store.commits.runs()["changes"]) < 14
    keys = spark.createDataFrame([("7",), ("19",), ("none",)], "id string")
    assert rows(store.view(keys=keys)) == sorted((k, state[k]) for k in ("7", "19"))
    runs = store.commits.runs()["changes"]
    read = store._read([max(runs, key=lambda run: run.rows)], keys)
    assert read.selectExpr("input_file_name() AS f").distinct().count() <= 3
    assert read.count() < 0.2 * store.view().count()


def test_a_large_bucket_is_written_by_several_tasks(spark, scratch_dir):
    # All rows share one id, so they fall into one bucket.
    changes = spark.range(0, 40_000, 1, 8).selectExpr("'same' AS id", "sha2(string(id), 512) AS text", "id AS seq")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    kept = spark.conf.get(setting)
    spark.conf.set(setting, "256k")
    try:
        stored = ChangeLog(spark, scratch_dir, ["id", "text"], ["seq"], schema=changes.schema).write(0, changes)
        sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.set(setting, kept)
    assert sum(sizes) == 40_000
    assert max(sizes) <= 10_000


def test_stores_of_one_commit_advance_together(spark, scratch_dir):
    commits = Commits(spark, scratch_dir)
    base = spark.createDataFrame([("1", "old")], "id string, text string")
    one, two = (ChangeLog(spark, scratch_dir, ["id", "text"], ["seq"], base=base, commits=commits, name=name)
                for name in ("one", "two"))
    change = spark.createDataFrame([("1", "new", 1), ("2", "more", 2)], "id string, text string, seq long")
    one.write(0, change)
    # A crash here, before the second write and the commit, shows neither.
    after_crash = ChangeLog(spark, scratch_dir, ["id", "text"], ["seq"], base=base, commits=Commits(spark, scratch_dir), name="one")
    assert rows(after_crash.view()) == [("1", "old")]
    one.write(0, change)
    two.write(0, change)
    assert rows(two.view()) == [("1", "old")]
    commits.commit(0)
    assert rows(one.view()) == rows(two.view()) == [("1", "new"), ("2", "more")]

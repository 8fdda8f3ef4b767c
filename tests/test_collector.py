"""The live collector gives the same stores for any batches and after a crash."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key
from kalam.operators.sentiment import LinearSentimentModel
from kalam.plans import scrape
from kalam.schema import COMMENT_COLUMNS
from kalam.sources.tables import read_table
from kalam.streaming import collector


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_dir(spark, sf01, tmp_path_factory):
    """Polls and pages in several files, neither in order of time."""
    out = str(tmp_path_factory.mktemp("arrivals"))
    for name in ("master_comments", "vocabulary", "token_weights"):
        read_table(spark, sf01, name).write.parquet(os.path.join(out, f"{name}.parquet"))
    for name, key in (("feed_polls", "poll_id"), ("article_pages", "fetch_id")):
        read_table(spark, sf01, name).repartition(4, key).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.fixture(scope="module")
def expected(spark, split_dir):
    """The master store by a plain join of all polls and pages."""
    entries = scrape.feed_entries(spark, split_dir).where("link IS NOT NULL").withColumnRenamed("position", "place")
    rows_ = scrape.extract_page_comments(spark, split_dir)
    both = rows_.join(entries, (F.col("article_url") == F.col("link")) & (F.col("polled_at") <= F.col("created_at")))
    order = [F.col(c).desc() for c in ("created_at", "fetch_id", "position", "polled_at", "poll_id")]
    newest = latest_per_key(both, ["id"], [*order, F.col("place")]).withColumnRenamed("title", "article_title")
    model = LinearSentimentModel(read_table(spark, split_dir, "vocabulary"), read_table(spark, split_dir, "token_weights"))
    new = model.scored(newest).withColumnRenamed("model_sentiment", "sentiment").select(*COMMENT_COLUMNS)
    assert new.count() > 50
    return rows(read_table(spark, split_dir, "master_comments").join(new, "id", "left_anti").select(*COMMENT_COLUMNS).unionByName(new))


@pytest.mark.parametrize("max_polls, max_pages", [(None, None), (1, 3), (4, 1)])
def test_batches_do_not_matter(spark, split_dir, expected, max_polls, max_pages):
    assert rows(collector.collect_live_comments(spark, split_dir, None, max_polls, max_pages)) == expected


def test_crash_within_a_batch_and_restart(spark, split_dir, expected, scratch_dir, monkeypatch):
    def fail(self, batch_id, versions):
        if batch_id == 2:
            self.master.write(batch_id, versions)
            raise OSError("made up for the test")
        upsert(self, batch_id, versions)
    upsert = collector.LiveCollector._upsert
    monkeypatch.setattr(collector.LiveCollector, "_upsert", fail)
    with pytest.raises(Exception, match="made up for the test"):
        collector.collect_live_comments(spark, split_dir, scratch_dir, 1, 1)
    monkeypatch.undo()
    assert rows(collector.collect_live_comments(spark, split_dir, scratch_dir, 1, 1)) == expected
    stores = collector.LiveCollector(spark, split_dir, scratch_dir)
    assert rows(stores.processed.view().select("id", "user_comment", "created_at")) == rows(stores.view().select("id", "user_comment", "created_at"))

"""Jobs over time match their SQL, and their laws hold."""

from __future__ import annotations

import os

import pytest
from helpers import empty_master, observations
from oracle import assert_same

from kalam.operators import timeline
from kalam.plans import comments, trends

CASES = [
    (trends.trending_history, trends.TRENDING_HISTORY_SQL),
    (trends.topic_drift_daily, trends.TOPIC_DRIFT_DAILY_SQL),
    (trends.comment_lifecycle, trends.COMMENT_LIFECYCLE_SQL),
    (trends.sentiment_keywords, trends.SENTIMENT_KEYWORDS_SQL),
    (trends.trending_words_daily, trends.TRENDING_WORDS_DAILY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_last_day_is_todays_trending_table(spark, sf01):
    days = trends.trending_history(spark, sf01)
    last = days.agg({"day": "max"}).first()[0]
    got = days.where(days.day == last).drop("day")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, comments.trending_topics(spark, sf01).collect()))


def test_late_rows_and_returns_to_an_earlier_text(spark):
    log = observations(spark, [(1, "1", "a", 1, "2025-03-01 10:00:00", None, "x"),
                               (3, "1", "b", 1, "2025-03-02 10:00:00", None, "y"),
                               # Arrives with a smaller seq but a later day: never the latest.
                               (2, "1", "c", 1, "2025-03-03 10:00:00", None, "x"),
                               (4, "1", "a", 1, "2025-03-05 10:00:00", None, "y"),
                               (5, "1", "a", 1, "2025-03-05 11:00:00", None, None)])
    days = timeline.trending_history(log, empty_master(spark)).orderBy("day").collect()
    assert [(r.day.day, r.topic) for r in days] == [(1, "a"), (2, "b"), (3, "b"), (5, "a")]
    life = timeline.comment_lifecycle(log, empty_master(spark)).first()
    assert (life.edits, life.edit_span) == (2, 2)

"""The dashboard numbers on a hand-sized table, plus the edge cases."""

from __future__ import annotations

import json

import pytest
from helpers import empty_master, observations

from kalam.operators import dashboard as dash
from kalam.operators import latest, topics

# seq, id, topic, score, created_at, sentiment
ROWS = [
    (1, "1", "politics", 5, "2024-11-26 10:00:00", "positive"),
    (2, "2", "politics", -3, "2024-11-26 10:01:00", "negative"),
    (3, "3", "sport", 1, "2024-11-26 10:02:00", "neutral"),
    (4, "4", "sport", 0, "2024-11-26 10:03:00", "positive"),
    (5, "5", "unknown", 0, "2024-11-26 10:04:00", "negative"),
    (6, "6", None, 7, "2024-11-26 10:05:00", "positive"),
    (7, "7", "politics", 2, "2024-11-26 10:06:00", None),
    (8, "1", "politics", 9, "2024-11-26 10:07:00", "negative"),
]


@pytest.fixture(scope="module")
def current(spark):
    return latest.current_comments(observations(spark, ROWS), empty_master(spark)).cache()


def test_latest_row_replaces_earlier(current):
    assert current.count() == 7
    row = current.where("id = '1'").first()
    assert (row.seq, row.score, row.sentiment) == (8, 9, "negative")


def test_trending(current):
    rows = {r.topic: r for r in topics.trending_topics(current).collect()}
    assert set(rows) == {"politics", "sport", "unknown"}
    p = rows["politics"]
    assert (p.times_mentioned, p.score_sum, p.positive_count, p.negative_count,
            p.neutral_count, p.rank) == (3, 8.0, 0, 2, 0, 1)
    assert p.mean_score == pytest.approx(8 / 3)
    assert rows["sport"].mean_score == 0.5 and rows["sport"].rank == 2
    assert rows["unknown"].rank == 3


def test_bands_and_stack(current):
    trending = topics.trending_topics(current)
    bands = {r.topic: r.band for r in dash.top_topics(trending).collect()}
    assert bands == {"politics": "green", "sport": "yellow", "unknown": "red"}
    stack = dash.sentiment_stack(dash.top_topics_sentiment(trending))
    uppers = {(r.topic, r.layer): (r.lower, r.upper) for r in stack.collect()}
    assert [uppers[("politics", i)][1] for i in (1, 2, 3)] == [0, 2, 2]
    assert [uppers[("sport", i)][1] for i in (1, 2, 3)] == [1, 1, 2]
    assert uppers[("sport", 3)] == (1, 2)
    assert {r.max_upper for r in stack.collect()} == {2}


def test_summary_keeps_null_topic(spark):
    summary = {r.topic: r for r in topics.topic_summary(observations(spark, ROWS)).collect()}
    assert summary[None].comment_count == 1 and summary[None].avg_score == 7.0
    assert summary["politics"].comment_count == 4


def test_insights_denominator_counts_everyone(current):
    got = {r.sentiment: (r.total, r.percentage) for r in topics.sentiment_insights(current).collect()}
    assert got == {"positive": (2, 28.57), "negative": (3, 42.86), "neutral": (1, 14.29)}


def test_half_rounds_to_even(spark):
    rows = [(i, str(i), "t", 1, "2024-11-26 10:00:00",
             "positive" if i == 0 else "negative") for i in range(32)]
    cur = latest.current_comments(observations(spark, rows), empty_master(spark))
    got = {r.sentiment: r for r in topics.sentiment_insights(cur).collect()}
    assert got["positive"].percentage == 3.12
    assert got["neutral"].total == 0 and got["neutral"].percentage == 0.0


def test_band_cut_offs_are_strict(spark):
    from pyspark.sql import functions as F

    from kalam.functions.labels import engagement_band

    df = spark.createDataFrame([(0.6,), (0.4,), (0.61,), (None,)], "m double")
    got = [r.b for r in df.select(engagement_band(F.col("m")).alias("b")).collect()]
    assert got == ["yellow", "red", "green", "red"]


def test_all_null_scores_and_ties(spark):
    rows = [(1, "a", "b-topic", None, "2024-11-26 10:00:00", "positive"),
            (2, "b", "a-topic", 3, "2024-11-26 10:00:00", "positive")]
    cur = latest.current_comments(observations(spark, rows), empty_master(spark))
    got = topics.trending_topics(cur).orderBy("rank").collect()
    assert [r.topic for r in got] == ["a-topic", "b-topic"]
    assert got[1].score_sum == 0.0 and got[1].mean_score is None


def test_id_moving_topic_leaves_old_topic(spark):
    rows = [(1, "x", "old", 1, "2024-11-26 10:00:00", "positive"),
            (2, "x", "new", 1, "2024-11-26 10:05:00", "positive")]
    cur = latest.current_comments(observations(spark, rows), empty_master(spark))
    assert [r.topic for r in topics.trending_topics(cur).collect()] == ["new"]


def test_empty_payload(spark):
    cur = latest.current_comments(observations(spark, []), empty_master(spark))
    rollup = topics.topic_rollup(cur)
    payload = dash.dashboard_payload(topics.trending_from_rollup(rollup),
                                     topics.insights_from_rollup(rollup)).first().payload
    assert json.loads(payload) == {"trending": [], "insights": {}}


def test_payload_round_trip(current):
    rollup = topics.topic_rollup(current)
    doc = json.loads(dash.dashboard_payload(topics.trending_from_rollup(rollup),
                                            topics.insights_from_rollup(rollup)).first().payload)
    assert [t["topic"] for t in doc["trending"]] == ["politics", "sport", "unknown"]
    assert doc["insights"]["negative"] == {"total": 3, "percentage": 42.86}


def test_slices(current):
    slices = dash.sentiment_slices(topics.sentiment_insights(current)).orderBy("slice").collect()
    assert [s.sentiment for s in slices] == ["positive", "negative", "neutral"]
    total = 28.57 + 42.86 + 14.29
    assert slices[0].start_fraction == 0.0
    assert slices[1].start_fraction == pytest.approx(28.57 / total)
    assert slices[2].end_fraction == pytest.approx(1.0)


def test_localized_labels(spark):
    from pyspark.sql import functions as F

    from kalam.functions.labels import localize_label

    df = spark.createDataFrame([(" Neutral",), ("POSITIVE",), ("mixed",), (None,)], "s string")
    got = [r.l for r in df.select(localize_label(F.col("s")).alias("l")).collect()]
    assert got == [" محايد", "إيجابي", "mixed", None]


def test_time_window_parameters(spark):
    from helpers import ts

    rows = [(1, "a", "t", 1, "2024-11-25 08:00:00", "positive"),
            (2, "b", "t", 2, "2024-11-26 09:00:00", "negative"),
            (3, "c", "u", 3, "2024-11-26 13:00:00", "neutral"),
            (4, "a", "u", 4, "2024-11-26 14:00:00", "positive")]
    cur = latest.current_comments(observations(spark, rows), empty_master(spark))
    # Only versions current at the end count: id a moved to topic u.
    last = {r.topic: r.times_mentioned for r in
            topics.trending_last_24h(cur, ts("2024-11-26 12:00:00")).collect()}
    assert last == {"t": 1}
    default = {r.topic: r.times_mentioned for r in topics.trending_last_24h(cur).collect()}
    assert default == {"t": 1, "u": 2}
    halves = {(str(r.window_start), r.topic): r.comments
              for r in topics.sentiment_trend(cur, "12 hours").collect()}
    assert halves == {("2024-11-26 00:00:00", "t"): 1, ("2024-11-26 12:00:00", "u"): 2}
    top = dash.top_topics_sentiment(topics.trending_topics(cur), k=1).collect()
    assert [(r.rank, r.topic) for r in top] == [(1, "u")]

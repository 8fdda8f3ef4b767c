"""Each job that has a plain-SQL statement of its result matches it on DuckDB."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from kalam.plans import comments, events, model, scrape, stores
from kalam.streaming import jobs as streaming

CASES = [
    (comments.current_comments, comments.CURRENT_COMMENTS_SQL),
    (comments.union_comments, comments.UNION_COMMENTS_SQL),
    (comments.trending_topics, comments.TRENDING_TOPICS_SQL),
    (comments.topic_stats, comments.TOPIC_STATS_SQL),
    (comments.topic_sentiment_counts, comments.TOPIC_SENTIMENT_COUNTS_SQL),
    (comments.sentiment_insights, comments.SENTIMENT_INSIGHTS_SQL),
    (comments.topic_summary, comments.TOPIC_SUMMARY_SQL),
    (comments.topic_engagement, comments.TOPIC_ENGAGEMENT_SQL),
    (comments.comments_per_article, comments.COMMENTS_PER_ARTICLE_SQL),
    (comments.top_topics, comments.TOP_TOPICS_SQL),
    (comments.top_topics_sentiment, comments.TOP_TOPICS_SENTIMENT_SQL),
    (comments.sentiment_stack, comments.SENTIMENT_STACK_SQL),
    (comments.sentiment_slices, comments.SENTIMENT_SLICES_SQL),
    (comments.localize_sentiment_labels, comments.LOCALIZE_SENTIMENT_LABELS_SQL),
    (comments.trending_last_24h, comments.TRENDING_LAST_24H_SQL),
    (comments.sentiment_trend, comments.SENTIMENT_TREND_SQL),
    (comments.article_leaderboard, comments.ARTICLE_LEADERBOARD_SQL),
    (comments.new_comments_per_hour, comments.NEW_COMMENTS_PER_HOUR_SQL),
    (comments.topic_reassignments, comments.TOPIC_REASSIGNMENTS_SQL),
    (comments.sentiment_flips, comments.SENTIMENT_FLIPS_SQL),
    (comments.comment_revision_history, comments.COMMENT_REVISION_HISTORY_SQL),
    (comments.log_write_audit, comments.LOG_WRITE_AUDIT_SQL),
    (stores.upsert_master, stores.UPSERT_MASTER_SQL),
    (stores.insert_processed_checked, stores.INSERT_PROCESSED_CHECKED_SQL),
    (stores.write_snapshot_csv, stores.WRITE_SNAPSHOT_CSV_SQL),
    (scrape.latest_article_pages, scrape.LATEST_ARTICLE_PAGES_SQL),
    (model.encode_comment_tokens, model.ENCODE_COMMENT_TOKENS_SQL),
    (model.pad_comment_tokens, model.PAD_COMMENT_TOKENS_SQL),
    (model.predict_sentiment_scores, model.PREDICT_SENTIMENT_SCORES_SQL),
    (model.score_comment_sentiment, model.SCORE_COMMENT_SENTIMENT_SQL),
    (model.relabel_drift, model.RELABEL_DRIFT_SQL),
    (model.build_vocabulary, model.BUILD_VOCABULARY_SQL),
    (events.decode_comment_events, events.DECODE_COMMENT_EVENTS_SQL),
    (events.event_replay_audit, events.EVENT_REPLAY_AUDIT_SQL),
    (streaming.stream_topic_summary, comments.TOPIC_SUMMARY_SQL),
    (streaming.stream_comments_per_article, comments.COMMENTS_PER_ARTICLE_SQL),
    (streaming.stream_dashboard_refresh, comments.TRENDING_TOPICS_SQL),
    (streaming.stream_score_events, streaming.STREAM_SCORE_EVENTS_SQL),
    (streaming.stream_ingest_events, streaming.STREAM_INGEST_EVENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)

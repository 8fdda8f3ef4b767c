"""Jobs that compare topics, pages, feed and stores, with their SQL where there is one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kalam.operators import harvest, history, latest, reconcile
from kalam.plans.comments import CURRENT_COMMENTS_SQL, load_comments
from kalam.plans.events import DECODE_COMMENT_EVENTS_SQL
from kalam.plans.scrape import extract_page_comments
from kalam.sources import events, feed
from kalam.sources.tables import read_table


def _difference_sql() -> str:
    same = [f"CASE WHEN t.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in reconcile.COMPARED]
    return f"list_filter([{', '.join(same)}], lambda c: c IS NOT NULL)"


RECONCILE_TOPIC_WITH_STORE_SQL = f"""
WITH sent AS (
  SELECT * FROM ({DECODE_COMMENT_EVENTS_SQL}) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC, kafka_topic DESC) = 1
), compared AS (
  SELECT coalesce(t.id, s.id) AS id,
         CASE WHEN s.id IS NULL THEN 'missing_in_store' WHEN t.id IS NULL THEN 'missing_on_topic' ELSE 'differs' END AS status,
         CASE WHEN t.id IS NULL OR s.id IS NULL THEN [] ELSE {_difference_sql()} END AS differing
  FROM sent t FULL JOIN ({CURRENT_COMMENTS_SQL}) s ON s.id = t.id
)
SELECT * FROM compared WHERE status <> 'differs' OR len(differing) > 0
"""


def reconcile_topic_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that only the topics or only the store have, or that differ between them."""
    decoded = events.decode_records(read_table(spark, data_dir, "comment_events"))
    return reconcile.topic_against_store(decoded, latest.current_comments(*load_comments(spark, data_dir)))


def removed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments that an article's page showed once and no longer shows."""
    return reconcile.removed_comments(extract_page_comments(spark, data_dir),
                                      latest.current_comments(*load_comments(spark, data_dir)))


def discussion_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article, when it was published and how its discussion went on."""
    log, master = load_comments(spark, data_dir)
    seen = history.comment_revision_history(log, master).select("id", "first_seen")
    dates = harvest.article_dates(feed.dated_entries(feed.parse_polls(read_table(spark, data_dir, "feed_polls"))))
    return reconcile.discussion_lifespan(latest.current_comments(log, master).select("id", "article_url").join(seen, "id"), dates)

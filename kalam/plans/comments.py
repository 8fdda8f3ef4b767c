"""Jobs over the comment store: the latest view and everything computed from it.

Each job takes ``(spark, data_dir)``, reads ``comment_log`` and
``master_comments`` from ``data_dir`` and returns a DataFrame. The ``*_SQL``
constants state the same results in plain SQL over tables registered under
their own names; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.operators import dashboard as dash
from kalam.operators import history, latest, topics
from kalam.session import checkpoint_root
from kalam.sources.tables import read_table

log = logging.getLogger(__name__)


def load_comments(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The observation log and the master store, typed."""
    return read_table(spark, data_dir, "comment_log"), read_table(spark, data_dir, "master_comments")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    obs, master = load_comments(spark, data_dir)
    return latest.current_comments(obs, master)


# --- the latest view -------------------------------------------------------

CURRENT_COMMENTS_SQL = """
WITH both_sides AS (
  SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at,
         sentiment, 1 AS side FROM comment_log
  UNION ALL
  SELECT CAST(NULL AS BIGINT), id, article_title, article_url, user_comment, topic, score,
         created_at, sentiment, 0 FROM master_comments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY side DESC, seq DESC NULLS LAST) AS rn
  FROM both_sides
)
SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at, sentiment
FROM ranked WHERE rn = 1
"""


def _with_current(body: str) -> str:
    return f"WITH current_comments AS ({CURRENT_COMMENTS_SQL})\n{body}"


def current_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest stored version of every comment id across log and store."""
    return current(spark, data_dir)


LOG_LATEST_SQL = """
SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at, sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM comment_log)
WHERE rn = 1
"""

UNION_COMMENTS_SQL = """
SELECT CAST(NULL AS BIGINT) AS seq, id, article_title, article_url, user_comment, topic,
       score, created_at, sentiment FROM master_comments
UNION ALL
SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at, sentiment
FROM comment_log
"""


def union_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bag union of the store and the log, before any deduplication."""
    obs, master = load_comments(spark, data_dir)
    return latest.union_comments(master, obs)


# --- topic aggregates ------------------------------------------------------

_TOPIC_AGG = """
  SELECT topic,
         count(*) AS times_mentioned,
         coalesce(sum(CAST(score AS DOUBLE)), 0.0) AS score_sum,
         avg(CAST(score AS DOUBLE)) AS mean_score,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM current_comments WHERE topic IS NOT NULL GROUP BY topic
"""

TRENDING_TOPICS_SQL = _with_current(f"""
, agg AS ({_TOPIC_AGG})
SELECT *, CAST(row_number() OVER (ORDER BY times_mentioned DESC, topic ASC) AS INTEGER) AS rank
FROM agg
""")


def trending_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending table: per topic of the current comments, most mentioned first."""
    return topics.trending_topics(current(spark, data_dir))


TOPIC_STATS_SQL = _with_current("""
SELECT topic, count(id) AS comment_count,
       coalesce(sum(CAST(score AS DOUBLE)), 0.0) AS score_sum,
       avg(CAST(score AS DOUBLE)) AS score_mean
FROM current_comments WHERE topic IS NOT NULL GROUP BY topic
""")


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: comment count, reaction sum and mean; null topic dropped."""
    return topics.topic_stats(current(spark, data_dir))


TOPIC_SENTIMENT_COUNTS_SQL = _with_current("""
SELECT topic,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
FROM current_comments WHERE topic IS NOT NULL GROUP BY topic
""")


def topic_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: exact positive, negative and neutral counts."""
    return topics.topic_sentiment_counts(current(spark, data_dir))


SENTIMENT_INSIGHTS_SQL = _with_current("""
, totals AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE sentiment = 'positive') AS p,
         count(*) FILTER (WHERE sentiment = 'negative') AS ng,
         count(*) FILTER (WHERE sentiment = 'neutral') AS nu
  FROM current_comments
), rows_ AS (
  SELECT 'positive' AS sentiment, p AS total, n FROM totals
  UNION ALL SELECT 'negative', ng, n FROM totals
  UNION ALL SELECT 'neutral', nu, n FROM totals
)
SELECT sentiment, round_even(total / n * 10000.0, 0) / 100.0 AS percentage, total
FROM rows_ WHERE n > 0
""")


def sentiment_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each label among all current comments, two places."""
    return topics.sentiment_insights(current(spark, data_dir))


TOPIC_SUMMARY_SQL = """
SELECT topic, count(*) AS comment_count, avg(CAST(score AS DOUBLE)) AS avg_score,
       min(created_at) AS earliest_comment, max(created_at) AS latest_comment
FROM comment_log GROUP BY topic
"""


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch summary per topic over every stored observation, null kept."""
    obs, _ = load_comments(spark, data_dir)
    return topics.topic_summary(obs)


TOPIC_ENGAGEMENT_SQL = _with_current(f"""
, agg AS ({_TOPIC_AGG})
SELECT topic, score_sum, positive_count,
       max(score_sum) OVER () AS max_score_sum,
       max(positive_count) OVER () AS max_positive_count
FROM agg
""")


def topic_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: reaction sum against positive count, with maxima."""
    return topics.topic_engagement(current(spark, data_dir))


COMMENTS_PER_ARTICLE_SQL = """
SELECT article_url, article_title, count(*) AS handled
FROM comment_log GROUP BY article_url, article_title
"""


def comments_per_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows handled per article before deduplication; logs the total.

    The per-article counts (one row per article) are checkpointed once, and
    the total is summed from them, so the log is read a single time.
    """
    obs, _ = load_comments(spark, data_dir)
    checkpoint_root(spark)
    per_article = topics.comments_per_article(obs).checkpoint(eager=True)
    total = per_article.agg(F.sum("handled")).first()[0] or 0
    log.info("comments handled: %d in total over %d articles", total, per_article.count())
    return per_article


TOP_TOPICS_SQL = _with_current(f"""
, agg AS ({_TOPIC_AGG}),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY times_mentioned DESC, topic ASC) AS INTEGER) AS rank FROM agg)
SELECT rank, topic, mean_score,
       CASE WHEN mean_score > 0.6 THEN 'green' WHEN mean_score > 0.4 THEN 'yellow' ELSE 'red' END AS band,
       times_mentioned
FROM ranked WHERE rank <= 7
""")


def top_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """First seven trending topics with mean score, colour band and count."""
    return dash.top_topics(trending_topics(spark, data_dir))


TOP_TOPICS_SENTIMENT_SQL = _with_current(f"""
, agg AS ({_TOPIC_AGG}),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY times_mentioned DESC, topic ASC) AS INTEGER) AS rank FROM agg)
SELECT rank, topic, positive_count, negative_count, neutral_count FROM ranked WHERE rank <= 10
""")


def top_topics_sentiment(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned topics with their label counts."""
    return dash.top_topics_sentiment(trending_topics(spark, data_dir), k)


SENTIMENT_STACK_SQL = _with_current(f"""
, agg AS ({_TOPIC_AGG}),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY times_mentioned DESC, topic ASC) AS INTEGER) AS rank FROM agg),
top AS (SELECT * FROM ranked WHERE rank <= 10),
layers AS (
  SELECT rank, topic, 1 AS layer, 'positive' AS sentiment, 0 AS lower, positive_count AS upper FROM top
  UNION ALL
  SELECT rank, topic, 2, 'negative', positive_count, positive_count + negative_count FROM top
  UNION ALL
  SELECT rank, topic, 3, 'neutral', positive_count + negative_count,
         positive_count + negative_count + neutral_count FROM top
)
SELECT rank, topic, layer, sentiment, CAST(lower AS BIGINT) AS lower, CAST(upper AS BIGINT) AS upper,
       CAST(max(upper) OVER () AS BIGINT) AS max_upper
FROM layers
""")


def sentiment_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-bar bounds for the ten most mentioned topics."""
    return dash.sentiment_stack(top_topics_sentiment(spark, data_dir, 10))


SENTIMENT_SLICES_SQL = f"""
WITH insights AS ({SENTIMENT_INSIGHTS_SQL}),
ordered AS (
  SELECT *, CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN 2 ELSE 3 END AS slice
  FROM insights
), sums AS (
  SELECT *, sum(percentage) OVER (ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
         sum(percentage) OVER () AS s
  FROM ordered
)
SELECT slice, sentiment, percentage,
       CASE WHEN s = 0 THEN NULL ELSE (run - percentage) / s END AS start_fraction,
       CASE WHEN s = 0 THEN NULL ELSE run / s END AS end_fraction
FROM sums
"""


def sentiment_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie layout of the overall sentiment insights."""
    return dash.sentiment_slices(sentiment_insights(spark, data_dir))


LOCALIZE_SENTIMENT_LABELS_SQL = _with_current("""
SELECT id, sentiment,
       regexp_replace(regexp_replace(regexp_replace(sentiment, 'positive', 'إيجابي', 'gi'),
                                     'neutral', 'محايد', 'gi'),
                      'negative', 'سلبي', 'gi') AS localized
FROM current_comments
""")


def localize_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current comment's label with its Arabic display form."""
    return dash.localize_sentiment_labels(current(spark, data_dir))


TRENDING_LAST_24H_SQL = _with_current(f"""
, bound AS (SELECT max(created_at) AS as_of FROM current_comments),
recent AS (
  SELECT c.* FROM current_comments c, bound
  WHERE c.created_at > bound.as_of - INTERVAL 24 HOURS AND c.created_at <= bound.as_of
), agg AS ({_TOPIC_AGG.replace('FROM current_comments', 'FROM recent')})
SELECT *, CAST(row_number() OVER (ORDER BY times_mentioned DESC, topic ASC) AS INTEGER) AS rank
FROM agg
""")


def trending_last_24h(spark: SparkSession, data_dir: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Trending table over current comments scraped in the 24 h before ``as_of``."""
    return topics.trending_last_24h(current(spark, data_dir), as_of)


SENTIMENT_TREND_SQL = _with_current("""
SELECT time_bucket(INTERVAL 1 DAY, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       topic, count(*) AS comments,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
FROM current_comments WHERE topic IS NOT NULL GROUP BY 1, 2
""")


def sentiment_trend(spark: SparkSession, data_dir: str, window_size: str = "1 day") -> DataFrame:
    """Daily (or ``window_size``) label counts per topic of the current comments."""
    return topics.sentiment_trend(current(spark, data_dir), window_size)


ARTICLE_LEADERBOARD_SQL = _with_current("""
, agg AS (
  SELECT article_url, count(*) AS comments,
         coalesce(sum(CAST(score AS DOUBLE)), 0.0) AS score_sum,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM current_comments GROUP BY article_url
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY comments DESC, article_url ASC) AS INTEGER) AS rank FROM agg
)
SELECT rank, article_url, comments, score_sum, positive_count, negative_count, neutral_count
FROM ranked WHERE rank <= 20
""")


def article_leaderboard(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most discussed articles by current comment count."""
    return topics.article_leaderboard(current(spark, data_dir), k)


NEW_COMMENTS_PER_HOUR_SQL = """
WITH both_sides AS (
  SELECT id, seq, topic, created_at, 1 AS side FROM comment_log
  UNION ALL
  SELECT id, CAST(NULL AS BIGINT), topic, created_at, 0 FROM master_comments
), per_id AS (
  SELECT id, min(created_at) AS first_seen,
         arg_max_null(topic, (side, coalesce(seq, 0))) AS topic
  FROM both_sides GROUP BY id
)
SELECT time_bucket(INTERVAL 1 HOUR, first_seen, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS hour_start,
       topic, count(*) AS new_comments
FROM per_id GROUP BY 1, 2
"""


def new_comments_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments first seen per UTC hour, by the topic of their current row.

    One aggregate per id (first scrape time, topic of the winning row) with
    partial aggregation, then one per (hour, topic).
    """
    obs, master = load_comments(spark, data_dir)
    both = (obs.select("id", "seq", "topic", "created_at").withColumn("_side", F.lit(1))
            .unionByName(master.select("id", "topic", "created_at")
                         .withColumn("seq", F.lit(None).cast("bigint"))
                         .withColumn("_side", F.lit(0))))
    order = F.struct(F.col("_side"), F.coalesce(F.col("seq"), F.lit(0)))
    per_id = both.groupBy("id").agg(F.min("created_at").alias("first_seen"),
                                    F.max_by(F.col("topic"), order).alias("topic"))
    return topics.new_comments_per_hour(per_id)


# --- history audits --------------------------------------------------------

_DISTINCT_LOG = "(SELECT DISTINCT ON (seq) * FROM comment_log)"

TOPIC_REASSIGNMENTS_SQL = f"""
WITH steps AS (
  SELECT id, seq, topic, created_at,
         lag(topic) OVER (PARTITION BY id ORDER BY seq) AS old_topic,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS pos
  FROM {_DISTINCT_LOG}
)
SELECT id, seq, old_topic, topic AS new_topic, created_at AS changed_at
FROM steps WHERE pos > 1 AND old_topic IS DISTINCT FROM topic
"""


def topic_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose topic changed since the id's previous observation."""
    obs, _ = load_comments(spark, data_dir)
    return history.topic_reassignments(obs)


SENTIMENT_FLIPS_SQL = f"""
WITH steps AS (
  SELECT id, seq, sentiment, user_comment,
         lag(sentiment) OVER (PARTITION BY id ORDER BY seq) AS old_sentiment,
         lag(user_comment) OVER (PARTITION BY id ORDER BY seq) AS old_text,
         row_number() OVER (PARTITION BY id ORDER BY seq) AS pos
  FROM {_DISTINCT_LOG}
)
SELECT id, seq, old_sentiment, sentiment AS new_sentiment,
       old_text IS DISTINCT FROM user_comment AS text_changed
FROM steps WHERE pos > 1 AND old_sentiment IS DISTINCT FROM sentiment
"""


def sentiment_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose sentiment label changed since the previous one."""
    obs, _ = load_comments(spark, data_dir)
    return history.sentiment_flips(obs)


COMMENT_REVISION_HISTORY_SQL = f"""
WITH obs AS (
  SELECT id, seq, topic, score, created_at, 1 AS side FROM {_DISTINCT_LOG}
  UNION ALL
  SELECT id, NULL, topic, score, created_at, 0 FROM master_comments
), ordered AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY side, coalesce(seq, 0)) AS first_rn,
         row_number() OVER (PARTITION BY id ORDER BY side DESC, coalesce(seq, 0) DESC) AS last_rn
  FROM obs
)
SELECT id, count(*) AS observations, min(created_at) AS first_seen, max(created_at) AS last_seen,
       max(score) FILTER (WHERE first_rn = 1) AS first_score,
       max(score) FILTER (WHERE last_rn = 1) AS last_score,
       max(score) FILTER (WHERE last_rn = 1) - max(score) FILTER (WHERE first_rn = 1) AS score_change,
       count(DISTINCT topic) AS topics
FROM ordered GROUP BY id
"""


def comment_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: observations, first/last scrape and how its score moved."""
    obs, master = load_comments(spark, data_dir)
    return history.comment_revision_history(obs, master)


LOG_WRITE_AUDIT_SQL = """
SELECT seq, min(id) AS id, count(*) AS copies,
       count(DISTINCT (id, article_title, article_url, user_comment, topic, score,
                       created_at, sentiment)) = 1 AS identical
FROM comment_log GROUP BY seq HAVING count(*) > 1
"""


def log_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seq values a retried write appended more than once."""
    obs, _ = load_comments(spark, data_dir)
    return history.log_write_audit(obs)


# --- dashboard document ----------------------------------------------------

def dashboard_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's JSON document (trending list and insights map)."""
    rollup = topics.topic_rollup(current(spark, data_dir))
    return dash.dashboard_payload(topics.trending_from_rollup(rollup),
                                  topics.insights_from_rollup(rollup))

"""Jobs on how topics, comments and words change over time, with their SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kalam.operators import history, keywords, latest, timeline
from kalam.plans.comments import CURRENT_COMMENTS_SQL, TOPIC_REASSIGNMENTS_SQL, load_comments
from kalam.plans.model import _FILTERS, _SPACES

TRENDING_HISTORY_SQL = """
WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM comment_log),
seen AS (
  SELECT d.day, l.id, l.topic, l.score, l.sentiment,
         row_number() OVER (PARTITION BY d.day, l.id ORDER BY l.seq DESC) AS rn
  FROM days d JOIN comment_log l ON CAST(l.created_at AS DATE) <= d.day
), state AS (
  SELECT day, topic, score, sentiment FROM seen WHERE rn = 1
  UNION ALL
  SELECT d.day, m.topic, m.score, m.sentiment
  FROM days d JOIN master_comments m ON CAST(m.created_at AS DATE) <= d.day
  WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.day = d.day AND s.id = m.id)
), agg AS (
  SELECT day, topic, count(*) AS times_mentioned,
         coalesce(sum(CAST(score AS DOUBLE)), 0.0) AS score_sum,
         avg(CAST(score AS DOUBLE)) AS mean_score,
         count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
         count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
         count(*) FILTER (WHERE sentiment = 'neutral') AS neutral_count
  FROM state WHERE topic IS NOT NULL GROUP BY day, topic
)
SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY times_mentioned DESC, topic) AS INTEGER) AS rank
FROM agg
"""


def trending_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trending table at the end of every day, which the dashboard overwrites."""
    return timeline.trending_history(*load_comments(spark, data_dir))


TOPIC_DRIFT_DAILY_SQL = f"""
WITH moves AS ({TOPIC_REASSIGNMENTS_SQL}), both_ways AS (
  SELECT CAST(changed_at AS DATE) AS day, new_topic AS topic, 1 AS into_topic FROM moves
  UNION ALL SELECT CAST(changed_at AS DATE), old_topic, 0 FROM moves
)
SELECT day, topic, CAST(sum(into_topic) AS BIGINT) AS moved_in,
       CAST(sum(1 - into_topic) AS BIGINT) AS moved_out,
       CAST(sum(2 * into_topic - 1) AS BIGINT) AS net_moved
FROM both_ways GROUP BY day, topic
"""


def topic_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and topic, how many comments new scrapes moved in and out."""
    return timeline.topic_drift_daily(load_comments(spark, data_dir)[0])


COMMENT_LIFECYCLE_SQL = """
WITH observed AS (
  SELECT DISTINCT id, seq, user_comment, created_at FROM comment_log
  UNION ALL SELECT id, -1, user_comment, created_at FROM master_comments
), steps AS (
  SELECT *, row_number() OVER w AS place, lag(user_comment) OVER w AS before
  FROM observed WINDOW w AS (PARTITION BY id ORDER BY seq)
), edits AS (
  SELECT *, CASE WHEN place > 1 AND before IS DISTINCT FROM user_comment THEN place END AS edited FROM steps
)
SELECT id, min(created_at) AS first_seen, max(created_at) AS last_seen, count(edited) AS edits,
       max(edited) - min(edited) AS edit_span
FROM edits GROUP BY id
"""


def comment_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each comment was seen, and over how many scrapes its text was edited."""
    return timeline.comment_lifecycle(*load_comments(spark, data_dir))


def _words_sql(text: str) -> str:
    return (f"unnest(list_distinct(list_filter(string_split(translate(lower(coalesce({text}, '')), {_FILTERS}, {_SPACES}), ' '),"
            " lambda w: w <> '')))")


def _keyness_sql(a: str, b: str, x: str, y: str) -> str:
    """``a`` of ``x`` comments in the group have the word, and ``b`` of the ``y`` others."""
    def cell(o: str, row: str, column: str) -> str:
        return f"CASE WHEN {o} > 0 THEN ({o}) * ln(({o}) / (CAST({row} AS DOUBLE) * ({column}) / ({x} + {y}))) ELSE 0 END"
    cells = [cell(a, x, f"{a} + {b}"), cell(f"{x} - {a}", x, f"{x} + {y} - {a} - {b}"),
             cell(b, y, f"{a} + {b}"), cell(f"{y} - {b}", y, f"{x} + {y} - {a} - {b}")]
    return f"2 * ({' + '.join(cells)})"


SENTIMENT_KEYWORDS_SQL = f"""
WITH labelled AS (
  SELECT sentiment, user_comment FROM ({CURRENT_COMMENTS_SQL}) WHERE sentiment IN ('negative', 'neutral', 'positive')
), words AS (SELECT sentiment, {_words_sql("user_comment")} AS word FROM labelled),
counts AS (SELECT sentiment, word, count(*) AS a FROM words GROUP BY sentiment, word),
sizes AS (SELECT sentiment, count(*) AS x, (SELECT count(*) FROM labelled) AS total FROM labelled GROUP BY sentiment),
tables AS (
  SELECT c.sentiment, c.word, a, sum(a) OVER (PARTITION BY c.word) - a AS b, x, total - x AS y
  FROM counts c JOIN sizes s ON s.sentiment = c.sentiment
), typical AS (
  SELECT sentiment, word, a AS comments, CAST(b AS BIGINT) AS other_comments, {_keyness_sql("a", "b", "x", "y")} AS keyness
  FROM tables WHERE a * (x + y) > x * (a + b)
)
SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY keyness DESC, word) AS INTEGER) AS rank,
       word, comments, other_comments, keyness
FROM typical QUALIFY rank <= 50
"""


def sentiment_keywords(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The words that mark negative, neutral and positive comments."""
    return keywords.sentiment_keywords(latest.current_comments(*load_comments(spark, data_dir)), k)


TRENDING_WORDS_DAILY_SQL = f"""
WITH seen AS (
  SELECT id, min(created_at) AS first_seen
  FROM (SELECT id, created_at FROM comment_log UNION ALL SELECT id, created_at FROM master_comments) GROUP BY id
), dated AS (
  SELECT CAST(first_seen AS DATE) AS day, user_comment FROM ({CURRENT_COMMENTS_SQL}) c JOIN seen s ON s.id = c.id
), words AS (SELECT day, {_words_sql("user_comment")} AS word FROM dated),
counts AS (SELECT day, word, count(*) AS n FROM words GROUP BY day, word),
sizes AS (SELECT day, count(*) AS n FROM dated GROUP BY day),
tables AS (
  SELECT c.day, c.word, c.n AS a, s.n AS x,
         coalesce((SELECT sum(e.n) FROM counts e WHERE e.word = c.word AND e.day BETWEEN c.day - 7 AND c.day - 1), 0) AS b,
         coalesce((SELECT sum(e.n) FROM sizes e WHERE e.day BETWEEN c.day - 7 AND c.day - 1), 0) AS y
  FROM counts c JOIN sizes s ON s.day = c.day
), rising AS (
  SELECT day, word, a AS comments, CAST(b AS BIGINT) AS earlier_comments, round({_keyness_sql("a", "b", "x", "y")}, 6) AS keyness
  FROM tables WHERE a * y > b * x
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY keyness DESC, word) AS INTEGER) AS rank,
       word, comments, earlier_comments, keyness
FROM rising QUALIFY rank <= 20
"""


def trending_words_daily(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per day, the words that rose most among new comments against the week before."""
    log, master = load_comments(spark, data_dir)
    seen = history.comment_revision_history(log, master).select("id", "first_seen")
    return keywords.trending_words_daily(latest.current_comments(log, master).join(seen, "id"), k)

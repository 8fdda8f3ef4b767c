"""Kafka-record jobs over the stored comment topics (``comment_events``).

The stored table has exactly the columns a Kafka source yields, so the same
decoding serves both this table and a live ``readStream.format("kafka")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kalam.session import join_path, work_dir
from kalam.sources import events as ev
from kalam.sources.tables import read_table


def decode_comment_events(spark: SparkSession, data_dir: str,
                          prefix: str = ev.DEFAULT_PREFIX) -> DataFrame:
    """Typed comment records of every topic with the prefix; replays kept.

    Records that can't be decoded are written to a quarantine table.
    """
    rejected_comment_events(spark, data_dir, prefix).write.parquet(work_dir(spark, "event_quarantine"))
    return ev.decode_records(read_table(spark, data_dir, "comment_events"), prefix)


def rejected_comment_events(spark: SparkSession, data_dir: str,
                            prefix: str = ev.DEFAULT_PREFIX) -> DataFrame:
    """Quarantine of comment records that cannot be decoded, with reasons."""
    return ev.rejected_records(read_table(spark, data_dir, "comment_events"), prefix)


def event_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record values delivered more than once on the comment topics."""
    return ev.replay_audit(read_table(spark, data_dir, "comment_events"))


def encode_comment_events(spark: SparkSession, data_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Observations encoded as Kafka records, written to a file sink.

    A live deployment publishes the same DataFrame with
    ``write.format("kafka")``; here the records land as Parquet in
    ``output_dir`` (default: a new folder under the checkpoint root) and are
    returned as written.
    """
    out = output_dir or join_path(work_dir(spark, "encoded_events"), "records")
    ev.encode_records(spark, read_table(spark, data_dir, "comment_log")).write.mode(
        "overwrite").parquet(out)
    return spark.read.parquet(out)


def key_events_by_article(spark: SparkSession, data_dir: str, partitions: int = 4) -> DataFrame:
    """Observations partitioned by article URL, offsets in arrival order."""
    return ev.key_by_article(read_table(spark, data_dir, "comment_log"), partitions)


_TEXT_TYPE_CHECKS = "\n".join(
    f"    WHEN coalesce(json_type(value, '$.{f}'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'bad {f}'"
    for f in ev.TEXT_FIELDS)

_CREATED = ("TRY_CAST(replace(regexp_replace(json_extract_string(value, '$.created_at'), 'Z$', ''),"
            " 'T', ' ') || '+00' AS TIMESTAMPTZ)")

DECODE_COMMENT_EVENTS_SQL = f"""
WITH r AS (SELECT * FROM comment_events WHERE starts_with(topic, '{ev.DEFAULT_PREFIX}')),
t AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'null value'
    WHEN NOT json_valid(value) THEN 'not json'
    WHEN json_type(value) <> 'OBJECT' THEN 'not object'
{_TEXT_TYPE_CHECKS}
    WHEN coalesce(json_type(value, '$.score'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
      THEN 'bad score'
    WHEN json_type(value, '$.score') IN ('BIGINT', 'UBIGINT')
      AND TRY_CAST(json_extract(value, '$.score') AS INTEGER) IS NULL THEN 'score range'
    WHEN coalesce(json_type(value, '$.created_at'), 'NULL') NOT IN ('VARCHAR', 'NULL')
      THEN 'bad created_at'
    WHEN json_type(value, '$.created_at') = 'VARCHAR' AND (
      NOT regexp_full_match(json_extract_string(value, '$.created_at'),
                            '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?Z?')
      OR {_CREATED} IS NULL) THEN 'created_at format'
    ELSE NULL END AS reason
  FROM r
)
SELECT topic AS kafka_topic, partition, "offset", timestamp,
       json_extract_string(value, '$.id') AS id,
       json_extract_string(value, '$.user_comment') AS user_comment,
       json_extract_string(value, '$.topic') AS topic,
       json_extract_string(value, '$.article_title') AS article_title,
       json_extract_string(value, '$.article_url') AS article_url,
       CAST(json_extract(value, '$.score') AS INTEGER) AS score,
       {_CREATED} AS created_at
FROM t WHERE reason IS NULL
"""

EVENT_REPLAY_AUDIT_SQL = f"""
SELECT value, count(*) AS deliveries, min(timestamp) AS first_timestamp,
       max(timestamp) AS last_timestamp,
       arg_min(partition, (timestamp, partition, "offset")) AS first_partition,
       arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM comment_events
WHERE value IS NOT NULL AND starts_with(topic, '{ev.DEFAULT_PREFIX}')
GROUP BY value HAVING count(*) > 1
"""

"""Streaming inputs: the observation log, article pages and comment records.

Stored tables are read as file streams (new part files become new
micro-batches). Comment records can instead come straight from Kafka with
``kafka_comment_records``, which subscribes by topic pattern from the
earliest offsets and yields the same columns as the stored table.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.sources.events import DEFAULT_PREFIX
from kalam.sources.tables import stream_table


def log_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "comment_log", max_files)


def pages_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "article_pages", max_files)


def stored_comment_records(spark: SparkSession, data_dir: str,
                           max_files: int | None = None) -> DataFrame:
    """Stored comment-topic records as a stream (Kafka source columns)."""
    return stream_table(spark, data_dir, "comment_events", max_files)


def kafka_comment_records(spark: SparkSession, bootstrap_servers: str,
                          prefix: str = DEFAULT_PREFIX,
                          options: dict[str, str] | None = None) -> DataFrame:
    """Live comment records from every topic whose name starts with ``prefix``.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribePattern", re.escape(prefix) + ".*")
              .option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"))

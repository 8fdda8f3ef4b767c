"""Comment records on Kafka topics: decode, quarantine, encode, key by article.

Records have the Kafka source's shape (topic, partition, offset, timestamp,
key, value). Decoding is strict and stays in the JVM: the value is parsed
once into a VARIANT, and every field's JSON type is checked before it is
extracted, so a number where text belongs (or text where a number belongs)
sends the record to quarantine instead of being silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.operators.latest import distinct_log
from kalam.operators.sequence import positions_in_groups

DEFAULT_PREFIX = "news.comments."
TEXT_FIELDS = ["id", "user_comment", "topic", "article_title", "article_url"]
# Accepted created_at forms: date, space or T, time, optional fraction, optional Z.
CREATED_AT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

DECODED_COLUMNS = ["kafka_topic", "partition", "offset", "timestamp", "id", "user_comment",
                   "topic", "article_title", "article_url", "score", "created_at"]


def with_prefix(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Records of topics starting with ``prefix`` (the comment topics)."""
    return records.where(F.col("topic").startswith(prefix))


def _field_type(v: Column, name: str) -> Column:
    # JSON type of a field: 'VOID' for JSON null, null when absent.
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _parse_created_at(text: Column) -> Column:
    # Interpret as UTC whatever the session time zone: make the zone explicit.
    # Timestamps hold microseconds; further digits are cut.
    zoned = F.concat(F.regexp_replace(F.regexp_replace(text, "Z$", ""), r"(\.\d{6})\d+$", "$1"), F.lit("Z"))
    return F.try_to_timestamp(F.regexp_replace(zoned, " ", "T"))


def typed_records(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and ``reason`` (null if accepted).

    The value is parsed once, and each field's JSON type is computed once in
    its own projection; the checks then read those columns.
    """
    v = F.col("_v")
    staged = records.select(
        F.col("topic").alias("kafka_topic"), "partition", "offset", "timestamp", "value",
        F.sha2("value", 256).alias("_end"))
    # The parser stops after one JSON value and ignores what follows. Within a
    # list that ends in a known text, only a single value gives two elements. The
    # text is the value's own hash, so no value can close the list itself.
    staged = staged.withColumn("_list", F.try_parse_json(
        F.concat(F.lit("["), "value", F.lit(',"'), "_end", F.lit('"]'))))
    w = F.col("_list")
    single = ((F.variant_get(w, "$[1]", "string") == F.col("_end"))
              & F.variant_get(w, "$[2]", "variant").isNull())
    staged = staged.withColumn("_v", F.when(single, F.variant_get(w, "$[0]", "variant"))).drop("_list", "_end")
    typed = staged.select(
        "*", F.schema_of_variant(v).alias("_doc"),
        *[_field_type(v, f).alias(f"_t_{f}") for f in TEXT_FIELDS + ["score", "created_at"]],
        *[F.variant_get(v, f"$.{f}", "string").alias(f) for f in TEXT_FIELDS],
        F.try_variant_get(v, "$.score", "int").alias("score"),
        F.variant_get(v, "$.created_at", "string").alias("_created_text"))
    parsed = typed.withColumn(
        "created_at", F.when(F.col("_t_created_at") == "STRING",
                             _parse_created_at(F.col("_created_text"))))

    def present(f: str) -> Column:
        t = F.col(f"_t_{f}")
        return t.isNotNull() & (t != "VOID")

    reason = F.when(F.col("value").isNull(), F.lit("null value"))
    reason = reason.when(v.isNull(), F.lit("not valid JSON"))
    reason = reason.when(~F.col("_doc").startswith("OBJECT"), F.lit("not a JSON object"))
    for f in TEXT_FIELDS:
        reason = reason.when(present(f) & (F.col(f"_t_{f}") != "STRING"), F.lit(f"{f} is not text"))
    reason = reason.when(present("score") & ~F.col("_t_score").isin(*INTEGER_TYPES),
                         F.lit("score is not an integer"))
    reason = reason.when(present("score") & F.col("score").isNull(),
                         F.lit("score out of INT range"))
    reason = reason.when(present("created_at") & (F.col("_t_created_at") != "STRING"),
                         F.lit("created_at is not text"))
    reason = reason.when(present("created_at")
                         & (~F.col("_created_text").rlike(CREATED_AT_PATTERN)
                            | F.col("created_at").isNull()),
                         F.lit("created_at has an unknown format"))
    return parsed.select("kafka_topic", "partition", "offset", "timestamp", "value",
                         *TEXT_FIELDS, "score", "created_at", reason.alias("reason"))


def _rows_where(df: DataFrame, keep) -> DataFrame:
    """Rows of ``df`` for which ``keep(row struct)`` holds.

    Written as a generator over a one-element array rather than a filter: a
    filter on ``reason`` would be pushed below the parse and re-evaluate the
    JSON parse once per check, while the generator reads each row's
    projected values once.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), keep)))


def decode_records(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Accepted records of the comment topics as typed rows."""
    typed = typed_records(with_prefix(records, prefix))
    return _rows_where(typed, lambda r: r["reason"].isNull()).select(*DECODED_COLUMNS)


def rejected_records(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Quarantine: records of the comment topics that cannot be decoded."""
    typed = typed_records(with_prefix(records, prefix))
    return _rows_where(typed, lambda r: r["reason"].isNotNull()).select(
        "kafka_topic", "partition", "offset", "value", "reason")


def replay_audit(records: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Values delivered more than once on the comment topics.

    One partial aggregate by value; the first delivery is the one with the
    smallest (timestamp, partition, offset).
    """
    first = F.struct("timestamp", "partition", "offset")
    per_value = (with_prefix(records, prefix).where(F.col("value").isNotNull())
                 .groupBy("value")
                 .agg(F.count(F.lit(1)).alias("deliveries"),
                      F.min("timestamp").alias("first_timestamp"),
                      F.max("timestamp").alias("last_timestamp"),
                      F.min(first).alias("_first")))
    return (per_value.where(F.col("deliveries") > 1)
            .select("value", "deliveries", "first_timestamp", "last_timestamp",
                    F.col("_first.partition").alias("first_partition"),
                    F.col("_first.offset").alias("first_offset")))


def section_of(url: Column) -> Column:
    """First path segment after the host of an article URL."""
    return F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([^/?#]*)", 1)


def encode_records(spark: SparkSession, log: DataFrame,
                   prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Observations as Kafka records: article URL key, JSON value, topic.

    ``created_at`` is written as 'yyyy-MM-dd HH:mm:ss.SSSSSS' in UTC, whatever
    the session time zone.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    created = F.date_format(F.to_utc_timestamp(F.col("created_at"), tz),
                            "yyyy-MM-dd HH:mm:ss.SSSSSS")
    body = F.struct(*[F.col(f) for f in TEXT_FIELDS], F.col("score"), created.alias("created_at"))
    return distinct_log(log).select(
        "seq", F.concat(F.lit(prefix), section_of(F.col("article_url"))).alias("kafka_topic"),
        F.col("article_url").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def decode_values(spark: SparkSession, encoded: DataFrame) -> DataFrame:
    """Decode ``value`` JSON written by ``encode_records`` back into fields."""
    records = encoded.select(F.col("kafka_topic").alias("topic"), F.lit(0).alias("partition"),
                             F.col("seq").alias("offset"),
                             F.current_timestamp().alias("timestamp"), "value")
    return typed_records(records)


def key_by_article(log: DataFrame, partitions: int = 4) -> DataFrame:
    """Assign each observation a partition from its article URL and a dense
    0-based offset within that partition in ``seq`` order.

    Offsets are computed in parallel ranges of ``seq`` (a partition can hold a
    large share of all rows), then shifted by the counts of earlier ranges.
    """
    keyed = distinct_log(log).select(
        "seq", F.col("article_url").alias("key"),
        F.pmod(F.xxhash64("article_url"), F.lit(partitions)).cast("int").alias("partition"))
    return positions_in_groups(keyed, "partition", "seq", name="offset").select(
        "seq", "key", "partition", "offset")


def publish_records(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish encoded records (kafka_topic, key, value) to Kafka.

    Each record goes to its own topic. Needs the Spark Kafka connector.
    """
    (records.select(F.col("kafka_topic").alias("topic"), "key", "value")
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())

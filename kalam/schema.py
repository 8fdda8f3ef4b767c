"""Canonical schemas and fixed vocabularies of the comment data model.

Every table is read with an explicit schema: ids are text and must never be
inferred as numbers (``'007'`` and ``'7'`` are different comments).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Sentiment classes in model output order; a tie goes to the earlier class.
LABELS = ["negative", "neutral", "positive"]
# Order in which the dashboard lists labels (insights, slices, stacked bars).
DISPLAY_LABELS = ["positive", "negative", "neutral"]

# The eight fields of a comment document in the master store.
COMMENT_FIELDS = [
    ("id", StringType()),
    ("article_title", StringType()),
    ("article_url", StringType()),
    ("user_comment", StringType()),
    ("topic", StringType()),
    ("score", LongType()),
    ("created_at", TimestampType()),
    ("sentiment", StringType()),
]
COMMENT_COLUMNS = [name for name, _ in COMMENT_FIELDS]

MASTER_SCHEMA = _struct(*COMMENT_FIELDS)
OBSERVATION_SCHEMA = _struct(("seq", LongType()), *COMMENT_FIELDS)
OBSERVATION_COLUMNS = ["seq"] + COMMENT_COLUMNS

# Relational "processed" form: score as a double, a write time, no sentiment.
PROCESSED_SCHEMA = _struct(
    ("id", StringType()),
    ("article_title", StringType()),
    ("article_url", StringType()),
    ("user_comment", StringType()),
    ("topic", StringType()),
    ("score", DoubleType()),
    ("created_at", TimestampType()),
    ("stored_at", TimestampType()),
)
PROCESSED_COLUMNS = PROCESSED_SCHEMA.fieldNames()

# Column order of the dashboard's CSV snapshot.
SNAPSHOT_SCHEMA = _struct(
    ("id", StringType()),
    ("user_comment", StringType()),
    ("topic", StringType()),
    ("article_title", StringType()),
    ("article_url", StringType()),
    ("score", LongType()),
    ("sentiment", StringType()),
    ("created_at", TimestampType()),
)
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()

# Column order of the scrape export CSV (no sentiment, no scrape time).
EXPORT_SCHEMA = _struct(
    ("id", StringType()),
    ("comment", StringType()),
    ("topic", StringType()),
    ("article_title", StringType()),
    ("article_url", StringType()),
    ("score", LongType()),
)

# Records as a Kafka source yields them.
KAFKA_RECORD_SCHEMA = _struct(
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("key", StringType()),
    ("value", StringType()),
)

FEED_POLL_SCHEMA = _struct(
    ("poll_id", LongType()),
    ("polled_at", TimestampType()),
    ("feed_url", StringType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

PAGE_FETCH_SCHEMA = _struct(
    ("fetch_id", LongType()),
    ("url", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("html", StringType()),
)

VOCABULARY_SCHEMA = _struct(("word", StringType()), ("token_id", IntegerType()))
TOKEN_WEIGHTS_SCHEMA = _struct(
    ("token_id", IntegerType()),
    ("w_negative", IntegerType()),
    ("w_neutral", IntegerType()),
    ("w_positive", IntegerType()),
)
TRAINING_SCHEMA = _struct(
    ("sample_id", LongType()), ("text", StringType()), ("label", StringType())
)

TABLE_SCHEMAS = {
    "comment_log": OBSERVATION_SCHEMA,
    "master_comments": MASTER_SCHEMA,
    "comment_events": KAFKA_RECORD_SCHEMA,
    "feed_polls": FEED_POLL_SCHEMA,
    "article_pages": PAGE_FETCH_SCHEMA,
    "vocabulary": VOCABULARY_SCHEMA,
    "token_weights": TOKEN_WEIGHTS_SCHEMA,
    "training_comments": TRAINING_SCHEMA,
}

TOKEN_IDS_TYPE = ArrayType(IntegerType())
SCORES_TYPE = ArrayType(LongType())
FLAG_TYPE = BooleanType()

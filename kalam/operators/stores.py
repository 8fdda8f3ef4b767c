"""Upserts and inserts into the keyed comment stores.

Both stores are keyed by the comment id (exact string). The master store keeps
the eight comment fields; the relational "processed" table keeps the score as
a double and a write time instead of the sentiment.

An upsert is one shuffle by id: target and batch rows are unioned with a side
marker and the winner per id is kept (batch over target, later batch rows over
earlier ones). That is idempotent: applying the same batch again gives the
same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalam.operators.latest import latest_per_key
from kalam.schema import COMMENT_COLUMNS, PROCESSED_COLUMNS


def upsert_by_id(target: DataFrame, batch: DataFrame, batch_keys: list[str],
                 columns: list[str]) -> DataFrame:
    """Replace or insert whole rows of ``target`` by ``id`` from ``batch``.

    Per id, the batch row with the largest ``batch_keys`` (compared in order)
    wins; ids only in the target keep their row. Nulls in the winning row
    overwrite. Target and batch are shuffled by id once, together.
    """
    keys = [F.col(k).alias(f"_k{i}") for i, k in enumerate(batch_keys)]
    t = target.select(*columns).withColumn("_side", F.lit(0))
    b = batch.select(*columns, *keys).withColumn("_side", F.lit(1))
    both = t.unionByName(b, allowMissingColumns=True)
    order = [F.col("_side").desc()] + [F.col(f"_k{i}").desc_nulls_last()
                                       for i in range(len(batch_keys))]
    return latest_per_key(both, ["id"], order).select(*columns)


def upsert_master(target: DataFrame, log_batch: DataFrame) -> DataFrame:
    """Upsert log rows into the master store: the largest ``seq`` per id wins."""
    return upsert_by_id(target, log_batch, ["seq"], COMMENT_COLUMNS)


def processed_form(comments: DataFrame, stored_at: dt.datetime) -> DataFrame:
    """Comments as processed-table rows: score as double, one write time."""
    return comments.select(
        "id", "article_title", "article_url", "user_comment", "topic",
        F.col("score").cast("double").alias("score"), "created_at",
        F.lit(stored_at).cast("timestamp").alias("stored_at"))


def upsert_processed(target: DataFrame, log_batch: DataFrame, stored_at: dt.datetime,
                     batch_keys: list[str] = ("seq",)) -> DataFrame:
    """Upsert batch rows into the processed table (the largest ``batch_keys``
    per id wins); untouched rows keep their stored_at."""
    keys = list(batch_keys)
    batch = log_batch.select(
        *keys, *[c for c in ("id", "article_title", "article_url", "user_comment", "topic")
                 if c not in keys],
        F.col("score").cast("double").alias("score"),
        *[c for c in ("created_at",) if c not in keys],
        F.lit(stored_at).cast("timestamp").alias("stored_at"))
    return upsert_by_id(target, batch, keys, PROCESSED_COLUMNS)


def key_conflicts(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Ids of ``batch`` that already exist in ``target`` or repeat in the batch.

    Columns: id, in_target, batch_rows. The batch side is a partial count per
    id, so repeated ids collapse before the shuffle.
    """
    per_id = batch.groupBy("id").agg(F.count(F.lit(1)).alias("batch_rows"))
    existing = target.select("id").distinct().withColumn("in_target", F.lit(True))
    joined = per_id.join(existing, "id", "left")
    return (joined.select("id", F.coalesce(F.col("in_target"), F.lit(False)).alias("in_target"),
                          "batch_rows")
            .where(F.col("in_target") | (F.col("batch_rows") > 1)))


def conform_columns(df: DataFrame, schema, fill_missing: bool = True) -> DataFrame:
    """Keep ``schema``'s columns in its order; an absent column becomes ''
    (text) or a typed null, or is an error when ``fill_missing`` is false.
    Existing nulls stay null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif not fill_missing:
            raise ValueError(f"missing column {field.name}")
        elif field.dataType.typeName() == "string":
            cols.append(F.lit("").alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)

"""Audits over the observation history of comments.

A comment is re-scraped many times; these jobs show how its versions differ.
All per-id orderings use ``previous_in_sequence`` so that the shared empty id,
which can hold a large share of the log, is processed in parallel ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalam.operators.latest import distinct_log
from kalam.operators.sequence import previous_in_sequence


def topic_reassignments(log: DataFrame) -> DataFrame:
    """Observations whose topic differs from the same id's previous one.

    Null is compared as a value: null to 'x' is a change, null to null not.
    Copies of a seq (a retried write) compare equal to each other, so they
    never produce a row and need no separate deduplication pass.
    """
    steps = previous_in_sequence(log.select("id", "seq", "topic", "created_at"),
                                 "id", "seq", ["topic"])
    return (steps.where(F.col("has_prev") & ~F.col("prev_topic").eqNullSafe(F.col("topic")))
            .select("id", "seq", F.col("prev_topic").alias("old_topic"),
                    F.col("topic").alias("new_topic"),
                    F.col("created_at").alias("changed_at")))


def sentiment_flips(log: DataFrame) -> DataFrame:
    """Observations whose sentiment label differs from the previous one.

    ``text_changed`` tells whether the comment text changed with it. Copies
    of a seq compare equal to each other and never produce a row.
    """
    steps = previous_in_sequence(
        log.select("id", "seq", "sentiment", "user_comment"),
        "id", "seq", ["sentiment", "user_comment"])
    return (steps.where(F.col("has_prev")
                        & ~F.col("prev_sentiment").eqNullSafe(F.col("sentiment")))
            .select("id", "seq", F.col("prev_sentiment").alias("old_sentiment"),
                    F.col("sentiment").alias("new_sentiment"),
                    (~F.col("prev_user_comment").eqNullSafe(F.col("user_comment")))
                    .alias("text_changed")))


def comment_revision_history(log: DataFrame, master: DataFrame) -> DataFrame:
    """Per id: observation count, first and last scrape, score movement.

    The master row (if any) is the earliest observation, then the log rows in
    ``seq`` order with copies counted once. One aggregate with partial
    aggregation, so a hot id collapses before the shuffle.
    """
    obs = (distinct_log(log).select("id", "seq", "topic", "score", "created_at")
           .withColumn("_side", F.lit(1))
           .unionByName(master.select("id", "topic", "score", "created_at")
                        .withColumn("seq", F.lit(None).cast("bigint"))
                        .withColumn("_side", F.lit(0))))
    order = F.struct(F.col("_side"), F.coalesce(F.col("seq"), F.lit(0)))
    out = (obs.groupBy("id")
           .agg(F.count(F.lit(1)).alias("observations"),
                F.min("created_at").alias("first_seen"),
                F.max("created_at").alias("last_seen"),
                F.min_by(F.col("score"), order).alias("first_score"),
                F.max_by(F.col("score"), order).alias("last_score"),
                F.count_distinct("topic").alias("topics")))
    return out.select("id", "observations", "first_seen", "last_seen", "first_score",
                      "last_score", (F.col("last_score") - F.col("first_score"))
                      .alias("score_change"), "topics")


def log_write_audit(log: DataFrame) -> DataFrame:
    """Seq values appended more than once, and whether the copies agree.

    ``identical`` is true when the copies of a seq form a single distinct row,
    comparing every column with null equal to null. ``id`` is the smallest id
    among the copies (they share it unless the log is damaged).
    """
    cols = list(log.columns)
    per_seq = (log.groupBy("seq")
               .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("id")))
    repeated = per_seq.where(F.col("copies") > 1)
    variants = (log.join(repeated.select("seq"), "seq", "left_semi")
                .dropDuplicates(cols)
                .groupBy("seq").agg(F.count(F.lit(1)).alias("_variants")))
    return (repeated.join(variants, "seq")
            .select("seq", "id", "copies", (F.col("_variants") == 1).alias("identical")))

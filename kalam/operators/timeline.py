"""How topics and comments changed from day to day.

A day's state is the latest view as it stood at the end of that day. No view is
built per day: every stored version of a comment is valid from one day to
another, so it adds to its topic on the first and takes away on the second.
Running sums over these changes give every day at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalam.operators.history import topic_reassignments
from kalam.operators.latest import distinct_log
from kalam.operators.sequence import positions_in_groups, previous_in_sequence
from kalam.operators.topics import TRENDING_COLUMNS

MEASURES = ["times_mentioned", "score_total", "scored", "positive_count", "negative_count", "neutral_count"]
# Places a stored document before every observation of its id.
BEFORE_ALL = -1


def utc_date(ts: Column) -> Column:
    """The UTC date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def valid_versions(log: DataFrame, master: DataFrame) -> DataFrame:
    """Versions of every comment that stood at the end of some day.

    ``day`` is the first such day and ``until`` the day another version took over,
    null if none did. An observation takes over if its ``seq`` is larger than all
    seen up to that day. Only one row per id and day reaches the window.
    """
    row = F.struct("seq", "topic", "score", "sentiment")
    daily = (log.groupBy("id", utc_date(F.col("created_at")).alias("day"))
             .agg(F.max_by(row, F.col("seq")).alias("v")).select("id", "day", "v.*"))
    stored = master.select("id", utc_date(F.col("created_at")).alias("day"), F.lit(None).cast("bigint").alias("seq"),
                           "topic", "score", "sentiment")
    per_id = Window.partitionBy("id")
    # A stored document stands only until the first observation of its id.
    by_day = per_id.orderBy("day", F.col("seq").asc_nulls_last())
    largest = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    taking = F.when(F.col("seq").isNull(), largest.isNull()).otherwise(largest.isNull() | (F.col("seq") > largest))
    versions = daily.unionByName(stored).withColumn("_takes", taking).where("_takes").drop("_takes")
    return versions.withColumn("until", F.lead("day").over(by_day)).where("until IS NULL OR until > day")


def trending_history(log: DataFrame, master: DataFrame) -> DataFrame:
    """The trending table as it stood at the end of each day with observations."""
    versions = valid_versions(log, master).where(F.col("topic").isNotNull())

    def label(name: str) -> Column:
        return F.when(F.col("sentiment") == name, 1).otherwise(0)
    measures = [F.lit(1), F.coalesce("score", F.lit(0)), F.when(F.col("score").isNotNull(), 1).otherwise(0),
                label("positive"), label("negative"), label("neutral")]
    values = versions.select("day", "until", "topic", *[m.cast("bigint").alias(n) for m, n in zip(measures, MEASURES)])
    ends = values.where("until IS NOT NULL").select(F.col("until").alias("day"), "topic", *[(-F.col(n)).alias(n) for n in MEASURES])
    changes = (values.drop("until").unionByName(ends).groupBy("day", "topic")
               .agg(*[F.sum(n).alias(n) for n in MEASURES]))
    # From here on there is one row per topic and day.
    days = log.select(utc_date(F.col("created_at")).alias("day")).distinct()
    over_time = Window.partitionBy("topic").orderBy("day")
    last = days.agg(F.max("day").alias("last_day"))
    sums = (changes.select("day", "topic", F.lead("day").over(over_time).alias("next"),
                           *[F.sum(n).over(over_time).alias(n) for n in MEASURES])
            .where("times_mentioned > 0").crossJoin(F.broadcast(last))
            .withColumn("end", F.coalesce(F.date_sub("next", 1), "last_day")).where("day <= end"))
    each = sums.withColumn("day", F.explode(F.sequence("day", "end"))).join(days, "day")
    order = [F.col("times_mentioned").desc(), F.col("topic").asc()]
    return (each.withColumn("score_sum", F.col("score_total").cast("double"))
            .withColumn("mean_score", F.try_divide("score_sum", F.col("scored").cast("double")))
            .withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
            .select("day", *TRENDING_COLUMNS, "rank"))


def topic_drift_daily(log: DataFrame) -> DataFrame:
    """Per day and topic, comments that a new scrape moved into and out of the topic."""
    moves = topic_reassignments(log).select(utc_date(F.col("changed_at")).alias("day"), F.explode(F.array(
        F.struct(F.col("new_topic").alias("topic"), F.lit(1).alias("into")),
        F.struct(F.col("old_topic").alias("topic"), F.lit(0).alias("into")))).alias("m"))
    return (moves.select("day", "m.*").groupBy("day", "topic")
            .agg(F.sum("into").alias("moved_in"), F.sum(1 - F.col("into")).alias("moved_out"))
            .withColumn("net_moved", F.col("moved_in") - F.col("moved_out")))


def comment_lifecycle(log: DataFrame, master: DataFrame) -> DataFrame:
    """Per id: first and last scrape, text edits, and scrapes from the first edit to the latest."""
    columns = ["id", "seq", "user_comment", "created_at"]
    observed = (distinct_log(log).select(*columns)
                .unionByName(master.withColumn("seq", F.lit(BEFORE_ALL).cast("bigint")).select(*columns)))
    steps = previous_in_sequence(positions_in_groups(observed, "id", "seq", name="place"), "id", "seq", ["user_comment"])
    edited_at = F.when(F.col("has_prev") & ~F.col("prev_user_comment").eqNullSafe(F.col("user_comment")), F.col("place"))
    return (steps.groupBy("id")
            .agg(F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"),
                 F.count(edited_at).alias("edits"), (F.max(edited_at) - F.min(edited_at)).alias("edit_span")))

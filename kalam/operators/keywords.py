"""Which words are typical of some comments compared with others.

A word counts once per comment. How typical it is comes from the log-likelihood
ratio of the two-by-two table of comments inside and outside the group, with and
without the word. Counting is one aggregate by word; after it, only totals are
joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalam.functions.text import tokenize
from kalam.operators.timeline import utc_date
from kalam.schema import LABELS

DAYS_BEFORE = 7


def comment_words(comments: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``word`` for every distinct word of each comment."""
    return comments.select(*keep, F.explode(F.array_distinct(tokenize(F.col("user_comment")))).alias("word"))


def keyness(inside: Column, outside: Column, inside_size: Column, outside_size: Column) -> Column:
    """Log-likelihood ratio of a word in ``inside`` of one group's comments and ``outside`` of the other's."""
    total, with_word = (inside_size + outside_size).cast("double"), inside + outside

    def cell(observed: Column, row: Column, column: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / (row * column / total))).otherwise(0.0)
    without = inside_size + outside_size - with_word
    return 2 * (cell(inside, inside_size, with_word) + cell(inside_size - inside, inside_size, without)
                + cell(outside, outside_size, with_word) + cell(outside_size - outside, outside_size, without))


def _ranked(words: DataFrame, group: str, k: int) -> DataFrame:
    order = Window.partitionBy(group).orderBy(F.col("keyness").desc(), F.col("word").asc())
    return words.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def sentiment_keywords(comments: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most typical words of negative, neutral and positive comments."""
    labelled = comments.where(F.col("sentiment").isin(*LABELS))
    counts = (comment_words(labelled, "sentiment").groupBy("word")
              .agg(*[F.count_if(F.col("sentiment") == label).alias(label) for label in LABELS]))
    sizes = labelled.groupBy("sentiment").agg(F.count(F.lit(1)).alias("size"))
    every = labelled.agg(F.count(F.lit(1)).alias("total"))
    per_label = (counts.select("word", sum((F.col(label) for label in LABELS), F.lit(0)).alias("with_word"),
                               F.explode(F.map_from_arrays(F.array(*[F.lit(label) for label in LABELS]),
                                                           F.array(*LABELS))).alias("sentiment", "comments"))
                 .join(F.broadcast(sizes.crossJoin(every)), "sentiment"))
    typical = (per_label.where(F.col("comments") * F.col("total") > F.col("size") * F.col("with_word"))
               .withColumn("other_comments", F.col("with_word") - F.col("comments"))
               .withColumn("keyness", keyness(F.col("comments"), F.col("other_comments"), F.col("size"), F.col("total") - F.col("size"))))
    return _ranked(typical, "sentiment", k).select("sentiment", "rank", "word", "comments", "other_comments", "keyness")


def _with_days_before(daily: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` of each day beside ``earlier``, the sum over the days before it."""
    later = F.explode(F.sequence(F.lit(0), F.lit(DAYS_BEFORE))).alias("later")
    return (daily.select("*", later).withColumn("day", F.date_add("day", F.col("later")))
            .groupBy("day", *keys)
            .agg(F.sum(F.when(F.col("later") == 0, F.col("n")).otherwise(0)).alias("n"),
                 F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("earlier"))
            .where("n > 0"))


def trending_words_daily(comments: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words that rose most among each day's new comments against the week before.

    ``comments`` has ``first_seen`` and ``user_comment``.
    """
    dated = comments.select(utc_date(F.col("first_seen")).alias("day"), "user_comment")
    words = _with_days_before(comment_words(dated, "day").groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")), ["word"])
    sizes = (_with_days_before(dated.groupBy("day").agg(F.count(F.lit(1)).alias("n")), [])
             .withColumnsRenamed({"n": "size", "earlier": "earlier_size"}))
    rising = (words.join(F.broadcast(sizes), "day").where(F.col("n") * F.col("earlier_size") > F.col("earlier") * F.col("size"))
              .withColumn("keyness", F.round(keyness(F.col("n"), F.col("earlier"), F.col("size"), F.col("earlier_size")), 6)))
    return _ranked(rising, "day", k).select("day", "rank", "word", F.col("n").alias("comments"),
                                            F.col("earlier").alias("earlier_comments"), "keyness")

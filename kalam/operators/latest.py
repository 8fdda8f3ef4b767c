"""Latest version of every comment: the upsert semantics of the master store.

A re-scraped comment replaces its earlier version in full, so every aggregate
must run over exactly one row per id. The choice is an explicit order, never
arrival position: a log row beats a master row, and among log rows the
largest ``seq`` wins.

Plan shape: ``row_number() == 1`` over ``partitionBy(id)`` is planned as a
partial ``WindowGroupLimit`` before the shuffle and a final one after it, so
each map task ships at most one row per id. That keeps a hot id (the shared
empty id can hold a large share of all rows) from landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalam.schema import COMMENT_COLUMNS, OBSERVATION_COLUMNS


def union_comments(master: DataFrame, log: DataFrame) -> DataFrame:
    """Bag union of stored comments and new observations, by column name.

    Master rows come first and carry a null ``seq``; nothing is removed.
    """
    return (master.select(*COMMENT_COLUMNS)
            .unionByName(log.select(*OBSERVATION_COLUMNS), allowMissingColumns=True)
            .select(*OBSERVATION_COLUMNS))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (a list of sort columns)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


def current_comments(log: DataFrame, master: DataFrame) -> DataFrame:
    """The latest stored version of every comment id.

    Per id (exact string; '' is one id): the log row with the largest ``seq``,
    else the master row with ``seq`` null. Rows that share a ``seq`` are
    copies, so the tie among them is harmless. Columns: ``seq`` plus the
    eight comment fields.
    """
    both = (log.select(*OBSERVATION_COLUMNS).withColumn("_side", F.lit(1))
            .unionByName(master.select(*COMMENT_COLUMNS)
                         .withColumn("seq", F.lit(None).cast("bigint"))
                         .withColumn("_side", F.lit(0))))
    latest = latest_per_key(both, ["id"], [F.col("_side").desc(),
                                           F.col("seq").desc_nulls_last()])
    return latest.select(*OBSERVATION_COLUMNS)


def latest_observations(log: DataFrame) -> DataFrame:
    """Per id, the log row with the largest ``seq`` (the log alone)."""
    return latest_per_key(log, ["id"], [F.col("seq").desc()]).select(*OBSERVATION_COLUMNS)


def distinct_log(log: DataFrame) -> DataFrame:
    """The log with rows that a retried write appended twice counted once.

    Rows sharing a ``seq`` are identical copies, so one row per ``seq``
    remains. Partial aggregation before the shuffle removes most copies.
    """
    return log.dropDuplicates(["seq"])

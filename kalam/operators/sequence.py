"""Order-dependent operators that stay parallel inside very large groups.

A plain ``lag`` or ``row_number`` over ``partitionBy(key)`` sends a whole key
to one task. Keys here can be very hot (the shared empty comment id, a viral
article, one of a handful of Kafka partitions), so these helpers split each
key into ranges of its ordering column, work inside every range in parallel,
and then fix range boundaries from a small per-range summary:

- ``previous_in_sequence``: the previous row's values per key (lag).
- ``positions_in_groups``: 0-based position of each row within its group.
- ``global_rank``: 1-based rank over a whole (large) DataFrame.

Every summary has one row per (key, range), which is small next to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1_000_000


def previous_in_sequence(df: DataFrame, key: str, order_col: str,
                         carry: list[str], width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``has_prev`` and ``prev_<c>`` for every ``c`` in ``carry``.

    Rows are ordered by ``order_col`` (a whole number) within ``key``.
    ``has_prev`` is false for the first row of a key, whose ``prev_*`` columns
    are null; otherwise ``prev_*`` hold the previous row's values, nulls
    included. Rows are shuffled once, by (key, range); the per-range tails
    are taken from the already partitioned rows.
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    payload = F.struct(*[F.col(c) for c in carry])
    in_range = Window.partitionBy(key, "_bucket").orderBy(order_col)
    with_lag = (df.withColumn("_bucket", bucket)
                .withColumn("_payload", payload)
                .withColumn("_pos", F.row_number().over(in_range))
                .withColumn("_lag", F.lag("_payload").over(in_range)))
    # Last row of every (key, range), then the tail of the previous non-empty
    # range of the same key (one small row per range).
    tails = (with_lag.groupBy(key, "_bucket")
             .agg(F.max_by(F.col("_payload"), F.col(order_col)).alias("_tail")))
    prev_tails = (tails
                  .withColumn("_prev_tail",
                              F.lag("_tail").over(Window.partitionBy(key).orderBy("_bucket")))
                  .where(F.col("_prev_tail").isNotNull())
                  .select(key, "_bucket", "_prev_tail"))
    joined = with_lag.join(prev_tails, [key, "_bucket"], "left")
    prev = F.when(F.col("_pos") > 1, F.col("_lag")).otherwise(F.col("_prev_tail"))
    out = joined.withColumn("_prev", prev).withColumn(
        "has_prev", (F.col("_pos") > 1) | F.col("_prev_tail").isNotNull())
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.col("_prev").getField(c))
    return out.drop("_bucket", "_payload", "_pos", "_lag", "_prev_tail", "_prev")


def positions_in_groups(df: DataFrame, group: str, order_col: str,
                        width: int = DEFAULT_RANGE_WIDTH, name: str = "offset") -> DataFrame:
    """Add the 0-based position of each row within ``group`` by ``order_col``.

    Positions are dense (0..m-1 per group). Rows are numbered inside their
    (group, range) after one shuffle; per-range counts from the same
    partitioned rows are summed into offsets over a small table joined back.
    """
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    local = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(order_col))
    numbered = df.withColumn("_bucket", bucket).withColumn("_local", local)
    counts = numbered.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = (counts.withColumn(
        "_base",
        F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
              .select(group, "_bucket", "_base"))
    return (numbered.join(before, [group, "_bucket"], "left")
            .withColumn(name, (F.col("_base") + F.col("_local") - 1).cast("bigint"))
            .drop("_bucket", "_local", "_base"))


def global_rank(spark: SparkSession, df: DataFrame, order: list[Column],
                name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` over the whole DataFrame in ``order``.

    The rows are range-partitioned by ``order`` and written out with a reliable
    checkpoint, which fixes each partition's contents. Rows are numbered inside
    their partition, and each partition's offset is the count of all earlier
    partitions (one row per partition, broadcast back).
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = ranged.checkpoint(eager=True).withColumn("_pid", F.spark_partition_id())
    counts = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_base",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).select("_pid", "_base")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return (fixed.withColumn("_local", local)
            .join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_base") + F.col("_local")).cast("int"))
            .drop("_pid", "_local", "_base"))

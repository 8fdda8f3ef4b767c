"""Skew-safe ordering helpers against brute force, with tiny ranges."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from kalam.operators.sequence import global_rank, previous_in_sequence


def test_previous_in_sequence_crosses_ranges(spark):
    rnd = random.Random(3)
    # One hot key holding most rows, plus a few small keys and gaps in seq.
    rows = []
    seq = 0
    for _ in range(300):
        seq += rnd.randrange(1, 4)
        key = "" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        rows.append((key, seq, rnd.choice(["x", "y", None])))
    df = spark.createDataFrame(rows, "id string, seq bigint, v string")
    got = {r.seq: (r.has_prev, r.prev_v) for r in
           previous_in_sequence(df, "id", "seq", ["v"], width=5).collect()}
    last = {}
    want = {}
    for key, s, v in sorted(rows, key=lambda r: r[1]):
        want[s] = (key in last, last.get(key))
        last[key] = v
    assert got == want


def test_global_rank(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(60)], "k int, v int")
    ranked = global_rank(spark, df, [F.col("v").desc(), F.col("k").asc()], partitions=4).collect()
    order = sorted(range(60), key=lambda i: (-((i * 37) % 11), i))
    assert {r.k: r.rank for r in ranked} == {k: i + 1 for i, k in enumerate(order)}

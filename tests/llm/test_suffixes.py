"""Repeated strings in periodic texts, and the buckets that find them."""

from __future__ import annotations

import numpy as np
import pytest

from kalam.llm import fragments, suffixes


def test_buckets_equal_windows():
    data = np.random.default_rng(1).integers(97, 99, 3000).astype(np.uint8)
    data[1000:1300] = data[:300]
    data[2000:2400] = 97
    bucket = suffixes.buckets(data, 100)
    windows = [data[i:i + 100].tobytes() for i in range(len(data) - 99)]
    assert len(set(zip(windows, bucket.tolist()))) == len(set(windows)) == len(set(bucket[:len(windows)].tolist()))


@pytest.mark.parametrize("order", [(1, 2, 3), (1, 3, 2), (3, 2, 1)])
def test_rotations_of_a_period_stay_apart(spark, order):
    texts = {1: ("abc" * 40)[:100], 2: ("abc" * 40)[:102], 3: ("bca" * 40)[:102]}
    docs = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(1)
    assert {r.doc_id: bytes(r.kept) for r in suffixes.without_strings(docs).collect()} == {1: texts[1].encode(), 2: b"bc", 3: b""}


def test_texts_are_taken_in_small_parts(spark):
    sizes = spark.sparkContext.accumulator(0)

    def units(data, text):
        if len(data) > 256 << 10 or len(text) > 1001:
            sizes.add(1)
        return suffixes.byte_units(data, text)
    docs = spark.range(1500).selectExpr("id as doc_id", "repeat(cast(id as string), 200) as text").coalesce(1)
    assert fragments.repeated_fragments(docs, units, 100, 40).count() and sizes.value == 0

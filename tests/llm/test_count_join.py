"""Documents linked by shingle overlap, against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from kalam.llm import count_join


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    return words


def documents():
    rng = random.Random(11)
    texts = [None, "", "one", "One", "one two", "a b c", *["the same text of six words"] * 3]
    for size in (11, 12, 20, 60, 250, 900):
        for _ in range(4):
            base = [f"w{rng.randrange(9999)}" for _ in range(size)]
            texts.append(" ".join(base))
            for _ in range(4):
                base = edited(rng, base, rng.randint(0, 1 + size // 50))[:len(base) - rng.randint(0, size // 40)]
                texts.append(" ".join(base))
    rng.shuffle(texts)
    return texts


def grouped(texts, percent=90):
    sets = [shingle_set(text) for text in texts]
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= percent * len(a | b)]
    group = list(range(len(texts)))
    while any(group[i] != group[j] for i, j in links):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("tile", [2000, 3])
def test_groups_equal_all_pairs(spark, tile):
    texts = documents()
    docs = spark.createDataFrame([(i, text, "x", i) for i, text in enumerate(texts)], "doc_id long, text string, key string, component long")
    got = sorted(tuple(r) for r in count_join.similar_groups(docs, tile=tile).collect())
    assert got == [(i, len(shingle_set(text)), group) for i, (text, group) in enumerate(zip(texts, grouped(texts)))]


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(2)
    for size in [*range(9, 60), 200, 1000, 5000]:
        for _ in range(20):
            one = rng.integers(0, 1 << 63, size, np.uint64)
            changed = size // 19
            two = np.concatenate((one[changed:], rng.integers(0, 1 << 63, size - changed - -(-9 * size // 10) if rng.random() < 0.5 else changed, np.uint64)))
            shared = len(np.intersect1d(one, two))
            if 100 * shared < 90 * len(np.union1d(one, two)) or len(two) == shared == size:
                continue
            keys, owner = count_join.part_keys(np.concatenate((one, two)), np.array([0, len(one), len(one) + len(two)]), 90)
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_nearly_similar_sets_are_no_candidates():
    rng = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    apart = [" ".join(base[:i] + [f"new{i}"] + base[i + 1:]) for i in range(0, 400, 20)]
    apart = [" ".join(f"own{i}-{rng.randrange(10**9)}" if at % 25 == 0 else word for at, word in enumerate(text.split())) for i, text in enumerate(apart)]
    texts = [*apart, apart[0] + " more"]
    points = count_join.set_points(pa.array(texts), 90).flatten()
    rows = pa.table(dict(zip(("n_shingles", "one", "two", "counts", "marks", "keys"), points)) | {
        "key": [1] * len(texts), "class": range(len(texts)), "component": range(len(texts)), "asks": [2] * len(texts)})
    pairs = count_join.candidates(rows, ["key"], 90, False).to_pylist()
    assert {(r["a"], r["b"]) for r in pairs} == {(len(apart), 0)}


def test_repeated_ids_and_empty_tables(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (5, "other words are here now"), (2, "other words are here now"), (None, "a b c d e f"), (None, None)]
    out = count_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in out if r.n_shingles) == [(0, 4, 5), (2, 3, 2), (5, 3, 2), (5, 4, 5), (5, 4, 5)]
    assert count_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Cut texts into fragments so that equal windows meet.

To find windows of a fixed length that occur more than once, all texts would
have to be compared with all. Instead each window is named by its anchor: the
smallest hash among its short runs (grams). Equal windows have equal anchors.
Consecutive windows mostly share theirs and form one fragment, so few anchors
describe a long text. Anchors are counted first; only fragments whose anchor
occurs again are cut out and compared.

Which anchors occur again is told by a bitmap that goes to all tasks. It is at
most ``BITMAP_BYTES`` large. A full bitmap lets more fragments through, which
costs time but changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalam.llm.spans import mix, sliding_min, text_slices, window_hashes, window_places
from kalam.llm.tables import join_on, saved, small_batches, with_text_key

# Short anchors save room in all tables. Where two different ones meet, their fragments are only compared in vain.
ANCHOR = np.uint64((1 << 40) - 1)
BITMAP_BYTES = 64 << 20
BITS_PER_ANCHOR = 64
BITS_PER_COPY = 8
SLICE_BITS = 1 << 23
# Every byte may be a unit, which takes over a hundred bytes while its anchor is found.
SLICE_BYTES = 128 << 10
FRAGMENT = ("anchor long, one long, doc_id long, text_key long, start long, windows long, content binary")

# An odd factor and its inverse, for hashes of runs of any length.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

# Splits a slice of texts into units: returns the units' values, each text's
# first unit, and the byte offsets at which units start and end.
Units = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def anchors(values: np.ndarray, first: np.ndarray, window: int, gram: int):
    """Anchor per window, the windows' places, their number per text, and all anchoring grams.

    A gram that anchors windows is listed once for each place where it stands.
    """
    place, each = window_places(first, window)
    grams = window_hashes(values, gram)
    least = sliding_min(grams, window - gram + 1)
    named = np.zeros(len(least), np.uint64)
    named[place] = least[place]
    # A gram anchors some window if it equals the largest anchor of the windows around it.
    around = np.concatenate((np.zeros(window - gram, np.uint64), named, np.zeros(window - gram, np.uint64)))
    most = ~sliding_min(~around, window - gram + 1)
    anchoring = grams[:len(most)][(most[:len(grams)] == grams[:len(most)]) & (most[:len(grams)] > 0)]
    return least[place] & ANCHOR, place, each, anchoring & ANCHOR


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every run ``start`` to ``end`` of values, which also tells their order."""
    def powers(factor):
        return np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(len(values), factor, np.uint64))))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)) * powers(FACTOR)[:-1])))
    return mix((total[end] - total[start]) * powers(INVERSE)[start] + (end - start).astype(np.uint64))


def bitmap_of(hashes: DataFrame, each: int) -> bytes:
    """A bitmap of the stored column ``hash``, with ``each`` bits or more for every row while ``BITMAP_BYTES`` allow it."""
    bits = SLICE_BITS
    while bits < min(BITMAP_BYTES * 8, hashes.count() * each):
        bits *= 2

    def draw(rows: pa.Table) -> pa.Table:
        marks = np.zeros(SLICE_BITS, bool)
        marks[rows["bit"].to_numpy() % SLICE_BITS] = True
        return pa.table({"part": rows["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})

    bit = F.col("hash").bitwiseAND(F.lit(bits - 1))
    parts = (hashes.select(bit.alias("bit")).distinct().withColumn("part", F.floor(F.col("bit") / SLICE_BITS))
             .groupBy("part").applyInArrow(draw, "part long, marks binary").collect())
    bitmap = bytearray(bits // 8)
    for part, marks in parts:
        bitmap[part * SLICE_BITS // 8:(part + 1) * SLICE_BITS // 8] = marks
    return bytes(bitmap)


def marked(hashes: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Whether each hash may be in the bitmap; all that are get a true."""
    bit = hashes.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (np.frombuffer(bitmap, np.uint8)[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 > 0


def repeated_anchors(docs: DataFrame, units: Units, window: int, gram: int) -> bytes:
    """A bitmap of the anchors that occur more than once in ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, text in text_slices(batch["text"], SLICE_BYTES):
                found, times = np.unique(anchors(*units(data, text)[:2], window, gram)[3], return_counts=True)
                yield pa.record_batch({"anchor": pa.array(found.view(np.int64)), "n": pa.array(times.astype(np.int32))})

    again = saved(docs.select("text").mapInArrow(count, "anchor long, n int").groupBy("anchor")
                  .agg(F.sum("n").alias("n")).filter("n > 1").select("anchor"), "anchors")
    return bitmap_of(again.withColumnRenamed("anchor", "hash"), BITS_PER_ANCHOR)


def repeated_fragments(docs: DataFrame, units: Units, window: int, gram: int) -> DataFrame:
    """The fragments whose anchor occurs again.

    ``start`` counts units in the text; ``windows`` windows start from there.
    ``content`` holds the fragment's bytes, ``anchor`` and ``one`` its identity.
    """
    small_batches(docs.sparkSession)
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, units, window, gram))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "text_key"))
            for low, data, text in text_slices(batch["text"], SLICE_BYTES):
                values, first, begin, end = units(data, text)
                anchor, place, each, _ = anchors(values, first, window, gram)
                owner = np.repeat(np.arange(len(each)), each)
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                at = np.flatnonzero(new)
                size = np.diff(np.append(at, len(anchor)))
                keep = marked(anchor[at], bitmap.value)
                at, size = at[keep], size[keep]
                start, last = place[at], place[at] + size + window - 2
                one = run_hashes(values, start, last + 1).view(np.int64)
                raw = data.tobytes()
                yield pa.record_batch({
                    "anchor": pa.array(anchor[at].view(np.int64)), "one": pa.array(one),
                    "doc_id": pa.array(ids[low + owner[at]]), "text_key": pa.array(keys[low + owner[at]]),
                    "start": pa.array(start - first[owner[at]]), "windows": pa.array(size),
                    "content": pa.array([raw[a:b] for a, b in zip(begin[start].tolist(), end[last].tolist())], pa.binary())})

    return saved(with_text_key(docs.select("doc_id", "text")).mapInArrow(cut, FRAGMENT), "fragments")


def compared(fragments: DataFrame, judge: Callable[[list[dict]], list[tuple[list[int], list[int]]]], most: int) -> DataFrame:
    """Judge the distinct fragments, those of equal anchor together.

    ``judge`` gets rows with ``content``, ``windows``, ``n`` copies and the place
    of the first one (``doc_id``, ``text_key``, ``start``), about ``most`` bytes at
    a time but always whole anchors. It returns runs of windows per row. Fragments that
    stand alone and have no such runs are left out. ``anchor`` and ``one`` name the others.
    """
    same = ["anchor", "one"]
    home = ["doc_id", "start", "text_key"]
    copies = saved(fragments.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct(*home)).alias("home"))
                   .select(*same, "n", F.xxhash64(*[f"home.{name}" for name in home]).alias("hash")), "fragments-copies")
    # Contents are long, so hardly any but those of first copies are moved.
    bitmap = fragments.sparkSession.sparkContext.broadcast(bitmap_of(copies.select("hash"), BITS_PER_COPY))

    @F.arrow_udf("boolean")
    def may_be_first(places: pa.Array) -> pa.Array:
        return pa.array(marked(places.to_numpy(), bitmap.value))

    firsts = fragments.filter(may_be_first(F.xxhash64(*home))).select(*same, F.struct(*home).alias("home"), "windows", "content")
    whole = (firsts.unionByName(copies.filter("n > 1").drop("hash"), allowMissingColumns=True).repartition("anchor").groupBy(*same)
             .agg(F.coalesce(F.max("n"), F.lit(1)).alias("n"), F.min("home").alias("home"), F.max("windows").alias("windows"),
                  F.first("content", ignorenulls=True).alias("content"))
             .select(*same, "n", "home.*", "windows", "content"))
    keys = ["anchor", "one", "doc_id", "start", "text_key"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def judged():
            told = [(row, runs) for row, runs in zip(held, judge(held)) if row["n"] > 1 or runs[0]]
            return pa.record_batch({name: pa.array([row[name] for row, _ in told], pa.int64()) for name in keys} | {
                name: pa.array([runs[i] for _, runs in told], pa.list_(pa.int64())) for i, name in enumerate(("low", "high"))})
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                for row in batch.slice(low, 1000).to_pylist():
                    if size >= most and row["anchor"] != held[-1]["anchor"]:
                        yield judged()
                        held, size = [], 0
                    held.append(row)
                    size += len(row["content"])
        if held:
            yield judged()

    schema = ", ".join(f"{name} long" for name in keys) + ", low array<long>, high array<long>"
    return saved(whole.sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(run, schema), "fragments-judged")


def runs_of(flags: np.ndarray) -> tuple[list[int], list[int]]:
    """Where runs of true values start and end."""
    edge = np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))
    return np.flatnonzero(edge > 0).tolist(), np.flatnonzero(edge < 0).tolist()


def marked_texts(docs: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """``doc_id, text, marks``: the covered units of each text as runs.

    ``places`` has ``doc_id, text_key, start`` of fragments and the runs of windows
    ``low`` to ``high`` in them.
    """
    runs = F.arrays_zip("low", "high")
    marks = (places.select("doc_id", "text_key", "start", F.explode(runs).alias("run"))
             .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
                 (F.col("start") + F.col("run.low")).alias("low"), (F.col("start") + F.col("run.high") + window - 1).alias("high"))).alias("marks")))
    return join_on(with_text_key(docs.select("doc_id", "text")), marks, ["doc_id", "text_key"], "left").drop("text_key")


def covered(marks: pa.Scalar, size: int) -> np.ndarray:
    """Which of ``size`` units the runs cover."""
    edge = np.zeros(size + 1, np.int64)
    if marks.is_valid:
        runs = marks.values
        np.add.at(edge, runs.field("low").to_numpy(), 1)
        np.add.at(edge, runs.field("high").to_numpy(), -1)
    return np.cumsum(edge[:-1]) > 0

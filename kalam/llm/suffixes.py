"""Remove repeated byte strings by suffix sorting with bucket pointers.

A string of ``WINDOW`` bytes that also starts earlier in the corpus is removed;
its first occurrence stays. All suffixes are first put into buckets by their
first eight bytes. A bucket is then refined by the bucket, already known, of the
suffix eight bytes later, which sorts by sixteen bytes; those buckets serve for
thirty-two, and so on. After few rounds equal buckets mean equal strings.

The suffixes are sorted in shards of fragments that can hold equal strings (see
``fragments``). Of equal fragments only the first is sorted; the others are
repeated throughout. All different surroundings of one anchor share a shard.

Earlier means a smaller document id, or an earlier place in the same document.
Nulls and odd rows: a null or empty text has no bytes; rows equal in id and text
count as one document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.fragments import compared, covered, marked_texts, repeated_fragments, runs_of
from kalam.llm.spans import mix, text_slices
from kalam.llm.tables import read

WINDOW = 100
GRAM = 40
FIRST = 8
SHARD_BYTES = 1 << 20
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def buckets(data: np.ndarray, size: int) -> np.ndarray:
    """A number per place; equal numbers mean that the next ``size`` bytes are equal."""
    padded = np.concatenate((data, np.zeros(size, np.uint8)))
    # A bucket is known by one of its places, so numbers stay small and splitting
    # a bucket leaves all others as they are.
    bucket = np.arange(len(data))
    shared, key, known = bucket.copy(), np.ndarray(len(data), "<u8", padded, strides=(1,)), FIRST
    while True:
        order = np.argsort(key)
        new = np.append(True, key[order][1:] != key[order][:-1])
        bucket[shared[order]] = shared[order][np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        if known >= size:
            return bucket
        # Only buckets with several places need to be split further.
        shared = shared[order[~(new & np.append(new[1:], True))]]
        step = min(known, size - known)
        later = np.where(shared + step < len(data), bucket[np.minimum(shared + step, len(data) - 1)] + 1, 0)
        key = bucket[shared] * (len(data) + 1) + later
        known += step


def later_windows(rows: list[dict], window: int = WINDOW) -> list[tuple[list[int], list[int]]]:
    """Runs of windows that occur earlier than in the fragment's first copy."""
    contents = [np.frombuffer(row["content"], np.uint8) for row in rows]
    begin = np.cumsum([0, *map(len, contents)])
    count = np.array([row["windows"] for row in rows])
    owner = np.repeat(np.arange(len(rows)), count)
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    bucket = buckets(np.concatenate(contents), window)[begin[owner] + offset]
    doc = np.array([-(1 << 63) if row["doc_id"] is None else row["doc_id"] for row in rows])[owner]
    order = np.lexsort((offset + np.array([row["start"] for row in rows])[owner], doc, bucket))
    later = np.zeros(len(bucket), bool)
    later[order[1:]] = bucket[order[1:]] == bucket[order[:-1]]
    return [runs_of(part) for part in np.split(later, np.cumsum(count)[:-1])]


def byte_units(data: np.ndarray, text: np.ndarray):
    place = np.arange(len(data))
    return BYTE_VALUES[data], text, place, place + 1


def without_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: the bytes left of every text."""
    fragments = repeated_fragments(docs, byte_units, WINDOW, GRAM)
    home = ["doc_id", "start", "text_key"]
    judged = compared(fragments, later_windows, SHARD_BYTES).withColumnsRenamed({name: f"home_{name}" for name in home})
    first = F.lit(True)
    for name in home:
        first = first & F.col(name).eqNullSafe(F.col(f"home_{name}"))
    places = (fragments.drop("content").join(judged, ["anchor", "one"])
              .withColumn("low", F.when(first, F.col("low")).otherwise(F.array(F.lit(0).cast("long"))))
              .withColumn("high", F.when(first, F.col("high")).otherwise(F.array("windows"))))

    @F.arrow_udf("struct<n_bytes long, n_removed long, n_spans long, kept binary>")
    def strip(texts: pa.Array, marks: pa.Array) -> pa.Array:
        out = []
        for low, data, text in text_slices(texts):
            for i, (a, b) in enumerate(zip(text[:-1].tolist(), text[1:].tolist())):
                gone = covered(marks[low + i], b - a)
                out.append({"n_bytes": b - a, "n_removed": int(gone.sum()), "n_spans": len(runs_of(gone)[0]), "kept": data[a:b][~gone].tobytes()})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return marked_texts(docs, places, WINDOW).select("doc_id", strip("text", "marks").alias("s")).select("doc_id", "s.*")


def document_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without repeated strings."""
    return without_strings(read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

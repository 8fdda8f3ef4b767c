"""Near-duplicate documents by MinHash and odd sketches.

A document is the set of its shingles, runs of a few words. MinHash samples of similar
sets agree in most places: some band of eight samples then agrees entirely and
brings the documents together. The samples are also folded into a small bitmap
in which each flips one bit. Where two documents agree the flips cancel out, so
the number of ones in the XOR of two bitmaps tells how many samples differ.
This spares most pairs that merely share a band the comparison of their texts.
The rest is compared on the full sets.

Groups of copies may be huge, so pairs are never listed within a group. Texts
of equal sets are one class from the start. Each class meets a few others of its
band buckets, and the most similar are compared, until this hardly finds new
links. Only those that then stay apart are compared with everyone in their
buckets, and only across components. There a second bitmap, the parity of the
full set, comes first: each one in the XOR of two stands for at least one shingle
that only one text has, so too many of them prove that the texts aren't linked.

Nulls and odd rows: a text without words has no shingles and is linked with
nothing. A text with fewer words than a shingle is a single one. Rows that repeat
an id are told apart by their texts; rows equal in both count as one document.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.llm.components import components
from kalam.llm.quality import repeats_in_text
from kalam.llm.spans import LOWER, find_words, mix, span_hashes, text_slices, window_hashes, window_places
from kalam.llm.tables import join_on, read, saved, with_text_key

SHINGLE = 3
PERCENT = 85
BANDS, ROWS = 32, 8
SKETCH_WORDS = 16
MEETINGS, COMPARED = 4, 3
FEATURES = "n_shingles long, one long, two long, bands array<long>, sketch array<long>, parity array<long>"


def most_different(percent: int) -> int:
    """The most ones in the XOR of two sketches to look further.

    Samples of two texts differ as often as the texts do, and each difference flips two
    bits. More than five deviations above the mean have a chance below one in a million.
    """
    apart = 1 - percent / 100
    return 2 * math.ceil(BANDS * ROWS * apart + 5.2 * math.sqrt(BANDS * ROWS * apart * (1 - apart)))


def shingles(data: np.ndarray, text: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, text by text, and where each text's begin."""
    words = find_words(LOWER[data], text)
    hashes = span_hashes(LOWER[data], words.start, words.end)
    place, each = window_places(words.first, size)
    count = np.diff(words.first)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.ones(len(short), np.uint64)
    for i in range(size - 1):
        more = count[short] > i
        whole[more] = mix(whole[more] + mix(hashes[words.first[short[more]] + i]))
    values = np.concatenate((window_hashes(hashes, size)[place], whole))
    owner = np.concatenate((np.repeat(np.arange(len(count)), each), short))
    _, later = repeats_in_text(values, owner)
    values, owner = values[~later], owner[~later]
    order = np.argsort(owner, kind="stable")
    return values[order], np.searchsorted(owner[order], np.arange(len(count) + 1))


def set_features(column: pa.Array, shingle: int = SHINGLE) -> pa.Array:
    """Size, identity, band keys, odd sketch and parity of every text's set."""
    count, one, two, bands, sketches, parities = [], [], [], [], [], []
    for _, data, text in text_slices(column):
        values, first = shingles(data, text, shingle)
        size = np.diff(first)
        full = np.flatnonzero(size)
        begin = first[:-1][full]
        samples = np.zeros((len(size), BANDS * ROWS), np.uint64)
        total = np.zeros((2, len(size)), np.uint64)
        if len(full):
            for i in range(2):
                total[i, full] = np.add.reduceat(mix(values + np.uint64(i + 1)), begin)
            for i in range(BANDS * ROWS):
                factor = np.uint64(2 * (0x9E3779B97F4A7C15 * (i + 1) % (1 << 62)) + 1)
                turned = values * factor
                samples[full, i] = np.minimum.reduceat(turned ^ (turned >> np.uint64(29)), begin)
        keys = np.zeros((len(size), BANDS), np.uint64)
        for row in range(ROWS):
            keys = mix(keys + samples[:, row::ROWS] + np.arange(BANDS, dtype=np.uint64))
        bit = mix(samples + np.arange(BANDS * ROWS, dtype=np.uint64)) % np.uint64(64 * SKETCH_WORDS)
        sketch = np.zeros((len(size), SKETCH_WORDS), np.uint64)
        for i in range(BANDS * ROWS):
            np.bitwise_xor.at(sketch, (np.arange(len(size)), (bit[:, i] >> np.uint64(6)).astype(int)), np.uint64(1) << (bit[:, i] & np.uint64(63)))
        parity = np.zeros(len(size) * SKETCH_WORDS, np.uint64)
        turned = mix(values) % np.uint64(64 * SKETCH_WORDS)
        np.bitwise_xor.at(parity, np.repeat(np.arange(len(size)) * SKETCH_WORDS, size) + (turned >> np.uint64(6)).astype(int),
                          np.uint64(1) << (turned & np.uint64(63)))
        count.append(size)
        parities.append(parity)
        one.append(total[0])
        two.append(total[1])
        bands.append(keys)
        sketches.append(sketch)

    def longs(parts):
        return np.concatenate([np.zeros(0, np.uint64), *[x.reshape(-1) for x in parts]]).astype(np.uint64).view(np.int64)

    def lists(parts, width):
        flat = longs(parts)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, width), pa.int32()), pa.array(flat))
    return pa.StructArray.from_arrays(
        [pa.array(longs(count)), pa.array(longs(one)), pa.array(longs(two)), lists(bands, BANDS), lists(sketches, SKETCH_WORDS),
         lists(parities, SKETCH_WORDS)], names=["n_shingles", "one", "two", "bands", "sketch", "parity"])


def linked(left: pa.Array, right: pa.Array, percent: int = PERCENT, shingle: int = SHINGLE) -> np.ndarray:
    """Whether the full sets of two texts share ``percent`` of their union, row by row."""
    out = []
    for (_, a, a_text), (_, b, b_text) in zip(text_slices(left, 0), text_slices(right, 0)):
        one, two = shingles(a, a_text, shingle)[0], shingles(b, b_text, shingle)[0]
        both = len(np.intersect1d(one, two, assume_unique=True))
        out.append(100 * both >= percent * (len(one) + len(two) - both) > 0)
    return np.array(out, bool)


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int, shingle: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose texts are similar on their full sets."""
    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(linked(left, right, percent, shingle))

    rows = (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("class").alias("b"), F.col("text").alias("right")), "b"))
    return rows.select("a", "b", similar("left", "right").alias("similar")).filter("similar").select("a", "b")


def near_copy_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id`` for every row of ``docs``.

    Texts are linked if they share ``percent`` of their shingles of ``shingle`` words.
    """
    @F.arrow_udf(f"struct<{FEATURES}>")
    def features(texts: pa.Array) -> pa.Array:
        return set_features(texts, shingle)

    spark = docs.sparkSession
    same_set = ["n_shingles", "one", "two"]
    rows = saved(with_text_key(docs.select("doc_id", "text")).select("doc_id", "text_key", features("text").alias("f"))
                 .select("doc_id", "text_key", "f.*"), "copies-features")
    # A class is known by its smallest document.
    classes = saved(rows.filter("n_shingles > 0").groupBy(*same_set).agg(
        F.min(F.struct("doc_id", "text_key")).alias("least"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch"), F.min("parity").alias("parity"))
        .select(*same_set, F.col("least.doc_id").alias("class"), F.col("least.text_key").alias("text_key"), "bands", "sketch", "parity"), "copies-classes")
    bands = classes.select("class", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1").select("band")
    places = saved(bands.join(shared, "band").join(classes.select("class", "sketch", F.col("n_shingles").alias("size")), "class"), "copies-bands")
    links = spark.createDataFrame([], classes.select(F.col("class").alias("a"), F.col("class").alias("b")).schema)
    groups = links.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def confirm(pairs):
        """Compare the texts; only those of the pairs are moved."""
        wanted = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
        wanted = classes.select("class", "text_key").join(wanted, "class").withColumnRenamed("class", "doc_id")
        texts = (with_text_key(docs.select("doc_id", "text")).join(wanted, ["doc_id", "text_key"], "left_semi")
                 .select(F.col("doc_id").alias("class"), "text"))
        return saved(confirmed(pairs, texts, percent, shingle), "copies-links")

    def open_buckets():
        """Bands whose classes are in more than one component, with ``main``, the smallest."""
        member = (places.join(groups.withColumnRenamed("node", "class"), "class", "left")
                  .withColumn("component", F.coalesce("component", "class")))
        mixed = member.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("last")).filter("main < last")
        return saved(member.join(mixed.drop("last"), "band"), "copies-apart")

    def ones(x, y):
        return sum((F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(SKETCH_WORDS)), F.lit(0))

    different = ones("x", "y")
    # Sets of too different sizes can't be similar enough.
    possible = ((different <= most_different(percent)) & (100 * F.col("size") >= percent * F.col("its_size"))
                & (100 * F.col("its_size") >= percent * F.col("size")))
    tested, turn = links, 0
    while True:
        # Everyone meets a few others of the bucket, and the most similar are compared.
        order = Window.partitionBy("band").orderBy(F.xxhash64("class", F.lit(turn)))
        seen = F.struct(F.col("class").alias("b"), F.col("sketch").alias("y"), F.col("size").alias("its_size"), F.col("component").alias("other"))
        met = F.array(*[F.lead(seen, i).over(order) for i in range(1, MEETINGS + 1)])
        member = open_buckets()
        pairs = (member.withColumn("met", met)
                 .select(F.col("class").alias("a"), F.col("sketch").alias("x"), "size", "component", F.explode("met").alias("met"))
                 .select("a", "x", "size", "component", "met.*").filter("component <> other").filter(possible)
                 .select("a", "b", different.alias("different")).distinct())
        closest = F.row_number().over(Window.partitionBy("a").orderBy("different", "b"))
        pairs = saved(pairs.withColumn("place", closest).filter(F.col("place") <= COMPARED)
                      .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "copies-pairs")
        new = confirm(pairs)
        tested = tested.unionByName(pairs)
        found = new.count()
        if found:
            groups = saved(components(links.unionByName(new)), "copies-groups")
            # Stars say the same as the links they come from, in fewer steps.
            links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        if 20 * found <= pairs.count():
            break
        turn += 1

    member = open_buckets().join(classes.select("class", "parity"), "class")
    close = (100 + percent) * ones("v", "w") <= (100 - percent) * (F.col("size") + F.col("its_size"))
    # Whoever is still apart is compared with all similar ones of other components.
    apart = member.filter("component <> main").select("band", F.col("class").alias("p"), F.col("sketch").alias("x"), F.col("parity").alias("v"),
                                                         "size", F.col("component").alias("own"))
    rest = (apart.join(member.select("band", F.col("class").alias("q"), F.col("sketch").alias("y"), F.col("parity").alias("w"), F.col("size").alias("its_size"), "component"), "band")
            .filter((F.col("own") != F.col("component")) & possible & close)
            .select(F.greatest("p", "q").alias("a"), F.least("p", "q").alias("b")).distinct())
    rest = saved(rest.join(tested, ["a", "b"], "left_anti"), "copies-rest")
    if not rest.isEmpty():
        groups = saved(components(links.unionByName(confirm(rest))), "copies-groups")
    named = (classes.select(*same_set, "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
             .select(*same_set, F.coalesce("component", "class").alias("component_id")))
    return (rows.select("doc_id", "text_key", *same_set).join(named, same_set, "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def unique_documents(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near copies, with the columns of ``docs``."""
    row = ["doc_id", "text_key"]
    groups = near_copy_groups(docs, shingle, percent).groupBy(*row, "component_id").agg(F.count("*").alias("copies"))
    least = F.struct("text_key", "copies")
    kept = saved(groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.min(least).alias("least"))
                 .select("doc_id", "least.*"), "copies-kept")
    whole = with_text_key(docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    once = join_on(whole, kept.filter("copies = 1").drop("copies"), row)
    # Equal rows differ in nothing that tells which one to keep.
    again = join_on(whole, kept.filter("copies > 1").drop("copies"), row).dropDuplicates(row)
    return once.unionByName(again).select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every stored document."""
    groups = near_copy_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

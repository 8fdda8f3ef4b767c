"""Link documents whose shingle sets overlap by Jaccard similarity, through trees of group counts.

The shingles of a document are dealt to ``GROUPS`` groups by their hash; how many
each group holds is a point. Two documents share at most the sum of the smaller
counts. So the points are packed into an R-tree: a node knows the largest counts
below it, and where even these can't give enough shared shingles the search skips
everything beneath. The pairs that are left have to pass a finer test: each document
marks for ``MARKS`` small groups whether their number of shingles is odd. Every
difference in these marks takes a shingle that only one document has, so documents
with too many of them are not linked. What still remains is compared on full sets.

One tree over all documents would be too large for a task, so documents first
meet in buckets, without missing a link. If sets of at most ``a`` and ``b``
shingles are similar enough, they differ in few places. Dealt to more parts than that,
at least one part is equal in both. Every part's content is a key, and documents
that share a key share a bucket. How many parts there are depends on the size;
sizes are cut into classes that overlap, so that similar sizes share one.

Groups of copies may be huge, and their links are never all listed. Equal sets
are one class from the start. Each class is first linked to its closest other
and to the first in order. Then only those still apart are compared with everyone
in their buckets. Buckets are searched in tiles of bounded size.

Nulls and odd rows: a text without words has no shingles and is linked with
nothing. A text of one or two words is a single shingle. Rows that repeat an id
are told apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.components import components
from kalam.llm.groups import group_starts, whole_groups
from kalam.llm.near_copies import linked, shingles
from kalam.llm.spans import mix, text_slices
from kalam.llm.tables import join_on, read, saved, with_text_key

PERCENT = 90
GROUPS = 32
MARKS = 512
FAN = 8
TILE, BATCH, COMPARED_AT_ONCE = 2_000, 5_000, 100_000
SIZES = [1]
while SIZES[-1] < 1 << 40:
    SIZES.append(max(SIZES[-1] + 1, SIZES[-1] * 5 // 4))
SET = ["n_shingles", "one", "two"]


def part_keys(values: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets and the set that each belongs to.

    A set of a class is dealt to one part more than two linked sets of that class can
    differ in. Empty parts say little. Where there are some, the set is dealt in a
    second way too, and there empty parts count.
    """
    size = np.diff(first)
    bounds = np.array(SIZES)
    own = np.searchsorted(bounds, size, "right") - 1
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for level in (own, own - 1):
        largest = bounds[np.minimum(level + 1, len(bounds) - 1)] - 1
        differ = largest * (100 - percent) // percent
        chosen = np.flatnonzero((level >= 0) & (size > 0) & (differ > 0) & (percent * size <= 100 * largest))
        for seed in range(2):
            parts = np.zeros(len(size), np.int64)
            parts[chosen] = differ[chosen] + 1
            begin = np.cumsum(parts) - parts
            inside = np.repeat(parts > 0, size)
            of = np.repeat(np.arange(len(size)), size)[inside]
            mixed = mix(values[inside] + np.uint64(seed + 3))
            at = begin[of] + (mixed % parts[of].astype(np.uint64)).astype(np.int64)
            content = np.zeros(int(parts.sum()), np.uint64)
            np.add.at(content, at, mix(mixed))
            owner = np.repeat(np.arange(len(size)), parts)
            named = mix((level[owner] * 2 + seed).astype(np.uint64) + mix((np.arange(len(owner)) - begin[owner]).astype(np.uint64)))
            empty = np.bincount(at, minlength=len(content)) == 0
            kept = ~empty | (seed > 0)
            keys.append(mix(content + named)[kept])
            owners.append(owner[kept])
            chosen = np.unique(owner[empty])
    return np.concatenate(keys), np.concatenate(owners)


def odd_groups(values: np.ndarray, owner: np.ndarray, sets: int) -> np.ndarray:
    """One bit per small group and set: whether the set has an odd number of values in the group."""
    group, n = np.unique(owner * MARKS + (mix(values + np.uint64(5)) % np.uint64(MARKS)).astype(np.int64), return_counts=True)
    group = group[n % 2 == 1]
    bits = np.zeros(sets * MARKS // 64, np.uint64)
    np.add.at(bits, group // 64, np.uint64(1) << (group % 64).astype(np.uint64))
    return bits


def set_points(column: pa.Array, percent: int) -> pa.Array:
    """Size, identity, group counts, marks and bucket keys of every text's set."""
    out = []
    for _, data, text in text_slices(column):
        values, first = shingles(data, text)
        size = np.diff(first)
        owner = np.repeat(np.arange(len(size)), size)
        total = np.zeros((2, len(size)), np.uint64)
        for i in range(2):
            np.add.at(total[i], owner, mix(values + np.uint64(i + 1)))
        counts = np.bincount(owner * GROUPS + (mix(values) % np.uint64(GROUPS)).astype(np.int64), minlength=len(size) * GROUPS)
        keys, of = part_keys(values, first, percent)
        order = np.argsort(of, kind="stable")
        offsets = np.searchsorted(of[order], np.arange(len(size) + 1))
        out.append(pa.StructArray.from_arrays(
            [pa.array(size), *[pa.array(x.view(np.int64)) for x in total],
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(counts) + 1, GROUPS), pa.int32()), pa.array(counts.astype(np.int32))),
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(size) + 1) * (MARKS // 64), pa.int32()),
                                      pa.array(odd_groups(values, owner, len(size)).view(np.int64))),
             pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[order].view(np.int64)))],
            names=[*SET, "counts", "marks", "keys"]))
    return pa.chunked_array(out, POINT).combine_chunks()


POINT = pa.struct([(name, pa.int64()) for name in SET] + [("counts", pa.list_(pa.int32())), ("marks", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64()))])


class CountTrees:
    """One packed R-tree per group of points; ``levels`` go from the points to the roots."""

    def __init__(self, group: np.ndarray, counts: np.ndarray, size: np.ndarray, component: np.ndarray):
        # Close points share nodes: those of about one size, ordered by what half of the groups hold.
        self.order = np.lexsort((counts[:, ::2].sum(axis=1), np.log(size + 1) // 0.02, group))
        group, counts, size, component = (x[self.order] for x in (group, counts, size, component))
        self.levels = [(np.arange(len(group) + 1), counts, size, size, component, component)]
        while len(np.unique(group)) < len(group):
            new = np.append(True, group[1:] != group[:-1])
            begin = np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
            start = np.flatnonzero((np.arange(len(group)) - begin) % FAN == 0)
            group = group[start]
            _, counts, low, high, one, last = self.levels[-1]
            self.levels.append((np.append(start, len(low)), np.maximum.reduceat(counts, start), np.minimum.reduceat(low, start),
                                np.maximum.reduceat(high, start), np.minimum.reduceat(one, start), np.maximum.reduceat(last, start)))
        self.root = group

    def search(self, group: np.ndarray, counts: np.ndarray, size: np.ndarray, component: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Points of other components that may be linked: the asking row, the point, and the most they share."""
        node = np.searchsorted(self.root, group)
        asking = np.flatnonzero(self.root[np.minimum(node, len(self.root) - 1)] == group)
        node = node[asking]
        for depth in range(len(self.levels) - 1, -1, -1):
            start, most, low, high, one, last = self.levels[depth]
            shared = np.minimum(counts[asking], most[node]).sum(axis=1)
            keep = (((one[node] != component[asking]) | (last[node] != component[asking]))
                    & (percent * low[node] <= 100 * size[asking]) & (percent * size[asking] <= 100 * high[node])
                    & ((100 + percent) * shared >= percent * (size[asking] + low[node])))
            asking, node, shared = asking[keep], node[keep], shared[keep]
            if depth:
                each = start[node + 1] - start[node]
                parent = np.repeat(np.arange(len(node)), each)
                asking, node = asking[parent], np.arange(len(parent)) - np.repeat(np.cumsum(each) - each, each) + start[node][parent]
        return asking, self.order[node], shared


def candidates(table: pa.Table, keys: list[str], percent: int, nearest: bool) -> pa.RecordBatch:
    """Pairs of classes to compare in the groups of a sorted table: all, or two for every asking row."""
    group = np.cumsum(group_starts(table, keys))
    counts = table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    marks = table["marks"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, MARKS // 64)
    name, size, component = (table[column].to_numpy() for column in ("class", "n_shingles", "component"))
    asks = table["asks"].to_numpy()
    held, rows = np.flatnonzero(asks != 1), np.flatnonzero(asks != 0)
    pairs = [np.zeros((2, 0), np.int64)]
    if len(held):
        trees = CountTrees(group[held], counts[held], size[held], component[held])
        # In the worst case a row meets everyone in its group.
        met = np.cumsum(np.bincount(group[held], minlength=group[-1] + 1)[group[rows]])
        for part in np.split(rows, np.flatnonzero(np.diff(met // COMPARED_AT_ONCE)) + 1):
            asking, point, shared = trees.search(group[part], counts[part], size[part], component[part], percent)
            asking, point = part[asking], held[point]
            differ = np.bitwise_count(marks[asking] ^ marks[point]).sum(axis=1, dtype=np.int64)
            keep = (100 + percent) * differ <= (100 - percent) * (size[asking] + size[point])
            asking, point, shared = asking[keep], point[keep], shared[keep]
            if nearest:
                chosen = []
                for order in (np.lexsort((name[point], asking)), np.lexsort((name[point], size[point] - 2 * shared, asking))):
                    chosen.append(order[np.flatnonzero(np.diff(asking[order], prepend=-1))])
                asking, point = (x[np.concatenate(chosen)] for x in (asking, point))
            pairs.append(np.stack((name[asking], name[point])))
    both = np.concatenate(pairs, axis=1)
    return pa.record_batch({"a": pa.array(both.max(axis=0)), "b": pa.array(both.min(axis=0))})


def searched(rows: DataFrame, keys: list[str], percent: int, nearest: bool) -> DataFrame:
    """Distinct candidate pairs ``a, b`` within the groups of ``rows``.

    ``asks`` tells rows that look for others (1), are only found (0), or both (2).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys, BATCH):
            yield candidates(table, keys, percent, nearest)

    return (rows.select(*keys, "class", "n_shingles", "component", "asks", "counts", "marks").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(run, "a long, b long").distinct())


def tiles_of_rest(member: DataFrame, tile: int = TILE) -> tuple[DataFrame, list[str]]:
    """Everyone outside a bucket's first component beside all of the bucket, in groups of bounded size."""
    apart = F.col("component") != F.col("main")
    cut = member.groupBy("key").agg(F.ceil(F.count("*") / tile).alias("tiles"), F.ceil(F.count_if(apart) / tile).alias("asking_tiles"))
    member = member.join(cut, "key")

    def dealt(rows: DataFrame, asks: int, own: str, other: str) -> DataFrame:
        place = F.pmod(F.xxhash64("class"), F.col(own))
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        names = ("asking_tile", "tile") if asks else ("tile", "asking_tile")
        return rows.withColumn("asks", F.lit(asks)).withColumn(names[0], place).withColumn(names[1], every)
    return (dealt(member.filter(apart), 1, "asking_tiles", "tiles")
            .unionByName(dealt(member, 0, "tiles", "asking_tiles")), ["key", "tile", "asking_tile"])


def similar_groups(docs: DataFrame, percent: int = PERCENT, tile: int = TILE) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``; the component is the smallest id reachable by links."""
    @F.arrow_udf("struct<n_shingles long, one long, two long, counts array<int>, marks array<long>, keys array<long>>")
    def points(texts: pa.Array) -> pa.Array:
        return set_points(texts, percent)

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(linked(left, right, percent))

    spark = docs.sparkSession
    rows = saved(with_text_key(docs.select("doc_id", "text")).select("doc_id", "text_key", points("text").alias("p"))
                 .select("doc_id", "text_key", "p.*"), "join-points")
    classes = saved(rows.filter("n_shingles > 0").groupBy(*SET).agg(
        F.min("doc_id").alias("least"), F.min(F.struct("doc_id", "text_key")).alias("sample"), F.first("counts").alias("counts"),
        F.first("marks").alias("marks"), F.first("keys").alias("keys"))
        .withColumn("class", F.monotonically_increasing_id()), "join-classes")
    keyed = classes.select("class", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    places = saved(keyed.join(shared, "key").join(classes.select("class", "n_shingles", "counts", "marks"), "class"), "join-buckets")
    none = spark.createDataFrame([], "a long, b long")
    groups = none.select(F.col("a").alias("node"), F.col("b").alias("component"))

    def open_buckets() -> DataFrame:
        """Buckets whose classes are in more than one component, with ``main``, the smallest."""
        member = (places.join(groups.withColumnRenamed("node", "class"), "class", "left")
                  .withColumn("component", F.coalesce("component", "class")))
        mixed = member.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last")).filter("main < last")
        return member.join(mixed.drop("last"), "key")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs that are linked on their full sets; only their texts are moved."""
        wanted = pairs.select(F.col("a").alias("class")).unionByName(pairs.select(F.col("b").alias("class"))).distinct()
        wanted = classes.select("class", "sample.*").join(wanted, "class")
        texts = join_on(with_text_key(docs.select("doc_id", "text")), wanted, ["doc_id", "text_key"]).select("class", "text").dropDuplicates(["class"])
        both = (pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("left")), "a")
                .join(texts.select(F.col("class").alias("b"), F.col("text").alias("right")), "b"))
        return saved(both.select("a", "b", similar("left", "right").alias("similar")).filter("similar").select("a", "b"), "join-links")

    links = tested = none
    while True:
        near = open_buckets().withColumn("asks", F.lit(2)).withColumn("tile", F.pmod(F.xxhash64("class"), F.lit(1 << 20)))
        size = near.groupBy("key").agg(F.ceil(F.count("*") / tile).alias("tiles"))
        near = near.join(size, "key").withColumn("tile", F.pmod("tile", "tiles"))
        pairs = saved(searched(near, ["key", "tile"], percent, True).join(tested, ["a", "b"], "left_anti"), "join-pairs")
        new = confirmed(pairs)
        tested = tested.unionByName(pairs)
        found = new.count()
        if found:
            groups = saved(components(links.unionByName(new)), "join-groups")
            # Stars say the same as the links they come from, in fewer steps.
            links = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        if 20 * found <= pairs.count():
            break
    rest, keys = tiles_of_rest(open_buckets(), tile)
    rest = saved(searched(rest, keys, percent, False).join(tested, ["a", "b"], "left_anti"), "join-rest")
    if not rest.isEmpty():
        groups = saved(components(links.unionByName(confirmed(rest))), "join-groups")
    member = classes.select(*SET, "least", "class").join(groups.withColumnRenamed("node", "class"), "class", "left")
    smallest = member.filter("component is not null").groupBy("component").agg(F.min("least").alias("component_id"))
    named = member.join(smallest, "component", "left").select(*SET, F.coalesce("component_id", "least").alias("component_id"))
    return rows.select("doc_id", *SET).join(named, SET, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every stored document belongs to."""
    return similar_groups(read(spark, data_dir, "documents"))

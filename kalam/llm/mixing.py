"""Mix sources to target weights by pivotal dependent rounding.

Each source gets a share of the corpus' words by its weight, but never more
than three times its own. A document should then appear ``target / source
size`` times, which is rarely whole. Rounding every document on its own would
let the totals drift. Here the fractions of two documents are paired, and words
move between them at random, without changing their sum, until one document has
a whole number of copies; the other goes on to the next pair. Each source thus
misses its target by less than one document, and each document's expected
number of copies is exact.

The pairing runs in parallel over blocks of a source. A block leaves one
fractional document, and those meet in a tree of further blocks. Only ids and
sizes take part; no text is moved to decide the copies.

Nulls and odd rows: a null text has no words and is taken zero times; a null
source is a source of its own, the last in order. Rows that repeat an id are
rounded separately. An empty table gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.llm.tables import join_on, read, saved

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 100_000
FAN_IN = 1_000
GAP = r"[\x20\x09-\x0D]+"
ROUNDED = "doc_id long, source string, size long, spot long, block long, copies long, part double"


def word_count(text: str) -> Column:
    """Words of a text column; a null has none."""
    return F.when(F.col(text).isNull(), 0).otherwise(F.size(F.array_remove(F.split(text, GAP), ""))).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    The sources in code point order, null last, weigh ``weights`` in turn and
    share all words. No source gives more than ``most`` times its words; what
    it can't give is shared by the others.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_source = (by_source
                 .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
                 .withColumn("cap", F.col("source_size") * F.lit(float(most)))
                 .withColumn("full_at", F.col("cap") / F.col("weight")))
    # The common level of words per weight at which all words are shared, when
    # sources are filled up in the order in which they reach their cap.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = by_source.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def settle(parts: list[float], sizes: list[int], coins: list[float]) -> tuple[list[int], int, float]:
    """Round the fractions of documents in pairs, keeping the sum of words.

    Returns the rounded fractions (0 or 1), the one document left with a
    fraction (-1 if none) and that fraction.
    """
    out, held, part = [0] * len(parts), -1, 0.0
    for i, new in enumerate(parts):
        if held < 0:
            held, part = i, new
            continue
        a, b = sizes[held], sizes[i]
        to_held, to_new = min((1 - part) * a, new * b), min(part * a, (1 - new) * b)
        if coins[i] * (to_held + to_new) < to_new:
            if (1 - part) * a <= new * b:
                out[held], held, part = 1, i, new - to_held / b
            else:
                out[i], part = 0, part + to_held / a
        elif part * a <= (1 - new) * b:
            out[held], held, part = 0, i, new + to_new / b
        else:
            out[i], part = 1, part - to_new / a
        if not 1e-12 < part < 1 - 1e-12:
            out[held], held = round(part), -1
    return out, held, part


def _settle_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("spot", "ascending"), ("size", "ascending")])
    coins = [(spot % (1 << 53)) / (1 << 53) for spot in rows["coin"].to_pylist()]
    ones, left, part = settle(rows["part"].to_pylist(), rows["size"].to_pylist(), coins)
    copies = pa.array([c + one for c, one in zip(rows["copies"].to_pylist(), ones)], pa.int64())
    rest = pa.array([part if i == left else None for i in range(len(ones))], pa.float64())
    rows = rows.set_column(rows.schema.get_field_index("copies"), "copies", copies)
    rows = rows.set_column(rows.schema.get_field_index("part"), "part", rest)
    return rows.select(["doc_id", "source", "size", "spot", "block", "copies", "part"])


def copy_counts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, source, size, source_size, target, copies``, one row per
    row of ``docs``.
    """
    sizes = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    targets = saved(source_targets(sizes, weights, most), "mix-targets")
    blocks = sizes.count() // BLOCK_ROWS + 1
    spot = F.xxhash64("doc_id", "size", F.lit(seed))
    times = F.coalesce(F.round(F.col("target") / F.nullif("source_size", F.lit(0)), 12), F.lit(0.0))
    rows = (join_on(sizes, targets, ["source"])
            .withColumn("spot", spot).withColumn("block", F.pmod(spot, F.lit(blocks)))
            .withColumn("copies", F.when(F.col("size") > 0, F.floor(times)).otherwise(0))
            .withColumn("part", F.when(F.col("size") > 0, times - F.floor(times)).otherwise(0.0)))
    names = ["doc_id", "source", "size", "spot", "block", "copies", "part"]
    done = [rows.filter("part = 0").select(names)]
    open_rows = rows.filter("part > 0")
    level = 0
    while True:
        settled = saved(open_rows.withColumn("coin", F.xxhash64("spot", F.lit(level)))
                        .select(*names, "coin").groupBy("source", "block")
                        .applyInArrow(_settle_block, ROUNDED), "mix-rounded")
        done.append(settled.filter("part is null"))
        open_rows = settled.filter("part is not null")
        if blocks == 1:
            break
        blocks = (blocks - 1) // FAN_IN + 1
        open_rows = open_rows.withColumn("block", F.pmod("block", F.lit(blocks)))
        level += 1
    # One document of each source may be left; it is taken once more by chance.
    chance = F.pmod(F.xxhash64("spot", F.lit("last")), F.lit(1 << 30)) / float(1 << 30)
    done.append(open_rows.withColumn("copies", F.col("copies") + (chance < F.col("part")).cast("long")))
    counts = done[0].select(names)
    for more in done[1:]:
        counts = counts.unionByName(more.select(names))
    return (join_on(counts, targets, ["source"])
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                    seed: int = 0) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with the columns of ``docs``."""
    key = ["doc_id", "source", "size"]
    turns = Window.partitionBy(*[f"mix_{name}" for name in key])
    counts = (copy_counts(docs, weights, most, seed)
              .select(*[F.col(name).alias(f"mix_{name}") for name in key], F.col("copies").alias("mix_copies"))
              .withColumn("mix_turn", F.row_number().over(turns.orderBy(F.desc("mix_copies"))))
              .filter("mix_copies > 0"))
    # Rows of equal id, source and size are interchangeable; they are told apart by their turn.
    rows = (docs.withColumns({"mix_doc_id": F.col("doc_id"), "mix_source": F.col("source"), "mix_size": word_count("text")})
            .withColumn("mix_turn", F.row_number().over(turns.orderBy(F.xxhash64("text")))))
    return (join_on(rows, counts, ["mix_doc_id", "mix_source", "mix_size", "mix_turn"])
            .withColumn("mix_copy", F.explode(F.array_repeat(F.lit(0), F.col("mix_copies").cast("int"))))
            .select([F.col(f"`{c}`") for c in docs.columns]))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from every stored document."""
    return copy_counts(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

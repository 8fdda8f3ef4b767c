"""Rearrange documents so that a model learns to fill in a missing middle.

A document is cut at two places between its units (a word with the white space
before it) into prefix, middle and suffix. Marks name the parts, and the middle
comes last: a model that reads the text learns to write what lies between two
given parts. The rest of the documents stays as it is.

Where a unit ends is found without listing all units. The texts of a batch are
seen as blocks of ``BLOCK`` bytes; a Fenwick tree over them holds how many units
end and how many code points start in each. A descent by halving steps finds
the block of a cut, and only this block is searched.

Draws depend on the seed and the id alone, so a repeated run gives the same
texts. Nulls and odd rows: a null text counts as empty, and an empty text or one
that holds a mark stays plain. A null id draws as an empty one; rows that repeat
an id share their draws.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.spans import SPACE, text_slices
from kalam.llm.tables import read

BLOCK = 64
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"


class BlockCounts:
    """Ends of units and starts of code points in ``data``, counted by block in a Fenwick tree."""

    def __init__(self, data: np.ndarray, text: np.ndarray):
        blocks = len(data) // BLOCK + 1
        self.marks = np.zeros((2, blocks * BLOCK), bool)
        ends, points = self.marks[:, :len(data)]
        inside = ~SPACE[data]
        ends[:-1] = inside[:-1] & ~inside[1:]
        ends[text[1:][np.diff(text) > 0] - 1] = True
        points[:] = data & 0xC0 != 0x80
        self.tree = np.zeros((2, blocks + 1), np.int64)
        self.tree[:, 1:] = self.marks.reshape(2, blocks, BLOCK).sum(axis=2)
        step = 1
        while 2 * step <= blocks:
            self.tree[:, 2 * step::2 * step] += self.tree[:, step:blocks + 1 - step:2 * step]
            step *= 2
        self.highest = step

    def _block(self, block: np.ndarray) -> np.ndarray:
        return self.marks.reshape(2, -1, BLOCK)[:, block]

    def before(self, place: np.ndarray) -> np.ndarray:
        """Units ended and code points started before byte ``place``."""
        block = place // BLOCK
        total = (self._block(block) & (np.arange(BLOCK) < (place % BLOCK)[:, None])).sum(axis=2)
        while block.any():
            total += self.tree[:, block]
            block = block & (block - 1)
        return total

    def points_until(self, unit: np.ndarray) -> np.ndarray:
        """Code points up to the end of the ``unit``-th unit of all texts, from 1; 0 gives 0."""
        block, left, points = np.zeros_like(unit), unit.copy(), np.zeros_like(unit)
        step = self.highest
        while step:
            further = np.minimum(block + step, self.tree.shape[1] - 1)
            ends, starts = self.tree[:, further]
            go = (block + step == further) & (ends < left)
            block, left, points = np.where(go, further, block), left - ends * go, points + starts * go
            step //= 2
        ends, starts = self._block(block)
        at = np.argmax(np.cumsum(ends, axis=1, dtype=np.uint8) == left[:, None], axis=1)
        return np.where(unit > 0, points + (starts & (np.arange(BLOCK) <= at[:, None])).sum(axis=1), 0)


def cut_places(column: pa.Array, one: np.ndarray, two: np.ndarray) -> pa.Array:
    """Units of every text, and the code points of its prefix and middle as two draws cut it."""
    parts = [np.zeros((3, 0), np.int64)]
    for low, data, text in text_slices(column):
        if not len(data):
            parts.append(np.zeros((3, len(text) - 1), np.int64))
            continue
        counts = BlockCounts(data, text)
        units, points = counts.before(text)
        n = np.diff(units)
        draws = np.stack([draw[low:low + len(n)] % (n + 1) for draw in (one, two)])
        first = counts.points_until(units[:-1] + draws.min(axis=0))
        second = counts.points_until(units[:-1] + draws.max(axis=0))
        parts.append(np.stack([n, first - points[:-1], second - first]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=["n", "prefix", "middle"])


def infilled(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``percent`` of the documents are rearranged, ``suffix_first`` percent of these
    as ``spm`` (suffix, prefix, middle) and the others as ``psm``. ``n`` counts units.
    """
    @F.arrow_udf("struct<n long, prefix long, middle long>")
    def places(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
        return cut_places(texts, one.to_numpy(zero_copy_only=False), two.to_numpy(zero_copy_only=False))

    def draw(i: int) -> Column:
        return F.conv(F.substring("_digest", 8 * i + 1, 8), 16, 10).cast("long")

    text, marked = F.coalesce("text", F.lit("")), F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.col("text").contains(mark)
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = docs.select("doc_id", text.alias("text"), F.sha2(key, 256).alias("_digest"))
    cut = drawn.select("doc_id", "text", places("text", draw(0), draw(1)).alias("cut"),
                       F.when((F.col("text") == "") | marked | (draw(2) % 100 >= percent), "plain")
                       .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"))
    first, second = F.col("cut.prefix").cast("int"), F.col("cut.middle").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second)
    suffix = F.substring("text", first + second + 1, F.length("text"))
    arranged = (F.when(F.col("form") == "plain", F.col("text"))
                .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
                .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    moved = F.col("form") != "plain"
    return cut.select("doc_id", "cut.n", "form", F.when(moved, F.col("cut.prefix")).alias("prefix_chars"),
                      F.when(moved, F.col("cut.middle")).alias("middle_chars"), arranged.alias("output"))


def restored(form: Column, output: Column) -> Column:
    """The text that ``infilled`` arranged as ``output``."""
    part = F.split(output, ANY_MARK, -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every stored document is rearranged, with digests of the new and of the restored text."""
    rows = infilled(read(spark, data_dir, "documents"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))

"""Group spelling variants: which words are one edit away from a far more frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced
code point. A sorted word list shows prefixes that words share, so the edit
matrix of a looked-up word against the list is computed once per shared prefix:
where the next word starts with the same letters as the last, its rows go on
from there. Only the band of three cells around the diagonal matters, and once
all of them exceed one edit, the whole range of words with this prefix is skipped.
This is done for many looked-up words at a time.

No task sees the whole vocabulary. Near words agree outside the edited place.
So words of (nearly) equal length are grouped by what stands before and behind a
window of places, first the two halves of the word. Groups that are too large are
split by halving their window. In a window of one place all letters but two are
given, so a group's size is bounded by the alphabet.

Nulls and odd rows: null words are ignored; of repeated words all occurrences count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalam.llm.groups import group_starts, whole_groups
from kalam.llm.tables import saved

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_SIZE, LEAST_COUNT = 6, 5
# A word counts as another's variant if that one is this many times as frequent.
RATIO = 5
GROUP_WORDS, LOOKED_UP = 20_000, 4_000
FAR = 2
GROUP = ["shorter", "low", "high", "left", "right"]


def document_words(docs: DataFrame, least: int = LEAST_SIZE) -> DataFrame:
    """``doc_id, word`` for every run of at least ``least`` letters, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def shared_prefixes(codes: np.ndarray, at: np.ndarray, size: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How many code points each word shares with the one before; -1 where a group begins."""
    shared = np.where(new, -1, 0)
    rows = np.flatnonzero(~new)
    depth = 0
    while len(rows):
        rows = rows[(size[rows] > depth) & (size[rows - 1] > depth)]
        rows = rows[codes[at[rows] + depth] == codes[at[rows - 1] + depth]]
        shared[rows] += 1
        depth += 1
    return shared


def near_places(codes: np.ndarray, at: np.ndarray, size: np.ndarray, shared: np.ndarray, wanted: np.ndarray,
                end: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a ``wanted`` word and a word of its group that is one edit away, first before ``high``.

    A state is a looked-up word, the range ``first`` to ``last`` of list words that share
    ``depth`` code points, and the matrix row of that prefix: the cells left of, on
    and right of the diagonal.
    """
    begin = np.maximum.accumulate(np.where(shared < 0, np.arange(len(size)), 0))
    word, first, last = wanted, begin[wanted], end[wanted]
    row = np.tile(np.array([FAR, 0, 1], np.int8), (len(word), 1))
    alive, found, depth = np.arange(len(size)), [], 0
    while len(word):
        # The first word of a range may end with the prefix.
        ended = size[first] == depth
        off = size[word] - depth
        hit = np.flatnonzero(ended & (np.abs(off) <= 1))
        hit = hit[row[hit, off[hit] + 1] == 1]
        found.append((word[hit], first[hit]))
        alive = alive[size[alive] > depth]
        starts = alive[shared[alive] <= depth]
        low, up = np.searchsorted(starts, first), np.searchsorted(starts, last)
        each = up - low
        parent = np.repeat(np.arange(len(word)), each)
        child = np.arange(len(parent)) - np.repeat(np.cumsum(each) - each, each) + low[parent]
        following = np.append(starts[1:], len(size))
        word, first, last, before = word[parent], starts[child], np.minimum(following[child], last[parent]), row[parent]
        letter = codes[at[first] + depth]
        depth += 1
        row = np.full((len(word), 3), FAR, np.int8)
        for cell in range(3):
            place = depth + cell - 1
            inside = place <= size[word]
            same = (codes[at[word] + np.clip(place - 1, 0, size[word] - 1)] == letter) & (place > 0)
            best = before[:, cell] + ~same
            if cell < 2:
                best = np.minimum(best, before[:, cell + 1] + 1)
            if cell:
                best = np.minimum(best, row[:, cell - 1] + 1)
            row[:, cell] = np.where(inside, np.minimum(best, FAR), FAR)
        keep = (row.min(axis=1) < FAR) & ((row[:, 1] > 0) | (depth < high[word]))
        word, first, last, row = word[keep], first[keep], last[keep], row[keep]
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (wanted, wanted)


def near_in_groups(table: pa.Table) -> pa.RecordBatch:
    """Near words within the groups of a table sorted by group and word."""
    new = group_starts(table, GROUP)
    codes = np.frombuffer("".join(table["word"].to_pylist()).encode("utf-32-le"), np.uint32)
    size, shorter, high = (table[name].to_numpy() for name in ("size", "shorter", "high"))
    at = np.cumsum(size) - size
    shared = shared_prefixes(codes, at, size, new)
    edges = np.append(np.flatnonzero(new), len(size))
    end = np.repeat(edges[1:], np.diff(edges))
    wanted = np.flatnonzero(size == shorter)
    pairs = [near_places(codes, at, size, shared, wanted[low:low + LOOKED_UP], end, high) for low in range(0, len(wanted), LOOKED_UP)]
    one, two = (np.concatenate([np.zeros(0, int), *[pair[i] for pair in pairs]]) for i in range(2))
    # Words of equal length look each other up; a longer one is only found.
    longer = size[two] > size[one]
    one, two = np.concatenate((one, two[longer])), np.concatenate((two, one[longer]))
    names = table["word"].combine_chunks()
    return pa.record_batch({"word": names.take(pa.array(one)), "near": names.take(pa.array(two)),
                            "near_n": table["n"].combine_chunks().take(pa.array(two))})


def _in_windows(rows: DataFrame, windows: Column) -> DataFrame:
    """Rows once per window, with what stands before and behind it."""
    behind = F.greatest(F.col("shorter") - F.col("high"), F.lit(0))
    return (rows.select("word", "n", "size", "shorter", F.explode(windows).alias("window")).select("word", "n", "size", "shorter", "window.*")
            .withColumn("left", F.substring("word", F.lit(1), F.col("low")))
            .withColumn("right", F.substring("word", F.col("size") - behind + 1, behind)))


def _windows(*edges: Column) -> Column:
    return F.array(*[F.struct(low.cast("int").alias("low"), high.cast("int").alias("high")) for low, high in zip(edges, edges[1:])])


def grouped_words(words: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """``words`` (``word, n``) in groups of at most ``most``, so that near words share exactly one."""
    sized = words.withColumn("size", F.length("word"))
    rows = sized.select("*", F.explode(F.array("size", F.col("size") - 1)).alias("shorter"))
    past = F.col("shorter") + 1
    rows, done = _in_windows(rows, _windows(F.lit(0), F.floor(past / 2), past)), None
    while True:
        large = saved(rows.groupBy(*GROUP).count().filter((F.col("count") > most) & (F.col("high") - F.col("low") > 1)).drop("count"), "large-groups")
        if large.isEmpty():
            return done.unionByName(rows) if done else rows
        small = rows.join(large, GROUP, "left_anti").select(rows.columns)
        done = done.unionByName(small) if done else small
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        rows = saved(_in_windows(rows.join(large, GROUP, "left_semi"), _windows(F.col("low"), middle, F.col("high"))), "split-groups")


def near_words(words: DataFrame, most: int = GROUP_WORDS) -> DataFrame:
    """``word, near, near_n`` for all near pairs of the distinct ``words`` (``word, n``), in both directions."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP, LOOKED_UP):
            yield near_in_groups(table)

    return (grouped_words(words, most).repartition(*GROUP).sortWithinPartitions(*GROUP, "word")
            .mapInArrow(search, "word string, near string, near_n long"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each ``word`` (``word, form``).

    Every round doubles the steps taken. A form is ``RATIO`` times as frequent as its
    word, so chains are short.
    """
    ends = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if ends.join(further, "root", "left_semi").isEmpty():
            return ends
        ends = saved(ends.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(words: DataFrame, least_size: int = LEAST_SIZE, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the frequent words among the occurrences ``word``.

    ``form`` is the most frequent near word, if it is frequent enough to be what was
    meant, and ``root`` the last form reached from there.
    """
    counted = saved(words.filter(F.length("word") >= least_size).groupBy("word").agg(F.count("*").alias("n"))
                    .filter(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.order") >= RATIO * F.col("n")
    rows = saved(counted.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.order")).alias("form_n")), "variants")
    return (rows.join(roots(rows.filter("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

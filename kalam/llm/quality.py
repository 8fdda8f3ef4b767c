"""Quality rules with robust outlier tests per language and source.

Two fixed rules reject very short and very repetitive texts. The rest is judged
against its peers: the documents of one language and source form a cloud of
statistics, and a document far outside it goes. A plain mean and covariance
would be drawn towards the junk they should expose, so each group is described
by its minimum covariance determinant: the three quarters of its documents that
lie closest together. These are found by concentration steps, each one pass
over the table of statistics that only moves sums per group and distance class.
So no group has to fit into a task, and all documents count.

Rates of short texts vary by chance alone. They are therefore drawn towards the
group's overall rate by as many words as ``PRIOR_WORDS``, and spreads are never
taken as smaller than ``LEAST_SPREAD``: clean groups with hardly any spread
would otherwise reject ordinary texts.

Nulls and odd rows: a null text has no words and fails; a null language or
source is a group of its own. Groups with fewer than ``LEAST_GROUP`` documents
are too small to describe themselves. Their documents are judged against all of
their language or, where that is small too, against all documents. Rows that
repeat an id are judged separately.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.llm.spans import SPACE, find_words, mix, span_hashes, text_slices, window_hashes, window_places
from kalam.llm.tables import join_on, read, saved

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GROUP = ["lang", "source"]
# Whom documents are judged against: their group (level 0), language (1) or all (2).
POOL = ["level", "pool_lang", "pool_source"]
WINDOW = 5
PRIOR_WORDS = 50
LEAST_GROUP = 50
LEAST_SPREAD = 0.1
CORE = 0.75
STEPS = 12
# Quantiles of the chi-square distribution with four degrees of freedom: the
# core's edge (0.75), and the distance beyond which a document goes (1 - 1e-9).
CORE_EDGE = 5.385
CUTOFF = 47.3
DISTANCE_CLASSES = 64

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
NEWLINE = np.zeros(256, bool)
NEWLINE[0x0A] = True


def repeats_in_text(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur again in the same text, and which of them aren't the first."""
    key = mix(values ^ mix(owner.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    equal = key[order][1:] == key[order][:-1]
    later = np.zeros(len(key), bool)
    later[order[1:]] = equal
    twice = later.copy()
    twice[order[:-1]] |= equal
    return twice, later


def text_statistics(column: pa.Array) -> pa.Array:
    """The counts named in ``STATISTICS`` for every text."""
    parts = [np.zeros((5, 0), np.int64)]
    for _, data, text in text_slices(column):
        def per_text(flags):
            return np.diff(np.concatenate(([0], np.cumsum(flags)))[text])
        words = find_words(data, text)
        n_words = np.diff(words.first)
        owner = np.arange(len(n_words))
        gap = SPACE[data]
        lines = find_words(data, text, NEWLINE)
        filled = np.concatenate(([0], np.cumsum(~gap)))
        filled = filled[lines.end] > filled[lines.start]
        start, end = lines.start[filled], lines.end[filled]
        line_owner = np.repeat(owner, np.diff(lines.first))[filled]
        _, again = repeats_in_text(span_hashes(data, start, end), line_owner)
        place, each = window_places(words.first, WINDOW)
        windows = window_hashes(span_hashes(data, words.start, words.end), WINDOW)[place]
        twice, _ = repeats_in_text(windows, np.repeat(owner, each))
        edge = np.zeros(len(words.start) + 1, np.int64)
        np.add.at(edge, place[twice], 1)
        np.add.at(edge, place[twice] + WINDOW, -1)
        covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
        parts.append(np.stack([n_words, per_text(~gap & (data & 0xC0 != 0x80)), per_text(SYMBOL[data]),
                               np.bincount(line_owner[again], minlength=len(n_words)),
                               np.diff(covered[words.first])]).astype(np.int64))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(parts, axis=1)], names=STATISTICS)


def statistics_of(text: str) -> Column:
    schema = ", ".join(f"{name} long" for name in STATISTICS)

    @F.arrow_udf(f"struct<{schema}>")
    def counts(texts: pa.Array) -> pa.Array:
        return text_statistics(texts)

    return counts(F.col(text))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def features() -> Column:
    """The statistics as a vector; needs the group's rates beside them."""
    size = F.col("n_words") + PRIOR_WORDS

    def rate(name):
        return (F.col(name) + PRIOR_WORDS * F.col(f"rate_{name}")) / size
    return F.array(4 * F.log(rate("word_chars")), 4 * F.log1p(rate("n_symbols")),
                   F.log1p(3 * rate("n_dup_lines")), F.log1p(3 * rate("n_repeat_words")))


def distance() -> Column:
    """The squared Mahalanobis distance of ``x`` by the group's ``center`` and ``inverse``."""
    delta = [F.col("x")[i] - F.col("center")[i] for i in range(4)]
    return sum((F.col("inverse")[4 * i + j] * delta[i] * delta[j] for i in range(4) for j in range(4)), F.lit(0.0))


def pool_at(level: Column) -> list[Column]:
    """The columns ``POOL`` of a row's pool at a level."""
    return [level.alias("level"), F.when(level < 2, F.col("lang")).alias("pool_lang"), F.when(level < 1, F.col("source")).alias("pool_source")]


def _concentrate(classes: pa.Table) -> pa.Table:
    """Mean and inverse covariance of a pool's core, from sums by distance class."""
    classes = classes.sort_by("class")
    count = np.array(classes["n"], dtype=float)
    total, sums = count.sum(), np.array(classes["sums"].to_pylist(), dtype=float)
    most = int(np.searchsorted(np.cumsum(count), CORE * total)) + 1
    n, moments = count[:most].sum(), sums[:most].sum(axis=0) / count[:most].sum()
    center = moments[:4]
    cover = moments[4:].reshape(4, 4) - np.outer(center, center)
    # The core is narrower than the whole; for normal data this factor makes up for it.
    edge = CORE_EDGE / 2
    kept = n / total
    factor = kept / (1 - math.exp(-edge) * (1 + edge + edge * edge / 2)) if kept < 0.999 else 1.0
    cover = cover * max(factor, 1.0) + np.eye(4) * LEAST_SPREAD ** 2
    size = float(np.linalg.slogdet(cover)[1])
    return pa.table({name: classes[name][:1] for name in POOL} | {
        "center": [[float(f"{v:.9g}") for v in center]],
        "inverse": [[float(f"{v:.9g}") for v in np.linalg.inv(cover).reshape(-1)]], "spread": [size]})


def pool_estimates(rows: DataFrame) -> DataFrame:
    """Center and inverse covariance per pool; ``rows`` has the vectors ``x``."""
    start = (rows.groupBy(*POOL).agg(*[F.percentile_approx(F.col("x")[i], 0.5, 1000).alias(f"m{i}") for i in range(4)])
             .select(*POOL, F.array(*[f"m{i}" for i in range(4)]).alias("center"),
                     F.array(*[F.lit(float(i == j) / LEAST_SPREAD ** 2) for i in range(4) for j in range(4)]).alias("inverse"),
                     F.lit(float("inf")).alias("spread")))
    estimates = saved(start, "quality-start")
    products = [F.sum(F.col("x")[i]) for i in range(4)] + [F.sum(F.col("x")[i] * F.col("x")[j])
                                                          for i in range(4) for j in range(4)]
    schema = "level int, pool_lang string, pool_source string, center array<double>, inverse array<double>, spread double"
    last = None
    for _ in range(STEPS):
        classes = (join_on(rows, estimates, POOL)
                   .withColumn("class", F.floor(DISTANCE_CLASSES * F.log1p(distance())))
                   .groupBy(*POOL, "class").agg(F.count("*").alias("n"), F.array(*products).alias("sums")))
        estimates = saved(classes.groupBy(*POOL).applyInArrow(_concentrate, schema), "quality-step")
        spread = estimates.agg(F.sum("spread")).first()[0]
        if last is not None and spread is not None and abs(spread - last) < 1e-3:
            break
        last = spread
    return estimates


def group_model(counts: DataFrame) -> DataFrame:
    """All that a verdict needs per language and source: rates, center and inverse covariance."""
    good = ~base_failed()
    groups = saved(counts.groupBy(*GROUP).agg(
        F.count(F.when(good, 1)).alias("n"), *[F.sum(F.when(good, F.col(name)).otherwise(0)).alias(name) for name in STATISTICS]), "quality-groups")
    languages = groups.groupBy("lang").agg(F.sum("n").alias("n_lang"))
    level = F.when(F.col("n") >= LEAST_GROUP, 0).when(F.col("n_lang") >= LEAST_GROUP, 1).otherwise(2)
    judged = saved(join_on(groups, languages, ["lang"]).select(*GROUP, *pool_at(level)), "quality-pools")

    def at_all_levels(rows):
        every = rows.withColumn("at", F.explode(F.array(*map(F.lit, range(3)))))
        return every.select(*rows.columns, *pool_at(F.col("at")))
    rates = saved(join_on(at_all_levels(groups), judged.select(*POOL).distinct(), POOL).groupBy(*POOL).agg(
        F.sum("n").alias("n"), *[(F.sum(name) / F.sum("n_words")).alias(f"rate_{name}") for name in STATISTICS[1:]])
        .filter("n > 0").drop("n"), "quality-rates")
    rows = join_on(at_all_levels(counts.filter(good)), rates, POOL).select(*POOL, features().alias("x"))
    pools = join_on(rates, pool_estimates(rows).drop("spread"), POOL)
    return join_on(judged, pools, POOL).drop(*POOL)


def verdicts(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``distance`` (null if no document passes the fixed rules) and ``kept``."""
    return (join_on(counts, model, GROUP, "left")
            .withColumn("x", features()).withColumn("distance", distance())
            .withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF))
            .drop("x", *model.columns[2:]))


def document_counts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *GROUP, statistics_of("text").alias("s")).select("doc_id", *GROUP, "s.*")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``.

    The statistics are computed a second time beside the texts, so the texts
    are never shuffled.
    """
    model = saved(group_model(saved(document_counts(docs), "quality-counts")), "quality-model")
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *GROUP,
                        statistics_of("text").alias("s")).select("row", *GROUP, "s.*")
    return verdicts(inner, model).filter("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every stored document."""
    counts = saved(document_counts(read(spark, data_dir, "documents")), "quality-counts")
    return verdicts(counts, saved(group_model(counts), "quality-model")).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance", *GROUP)

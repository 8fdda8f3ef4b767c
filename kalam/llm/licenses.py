"""Find license notices by diagonal voting.

A notice is recognised by runs of words it shares with a template. Every run of
two words of every document is looked up among the templates' runs. A match
lies on a diagonal: the word's place in the document minus its place in the
template. The words of one copied notice all vote for the same diagonal, and an
inserted or missing word only shifts it a little. So votes are counted per
document, template and diagonal, neighbouring diagonals are merged, and a span
whose matches cover enough of the template counts as the notice.

All steps are DataFrame functions. The lookup table holds the fixed templates
and is broadcast; votes are counted before they are shuffled.

Nulls and odd rows: a null or empty text has no words, places or labels. Rows
that repeat an id are scanned separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalam.llm.tables import join_on, read, with_text_key

# Phrases that count wherever their words stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening or typical lines and short forms of common notices, by label.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2 0", "under the apache license 2 0", "apache license version 2 0"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy of this software",
            "under the mit license", "under the terms of the mit license"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted",
            "under the bsd license", "under the bsd 2 clause license", "under the bsd 3 clause license"],
    "mpl-2.0": ["subject to the terms of the mozilla public license v 2 0", "mozilla public license version 2 0", "mozilla public license 2 0"],
    "gpl-3.0": ["gnu general public license version 3", "gnu general public license v3", "gnu gpl version 3", "gnu gpl v3"],
    "gpl-2.0": ["gnu general public license version 2", "gnu general public license v2", "gnu gpl version 2", "gnu gpl v2"],
    "lgpl": ["gnu lesser general public license"],
    "agpl": ["gnu affero general public license"],
    "cc-by-4.0": ["licensed under cc by 4 0", "creative commons attribution 4 0"],
    "cc-by-sa-4.0": ["licensed under cc by sa 4 0", "creative commons attribution sharealike 4 0"],
    "cc-by-nc-4.0": ["licensed under cc by nc 4 0", "creative commons attribution noncommercial 4 0"],
    "cc-by-nd-4.0": ["licensed under cc by nd 4 0", "creative commons attribution noderivatives 4 0"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose", "under the isc license"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "under the unlicense"],
}
# Headers that differ from those of other licenses or versions only in their
# first or last run, so these two must be there.
HEADERS = {f"gpl-{version}.0": [f"{name} general public license as published by the free software foundation {word}version {version}"
                                for name in ("gnu", "the") for word in ("either ", "")] for version in (2, 3)}
GRAM = 2
DRIFT = 2
LEAST_COVER = 0.85
# What separates words: all of ASCII but digits and letters.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text, in their own case."""
    return F.coalesce(F.array_remove(F.split(text, GAP), ""), F.array().cast("array<string>"))


def template_grams(spark: SparkSession) -> DataFrame:
    """Every run of two words of the templates: ``gram, one, two, template, at, full, must, label, base``."""
    rows = []
    for kind, texts in (("phrase", {label: [phrase] for phrase, label in PHRASES.items()}), ("notice", TEMPLATES), ("header", HEADERS)):
        for label, text in ((label, text) for label, several in texts.items() for text in several):
            words = text.split()
            last = len(words) - 2
            must = 1 | 1 << last if kind == "header" else 0
            rows += [(one, two, f"{kind} {label} {text}", at, (2 << last) - 1, must, label, kind == "phrase")
                     for at, (one, two) in enumerate(zip(words, words[1:]))]
    table = spark.createDataFrame(rows, "one string, two string, template string, at int, full long, must long, label string, base boolean")
    return table.withColumn("gram", F.xxhash64("one", "two"))


def notices(docs: DataFrame) -> DataFrame:
    """The spans that match a phrase or template.

    Returns ``doc_id, text_key, label, base, first_word, whole, cover``; ``cover`` is
    the share of the template's runs that the span has, and ``whole`` says whether
    those that must be there are.
    """
    row = ["doc_id", "text_key"]
    words = with_text_key(docs.select("doc_id", "text")).select(*row, words_of(F.col("text")).alias("words"))
    pairs = F.arrays_zip(F.col("words").alias("first"), F.slice("words", F.lit(2), F.greatest(F.size("words") - 1, F.lit(0))).alias("second"))
    runs = (words.select(*row, F.posexplode(pairs).alias("place", "run")).select(*row, "place", "run.*")
            .withColumn("gram", F.xxhash64(F.lower("first"), F.lower("second"))))
    grams = F.broadcast(template_grams(docs.sparkSession))
    # The hash finds a candidate by any lower case; only A to Z may differ in
    # case. The words are compared within one expression of both sides, so that
    # Spark joins on the hash alone and compares only what it finds.
    found = F.translate(F.concat(F.lit(" "), "first", F.lit(" "), "second", F.lit(" ")), UPPER, LOWER)
    match = (runs["gram"] == grams["gram"]) & (F.instr(F.concat(F.lit(" "), "one", F.lit(" "), "two", F.lit(" ")), found) == 1)
    diagonals = (runs.join(grams, match)
                 .withColumn("diagonal", F.col("place") - F.col("at"))
                 .groupBy(*row, "template", "label", "base", "full", "must", "diagonal")
                 .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("votes")))
    # Phrases need all their words in one place; notices may drift by a few words.
    order = Window.partitionBy(*row, "template").orderBy("diagonal")
    apart = F.col("base") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(order) > DRIFT)
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy(*row, "template", "label", "base", "full", "must", "span")
             .agg(F.bit_or("votes").alias("votes"), F.min("diagonal").alias("first_word")))
    whole = F.col("votes").bitwiseAND(F.col("must")) == F.col("must")
    return spans.select(*row, "label", "base", "first_word", whole.alias("whole"), (F.bit_count("votes") / F.bit_count("full")).alias("cover"))


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document the places of the fixed phrases, all labels and the strongest match.

    ``score`` is the largest share of a template or phrase that the text has.
    """
    row = ["doc_id", "text_key"]
    sizes = with_text_key(docs.select("doc_id", "text")).select(*row, F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    phrase = F.col("base") & (F.col("cover") == 1)
    notice = phrase | (~F.col("base") & F.col("whole") & (F.col("cover") >= LEAST_COVER))

    def labels(where):
        return F.array_join(F.sort_array(F.collect_set(F.when(where, F.col("label")))), ",")
    found = notices(docs).groupBy(*row).agg(
        F.count(F.when(phrase, 1)).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(notice).alias("labels"), F.max("cover").alias("score"))
    return (join_on(sizes, found, row, "left").drop("text_key")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every stored document."""
    return license_labels(read(spark, data_dir, "documents"))

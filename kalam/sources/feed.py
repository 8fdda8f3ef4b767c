"""Stored RSS feed polls: one row per feed item, plus a quarantine.

A poll body is accepted only if the whole document is well-formed XML (a body
cut off mid-document yields nothing, even for its complete items), which is a
property of the document rather than of single items. The check and the item
listing therefore run once per body with the standard XML parser in a Python function;
title cleaning and everything after it are Spark expressions.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from kalam.functions.text import clean_title

ITEM_STRUCT = StructType([
    StructField("position", IntegerType()),
    StructField("link", StringType()),
    StructField("raw_title", StringType()),
    StructField("raw_date", StringType()),
])

POLL_CONTENT = StructType([
    StructField("parse_error", StringType()),
    StructField("items", ArrayType(ITEM_STRUCT)),
])

# RSS dates without their optional weekday, such as '3 Mar 2025 00:00:00 +0000'.
RSS_DATE = r"^\s*(?:[A-Z][a-z]{2}, )?(\d{1,2} [A-Z][a-z]{2} \d{4} \d{2}:\d{2}:\d{2}) (?:GMT|UTC?|Z|([+-]\d{4}))\s*$"


def _element_text(el) -> str | None:
    return None if el is None else "".join(el.itertext())


def rss_items(body: str) -> list[dict]:
    """Items of the channel in document order: position, link, raw title and date.

    Raises ``ET.ParseError`` when the body is not well-formed.
    """
    root = ET.fromstring(body)
    channel = root if root.tag == "channel" else root.find("channel")
    if channel is None:
        return []
    return [{"position": i, "link": _element_text(item.find("link")),
             "raw_title": _element_text(item.find("title")),
             "raw_date": _element_text(item.find("pubDate"))}
            for i, item in enumerate(channel.findall("item"), start=1)]


def _content(body: str) -> tuple[str | None, list[dict]]:
    try:
        return None, rss_items(body)
    except ET.ParseError as exc:
        return f"malformed xml: {exc}", []


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each distinct poll with a body once (copies of a poll_id dropped)."""
    # Like pages, bodies are long and go to Python about a hundred at a time, each once.
    content = F.udf(_content, POLL_CONTENT, useArrow=False).asNondeterministic()
    bodies = (polls.where(F.col("body").isNotNull())
              .dropDuplicates(["poll_id"])
              .select("poll_id", "polled_at", content("body").alias("poll")))
    return bodies.select("poll_id", "polled_at", "poll.*")


def rss_date(text: Column) -> Column:
    """The instant an RSS date names; null if it is none."""
    zone = F.regexp_extract(text, RSS_DATE, 2)
    zoned = F.concat(F.regexp_extract(text, RSS_DATE, 1), F.lit(" "), F.when(zone != "", zone).otherwise("+0000"))
    return F.when(text.rlike(RSS_DATE), F.try_to_timestamp(zoned, F.lit("d MMM yyyy HH:mm:ss xx")))


def dated_entries(parsed: DataFrame) -> DataFrame:
    """One row per item with a link of every well-formed poll, and when it was published."""
    return (parsed.where(F.col("parse_error").isNull())
            .select("poll_id", "polled_at", F.explode("items").alias("it"))
            .select("poll_id", "polled_at", "it.position", "it.link", rss_date(F.col("it.raw_date")).alias("published_at"))
            .where(F.col("link").isNotNull()))


def feed_entries(parsed: DataFrame) -> DataFrame:
    """One row per item of every well-formed poll, title cleaned."""
    return (parsed.where(F.col("parse_error").isNull())
            .select("poll_id", "polled_at", F.explode("items").alias("it"))
            .select("poll_id", "polled_at", F.col("it.position").alias("position"),
                    F.col("it.link").alias("link"),
                    clean_title(F.col("it.raw_title")).alias("title")))


def rejected_polls(polls: DataFrame, parsed: DataFrame) -> DataFrame:
    """Quarantine: polls whose body is null or not well-formed, with a reason."""
    empty = (polls.where(F.col("body").isNull()).select("poll_id").distinct()
             .withColumn("reason", F.lit("no body")))
    broken = parsed.where(F.col("parse_error").isNotNull()).select(
        "poll_id", F.col("parse_error").alias("reason"))
    return empty.unionByName(broken)

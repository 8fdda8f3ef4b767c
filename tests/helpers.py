"""Builders for small hand-made comment tables."""

from __future__ import annotations

import datetime as dt
import os

from kalam.schema import MASTER_SCHEMA, OBSERVATION_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def observations(spark, rows):
    """rows: (seq, id, topic, score, created_at text, sentiment[, text])."""
    full = []
    for r in rows:
        seq, cid, topic, score, created, sentiment = r[:6]
        text = r[6] if len(r) > 6 else f"comment {cid}"
        full.append((seq, cid, "Title", "https://news.example/a.html", text, topic, score,
                     ts(created), sentiment))
    return spark.createDataFrame(full, OBSERVATION_SCHEMA)


def empty_master(spark):
    return spark.createDataFrame([], MASTER_SCHEMA)


def write_tables(spark, folder: str, **tables) -> str:
    """Write DataFrames as <folder>/<name>.parquet and return the folder."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

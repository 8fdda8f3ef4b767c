"""From raw documents to token ids for training, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; it is written
as Parquet and read again as the next stage's documents. All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kalam.llm import bpe, mixing, near_copies, quality, surrogates
from kalam.llm.tables import read, saved, small_batches


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    small_batches(spark)
    return quality.good_documents(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    small_batches(spark)
    return near_copies.unique_documents(docs)


def hide_persons(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data."""
    return surrogates.with_surrogates(docs, surrogates.secret_key(spark)).drop("n_replaced")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, as little-endian 32-bit integers."""
    small_batches(spark)
    tokens = bpe.encoded(docs.select("doc_id", "text"), bpe.tokenizer_definition(spark))
    return tokens.select("doc_id", "tokens.n_tokens", "tokens.ids")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_copies),
    ("personal data", hide_persons),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)

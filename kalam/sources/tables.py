"""Typed readers for the stored tables.

Each table lives as Parquet at ``<data_dir>/<name>.parquet`` (a file or a
folder of part files). Reading with the canonical schema keeps ids as text and
lets Parquet prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kalam.schema import TABLE_SCHEMAS
from kalam.session import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its canonical schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a file stream.

    New part files that land in the table's folder arrive as new micro-batches.
    The stream lists ``data_dir`` and keeps only files of this table, so it
    works both for a folder of part files and for a single Parquet file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.option("recursiveFileLookup", "true")
            .parquet(_stream_glob(data_dir, name)))


def _stream_glob(data_dir: str, name: str) -> str:
    # A file stream needs a folder or a glob; a glob over the table name
    # (its last letter as a one-character class) matches the table's file or
    # folder and nothing else in data_dir.
    head, last = name[:-1], name[-1]
    return join_path(data_dir, f"{head}[{last}].parquet")


def comments_from_records(spark: SparkSession, records: list, with_seq: bool = False,
                          view_name: str | None = None) -> DataFrame:
    """A typed comment table from in-memory records (tuples or dicts).

    Uses the canonical schema (ids stay text) and, if ``view_name`` is given,
    registers it as a temporary view, replacing any earlier one.
    """
    from kalam.schema import MASTER_SCHEMA, OBSERVATION_SCHEMA

    df = spark.createDataFrame(records, OBSERVATION_SCHEMA if with_seq else MASTER_SCHEMA)
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df

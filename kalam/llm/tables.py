"""Shared table steps of the corpus operators: inputs, lineage cuts, row identity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.session import join_path, work_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table, a file or a folder of part files."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def small_batches(spark: SparkSession) -> None:
    """Hand Python at most ``BATCH_ROWS`` rows at a time in this session.

    Whole documents are long: Spark's usual 10,000 rows fill tens of megabytes,
    in the JVM and in Python, for every running task.
    """
    rows = int(spark.conf.get(BATCH_SETTING))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat the work before them nor depend on the
    executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_key(docs: DataFrame) -> DataFrame:
    """Add ``text_key``; with ``doc_id`` it tells rows apart that repeat an id with another text."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def join_on(left: DataFrame, right: DataFrame, names: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of equal name, where nulls equal each other; the left ones stay."""
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in names})
    match = F.lit(True)
    for name in names:
        match = match & F.col(name).eqNullSafe(F.col(f"_right_{name}"))
    return left.join(renamed, match, how).drop(*[f"_right_{name}" for name in names])

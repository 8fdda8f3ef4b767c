"""CSV forms of the comments: the dashboard snapshot and the scrape export.

Both must round-trip exactly: quotes, commas, newlines, tabs, surrounding
spaces, emoji and Arabic survive, ids stay text ('007' keeps its zeros), and
null stays distinct from ''. Spark's CSV reader turns an empty quoted field
into null by default, so quoted empty fields are read as a marker character
and mapped back to ''.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from kalam.schema import EXPORT_SCHEMA, SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA

# Options that make Spark's CSV writer and reader agree on every value.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}
# What a quoted empty field reads as, before being mapped back to ''.
_EMPTY_MARKER = "\u0000"
# Byte-order mark written at the start of the export's header line.
BYTE_ORDER_MARK = "\ufeff"


def _restore_empty(df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headered CSV written by ``write_csv`` with an explicit schema."""
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS)
           .option("emptyValue", _EMPTY_MARKER).csv(path))
    return _restore_empty(raw, schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Write headered CSV, replacing whatever was at ``path``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def snapshot_rows(comments: DataFrame) -> DataFrame:
    """Comments in the snapshot's column order and types."""
    return comments.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                             for f in SNAPSHOT_SCHEMA.fields])


def write_snapshot_csv(comments: DataFrame, path: str) -> None:
    """Overwrite the dashboard snapshot at ``path`` with ``comments``."""
    write_csv(snapshot_rows(comments), path)


def load_snapshot_csv(spark: SparkSession, path: str) -> DataFrame:
    """The snapshot at ``path``, or an empty typed table when there is none."""
    try:
        return read_csv(spark, path, SNAPSHOT_SCHEMA)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SNAPSHOT_SCHEMA).select(*SNAPSHOT_COLUMNS)


def write_export_csv(rows: DataFrame, path: str) -> None:
    """Write the scrape export: UTF-8, byte-order mark before the header.

    Spark writes no byte-order mark itself, so the first header name carries
    it; every part file then starts with the mark and its header line.
    """
    export = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                           for f in EXPORT_SCHEMA.fields])
    first = EXPORT_SCHEMA.fields[0].name
    write_csv(export.withColumnRenamed(first, BYTE_ORDER_MARK + first), path)


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back; the header (with its mark) is skipped."""
    return read_csv(spark, path, EXPORT_SCHEMA)

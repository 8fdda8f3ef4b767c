"""Versioned tables with commit markers: the storage under every upsert.

A store is a folder holding one sub-folder per version plus a ``_commits``
folder with one tiny marker per committed version. A version becomes visible
only after its data is fully written and its marker lands, so a crashed write
is never read, and rewriting a version (a retried batch) replaces it whole.
A version may also add rows to an earlier one; then it holds only these, and its
marker names the version that it adds to.
Readers take the highest committed version, so no job ever writes onto the
path it is reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kalam.session import join_path

_MARKER_SCHEMA = "version BIGINT, rows BIGINT, committed_at TIMESTAMP, adds_to BIGINT"


class VersionedTable:
    """A table kept as immutable versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | None,
                 fmt: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.fmt = fmt
        self.options = dict(options or {})

    def path(self, version: int) -> str:
        return join_path(self.root, f"v{version:012d}")

    def _commits(self) -> str:
        return join_path(self.root, "_commits")

    def _adds_to(self) -> dict[int, int | None]:
        """Each committed version (one small marker row) and the one it adds to."""
        try:
            markers = self.spark.read.schema(_MARKER_SCHEMA).parquet(self._commits())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.version: r.adds_to for r in markers.select("version", "adds_to").collect()}

    def versions(self) -> list[int]:
        """Committed versions, ascending."""
        return sorted(self._adds_to())

    def latest_version(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, version: int | None = None) -> DataFrame:
        """The given (or latest committed) version; empty when none exists."""
        adds_to = self._adds_to()
        if version is None:
            version = max(adds_to, default=None)
        if version is None:
            return self.empty()
        paths = []
        while version is not None:
            paths.append(self.path(version))
            version = adds_to.get(version)
        return (self.spark.read.format(self.fmt).schema(self.schema)
                .options(**self.options).load(paths))

    def append(self, df: DataFrame) -> int:
        """Add rows as a new version without rewriting the stored ones; returns their number."""
        latest = self.latest_version()
        return self.write(df, 0 if latest is None else latest + 1, adds_to=latest)

    def write(self, df: DataFrame, version: int, adds_to: int | None = None) -> int:
        """Write ``df`` as ``version`` (replacing a partial or earlier try).

        Returns the number of rows written, counted by ``observe`` during the
        write rather than by a second pass.
        """
        from pyspark.sql import Observation
        from pyspark.sql import functions as F

        obs = Observation(f"rows_v{version}")
        (df.observe(obs, F.count(F.lit(1)).alias("rows"))
         .write.mode("overwrite").format(self.fmt).options(**self.options)
         .save(self.path(version)))
        rows = int(obs.get.get("rows", 0))
        self.commit(version, rows, adds_to)
        return rows

    def commit(self, version: int, rows: int | None = None, adds_to: int | None = None) -> None:
        """Mark ``version`` as complete; call after its data is fully written
        (``write`` does this itself; use it for versions written otherwise,
        such as saved models)."""
        marker = self.spark.createDataFrame(
            [(version, rows, dt.datetime.now(dt.timezone.utc), adds_to)], _MARKER_SCHEMA)
        marker.coalesce(1).write.mode("overwrite").parquet(
            join_path(self._commits(), f"version={version}"))

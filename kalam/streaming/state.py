"""Stores that streaming jobs update once per micro-batch, idempotently.

Spark replays the last micro-batch after a crash with the same batch id, so
every write here belongs to a batch id and replaces that batch's earlier
attempt, and a batch becomes visible only once its commit is written.

- ``ChangeLog``: a keyed document store made of runs. The base is one run, and
  every batch adds a small one. Runs of about one size are merged into a larger
  one when there are several, so a store of any age has few of them. A large run
  is cut into buckets by a hash of the key, as many as its size asks for; a
  lookup for a batch's keys reads only the buckets they hash to. The view
  holds, per key, the change with the largest ordering columns (base rows lose
  to any change), so neither batches nor merges affect the result.
- ``Commits``: which runs make up each table after each batch. Several stores
  can share one, and then they advance together or not at all.
- ``VersionedAggregate``: a small table of additive measures per group,
  rewritten per batch from the previous version plus signed deltas.
- ``KeyedResult``: a result table merged per batch with the groups a
  streaming aggregation reports as updated.
"""

from __future__ import annotations

import json
import math
import re
import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kalam.operators.latest import latest_per_key
from kalam.session import join_path

_MARKER = "batch BIGINT"
_RUN = "table STRING, path STRING, buckets INT, rows BIGINT, schema STRING"

# The batch that stands for a store's first contents, before any stream.
BASE_BATCH = -1
BUCKET_ROWS = 1_000_000
# So many runs of about one size are merged into one.
MERGED_RUNS = 6


class _Commits:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = join_path(root, "_commits")

    def mark(self, batch_id: int) -> None:
        (self.spark.createDataFrame([(batch_id,)], _MARKER).coalesce(1)
         .write.mode("overwrite").parquet(join_path(self.root, f"b={batch_id}")))

    def committed(self) -> list[int]:
        try:
            rows = self.spark.read.schema(_MARKER).parquet(self.root).select("batch").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(r.batch for r in rows)


class Run(NamedTuple):
    """A part of a store that is written once and never changed."""

    table: str
    path: str
    buckets: int
    rows: int
    schema: str


class Commits:
    """The runs of each table after each batch: one small file per batch.

    Stores stage their new runs; ``commit`` makes all of them visible at once. There is
    one writer at a time. To see what another one has committed since, open a new
    ``Commits``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = join_path(root, "_commits")
        self.staged: dict[str, list[Run]] = {}
        # What this writer has read or written, so that a batch asks the storage once.
        self.known: dict[int, dict[str, list[Run]] | None] | None = None

    def _path(self, batch_id: int) -> str:
        return join_path(self.root, f"b={batch_id}")

    def batches(self) -> list[int]:
        """Committed batches; only file names are read, and only once per writer."""
        if self.known is None:
            try:
                files = self.spark.read.schema(_RUN).parquet(self.root).inputFiles()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                files = []
            self.known = {int(re.search(r"/b=(-?\d+)/", f).group(1)): None for f in files}
        return sorted(self.known)

    def runs(self, before: int | None = None) -> dict[str, list[Run]]:
        """Runs by table after the last batch (before ``before``, if given)."""
        found = [b for b in self.batches() if before is None or b < before]
        if not found:
            return {}
        if self.known[found[-1]] is None:
            tables: dict[str, list[Run]] = {}
            for row in self.spark.read.schema(_RUN).parquet(self._path(found[-1])).collect():
                tables.setdefault(row.table, []).append(Run(*row))
            self.known[found[-1]] = tables
        return self.known[found[-1]]

    def stage(self, table: str, runs: list[Run]) -> None:
        self.staged[table] = runs

    def commit(self, batch_id: int) -> None:
        """Make the staged runs visible; other tables keep the runs they had."""
        tables = self.runs(before=batch_id + (batch_id == BASE_BATCH)) | self.staged
        rows = json.dumps([run._asdict() for runs in tables.values() for run in runs])
        (self.spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(rows), f"array<struct<{_RUN}>>")))
         .write.mode("overwrite").parquet(self._path(batch_id)))
        self.known[batch_id] = tables
        self.staged = {}


class ChangeLog:
    """The latest document per key, kept as a base and the changes of each batch.

    Rows are found by ``key``. ``unique`` names the columns that make a document where
    a key has several. Stores that share ``commits`` need different names. Without
    one, every ``write`` is a commit of its own.
    """

    def __init__(self, spark: SparkSession, root: str, columns: list[str], order: list[str],
                 key: str = "id", base: DataFrame | None = None,
                 schema: StructType | None = None, bucket_rows: int = BUCKET_ROWS,
                 commits: Commits | None = None, name: str = "changes",
                 unique: list[str] | None = None):
        self.spark = spark
        self.root = root
        self.unique = unique or [key]
        self.columns = columns
        self.order = order
        self.key = key
        self.base = base
        self.schema = schema
        self.bucket_rows = bucket_rows
        self.name = name
        self.alone = commits is None
        self.commits = commits or Commits(spark, root)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(buckets)).cast("int")

    def _write_run(self, rows: DataFrame, count: int) -> Run:
        """Store rows under a new path, in buckets of about ``bucket_rows``."""
        path, buckets = self._write_buckets(rows, count)
        return Run(self.name, path, buckets, count, rows.schema.json())

    def _write_buckets(self, rows: DataFrame, count: int, *folders: str) -> tuple[str, int]:
        """Write rows by ``folders`` and bucket. Spark splits what is large over several tasks."""
        buckets = max(1, math.ceil(count / self.bucket_rows))
        path = join_path(self.root, self.name, f"run-{uuid.uuid4().hex}")
        (rows.withColumn("_bucket", self._bucket(buckets)).hint("rebalance", *folders, "_bucket")
         .write.partitionBy(*folders, "_bucket").parquet(path))
        return path, buckets

    def _runs(self, before: int | None = None) -> list[Run]:
        """Committed runs; the base is stored as the first one when it is first needed."""
        found = self.commits.runs(before).get(self.name)
        if found is None and self.base is not None:
            rows = self.base.select(*self.columns).withColumn("_side", F.lit(0))
            found = [self._write_run(rows, self.base.count())]
            kept, self.commits.staged = self.commits.staged, {self.name: found}
            self.commits.commit(BASE_BATCH)
            self.commits.staged = kept
        return found or []

    def _merged(self, runs: list[Run]) -> list[Run]:
        """The runs, with those of one size merged where there are several."""
        levels: dict[int, list[Run]] = {}
        for run in runs:
            levels.setdefault(int(math.log(max(run.rows, 1), MERGED_RUNS)), []).append(run)
        for level, same in sorted(levels.items()):
            if len(same) >= MERGED_RUNS:
                rows = self._latest(self._read(same)).persist()
                try:
                    merged = self._write_run(rows, rows.count())
                finally:
                    rows.unpersist()
                return self._merged([run for run in runs if run not in same] + [merged])
        return runs

    def write(self, batch_id: int, rows: DataFrame, count: int | None = None) -> DataFrame | None:
        """Store ``rows`` (columns plus ordering columns) as this batch's changes.

        ``count`` is their number, if it is known. Earlier batches are final by now, so
        their runs may be merged. Returns the rows as stored, None if there are none.
        """
        extra = [c for c in self.order if c not in self.columns]
        rows = rows.select(*self.columns, *extra).withColumn("_side", F.lit(1))
        runs = self._merged(self._runs(before=batch_id))
        if count is None:
            rows = rows.persist()
            count = rows.count()
        try:
            new = [self._write_run(rows, count)] if count else []
            self.commits.stage(self.name, runs + new)
        finally:
            rows.unpersist()
        if self.alone:
            self.commits.commit(batch_id)
        return self._read(new).drop("_side") if new else None

    def write_runs(self, rows: DataFrame, part: str, counts: dict) -> dict[object, Run]:
        """Store the changes of several batches in one pass, as a run for each value of ``part``.

        ``counts`` has the number of rows of each value. A run shows once it is added to a batch.
        """
        extra = [c for c in self.order if c not in self.columns]
        rows = rows.select(*self.columns, *extra, part).withColumn("_side", F.lit(1))
        path, buckets = self._write_buckets(rows, max(counts.values()), part)
        schema = rows.drop(part).schema.json()
        return {value: Run(self.name, join_path(path, f"{part}={value}"), buckets, count, schema)
                for value, count in counts.items()}

    def add(self, batch_id: int, run: Run, merge: bool) -> None:
        """Make a run of ``write_runs`` this batch's changes, to be seen with the next commit.

        Earlier runs need merging only with the last of many batches.
        """
        runs = self._runs(before=batch_id)
        self.commits.stage(self.name, (self._merged(runs) if merge else runs) + [run])

    def _read(self, runs: list[Run], keys: DataFrame | None = None) -> DataFrame:
        """All rows of ``runs``; with ``keys``, only of the buckets that may hold them."""
        both = None
        for run in runs:
            rows = self.spark.read.schema(StructType.fromJson(json.loads(run.schema))).parquet(run.path)
            if keys is not None and run.buckets > 1:
                touched = [r[0] for r in keys.select(self._bucket(run.buckets)).distinct().collect()]
                rows = rows.where(F.col("_bucket").isin(touched))
            rows = rows.drop("_bucket")
            both = rows if both is None else both.unionByName(rows, allowMissingColumns=True)
        return both

    def _latest(self, rows: DataFrame) -> DataFrame:
        order = [F.col(c).desc_nulls_last() for c in self.order if c in rows.columns]
        return latest_per_key(rows, self.unique, [F.col("_side").desc(), *order])

    def view(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The latest version of every document, with its ordering columns (null for the base).

        ``keys`` (one column, the key) restricts the read to those keys,
        ``before`` to earlier batches.
        """
        runs = self._runs(before)
        if not runs:
            return self.spark.createDataFrame([], self._empty_schema())
        rows = self._read(runs, keys)
        if keys is not None:
            rows = rows.join(keys.select(self.key).distinct(), self.key, "left_semi")
        latest = self._latest(rows).drop("_side")
        missing = [c for c in self.order if c not in latest.columns]
        return latest.select("*", *[F.lit(None).alias(c) for c in missing])

    def _empty_schema(self) -> StructType:
        if self.schema is not None:
            return self.schema
        if self.base is not None:
            return self.base.select(*self.columns).schema
        raise ValueError("an empty change log needs a base or a schema")


class VersionedAggregate:
    """Additive measures per group, one committed version per batch.

    Version ``b + 1`` = version ``b`` (the latest committed below it) plus the
    batch's signed deltas; groups whose ``count_col`` reaches 0 disappear.
    The initial version 0 is computed from the starting documents.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], measures: list[str],
                 count_col: str):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.measures = measures
        self.count_col = count_col
        self.commits = _Commits(spark, root)

    def _path(self, version: int) -> str:
        return join_path(self.root, f"v={version}")

    def _write(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(version))
        self.commits.mark(version)

    def initialize(self, contributions: DataFrame) -> None:
        if not self.commits.committed():
            self._write(0, self._fold(contributions))

    def _fold(self, rows: DataFrame) -> DataFrame:
        summed = rows.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
        return summed.where(F.col(self.count_col) > 0)

    def read(self, version: int | None = None) -> DataFrame:
        found = self.commits.committed()
        if version is not None:
            found = [v for v in found if v <= version]
        return self.spark.read.parquet(self._path(found[-1]))

    def apply(self, batch_id: int, deltas: DataFrame) -> None:
        """Write version ``batch_id + 1`` from the latest version up to
        ``batch_id`` plus ``deltas`` (a replayed batch recomputes the same)."""
        previous = self.read(batch_id)
        self._write(batch_id + 1, self._fold(previous.unionByName(deltas.select(*previous.columns))))


class KeyedResult:
    """A result table merged per batch with updated groups (null-safe keys)."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root
        self.keys = keys
        self.commits = _Commits(spark, root)

    def merge(self, batch_id: int, updated: DataFrame) -> None:
        earlier = [b for b in self.commits.committed() if b < batch_id]
        merged = updated
        if earlier:
            previous = self.spark.read.parquet(join_path(self.root, f"v={earlier[-1]}"))
            cond = [previous[k].eqNullSafe(updated[k]) for k in self.keys]
            kept = previous.join(updated, cond, "left_anti")
            merged = kept.unionByName(updated)
        merged.write.mode("overwrite").parquet(join_path(self.root, f"v={batch_id}"))
        self.commits.mark(batch_id)

    def read(self) -> DataFrame:
        found = self.commits.committed()
        if not found:
            raise ValueError(f"no committed result under {self.root}")
        return self.spark.read.parquet(join_path(self.root, f"v={found[-1]}"))

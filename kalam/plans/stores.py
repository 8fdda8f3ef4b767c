"""Store jobs: upsert the master store and the processed table, CSV snapshots.

Stores live under the session's checkpoint root (shared storage on a
cluster) as ``VersionedTable`` folders; each run writes the next version and
never the one it reads. The stored ``master_comments`` table serves as the
master store's base version, so it is read in place rather than copied.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalam.operators import latest, stores, topics
from kalam.operators import dashboard as dash
from kalam.schema import MASTER_SCHEMA, PROCESSED_SCHEMA, SNAPSHOT_SCHEMA
from kalam.session import join_path, work_dir
from kalam.sources import snapshot
from kalam.sources.store import VersionedTable
from kalam.sources.tables import read_table

log = logging.getLogger(__name__)


def now_utc() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


class MasterStore:
    """The master comment store: unique on id, whole documents replaced."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.table = VersionedTable(spark, join_path(root, "master"), MASTER_SCHEMA)
        self.base = base

    def read(self) -> DataFrame:
        version = self.table.latest_version()
        if version is None:
            return self.base if self.base is not None else self.table.empty()
        return self.table.read(version)

    def next_version(self) -> int:
        version = self.table.latest_version()
        return 0 if version is None else version + 1

    def apply(self, batch: DataFrame, batch_keys: list[str], version: int | None = None) -> int:
        """Upsert ``batch`` (the largest ``batch_keys`` per id wins).

        Writes the merged store as ``version`` (default: the next one) and
        returns the number of batch rows handled.
        """
        from pyspark.sql import Observation

        target = self.read() if version is None else self._before(version)
        seen = Observation("batch_rows")
        counted = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        merged = stores.upsert_by_id(target, counted, batch_keys, MASTER_SCHEMA.fieldNames())
        self.table.write(merged, self.next_version() if version is None else version)
        handled = int(seen.get.get("rows", 0))
        log.info("master store: %d batch rows handled", handled)
        return handled

    def _before(self, version: int) -> DataFrame:
        earlier = [v for v in self.table.versions() if v < version]
        if earlier:
            return self.table.read(earlier[-1])
        return self.base if self.base is not None else self.table.empty()


class ProcessedTable:
    """The relational processed table, keyed by id (checked, not declared)."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, join_path(root, "processed"), PROCESSED_SCHEMA)

    def ensure(self, initial: DataFrame, loaded_at: dt.datetime) -> None:
        """Create the table from ``initial`` comments if it does not exist."""
        if self.table.latest_version() is None:
            self.table.write(stores.processed_form(initial, loaded_at), 0)

    def read(self) -> DataFrame:
        return self.table.read()

    def upsert(self, log_batch: DataFrame, stored_at: dt.datetime,
               version: int | None = None, batch_keys: list[str] = ("seq",)) -> None:
        found = self.table.versions()
        before = [v for v in found if version is None or v < version]
        target = self.table.read(before[-1]) if before else self.table.empty()
        merged = stores.upsert_processed(target, log_batch, stored_at, batch_keys)
        self.table.write(merged, (found[-1] + 1 if found else 0) if version is None else version)


    def insert(self, log_batch: DataFrame, stored_at: dt.datetime) -> DataFrame:
        """Add all rows of a batch, or none if any id is stored or repeats.

        Returns the conflicting ids; adding rows leaves the stored files as they are.
        """
        # The conflicts are written once, so the check and the returned result are the same rows.
        conflicts = stores.key_conflicts(self.read(), log_batch).checkpoint(eager=True)
        if conflicts.isEmpty():
            log.info("processed table: %d rows inserted", self.table.append(stores.processed_form(log_batch, stored_at)))
        return conflicts


def upsert_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the observation log into the master store; return the store."""
    store = MasterStore(spark, work_dir(spark, "upsert_master"),
                        base=read_table(spark, data_dir, "master_comments"))
    store.apply(read_table(spark, data_dir, "comment_log"), ["seq"])
    return store.read()


UPSERT_MASTER_SQL = """
WITH both_sides AS (
  SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at,
         sentiment, 1 AS side FROM comment_log
  UNION ALL
  SELECT NULL, id, article_title, article_url, user_comment, topic, score, created_at,
         sentiment, 0 FROM master_comments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY side DESC, seq DESC NULLS LAST) AS rn
  FROM both_sides
)
SELECT id, article_title, article_url, user_comment, topic, score, created_at, sentiment
FROM ranked WHERE rn = 1
"""


def processed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current comments in processed form with one write time for the run."""
    cur = latest.current_comments(read_table(spark, data_dir, "comment_log"),
                                  read_table(spark, data_dir, "master_comments"))
    return stores.processed_form(cur, now_utc())


def upsert_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the processed table from the master store if missing, then
    upsert the observation log into it; return the merged table."""
    table = ProcessedTable(spark, work_dir(spark, "upsert_processed"))
    table.ensure(read_table(spark, data_dir, "master_comments"), now_utc())
    table.upsert(read_table(spark, data_dir, "comment_log"), now_utc())
    return table.read()


def insert_processed_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only bulk load of the log into the processed table.

    Keys are checked first: when any id already exists or repeats in the
    batch, nothing is written and the conflicts are returned. Otherwise every
    batch row is appended with one write time and the result is empty.
    """
    table = ProcessedTable(spark, work_dir(spark, "insert_processed"))
    table.ensure(read_table(spark, data_dir, "master_comments"), now_utc())
    return table.insert(read_table(spark, data_dir, "comment_log"), now_utc())


INSERT_PROCESSED_CHECKED_SQL = """
WITH per_id AS (SELECT id, count(*) AS batch_rows FROM comment_log GROUP BY id),
existing AS (SELECT DISTINCT id FROM master_comments)
SELECT p.id, e.id IS NOT NULL AS in_target, p.batch_rows
FROM per_id p LEFT JOIN existing e ON p.id = e.id
WHERE e.id IS NOT NULL OR p.batch_rows > 1
"""


def write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current comments as the dashboard's CSV snapshot and read it
    back with the explicit snapshot schema."""
    cur = latest.current_comments(read_table(spark, data_dir, "comment_log"),
                                  read_table(spark, data_dir, "master_comments"))
    path = join_path(work_dir(spark, "snapshot"), "snapshot.csv")
    snapshot.write_snapshot_csv(cur, path)
    return snapshot.load_snapshot_csv(spark, path)


WRITE_SNAPSHOT_CSV_SQL = """
WITH both_sides AS (
  SELECT seq, id, article_title, article_url, user_comment, topic, score, created_at,
         sentiment, 1 AS side FROM comment_log
  UNION ALL
  SELECT NULL, id, article_title, article_url, user_comment, topic, score, created_at,
         sentiment, 0 FROM master_comments
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY side DESC, seq DESC NULLS LAST) AS rn
  FROM both_sides
)
SELECT id, user_comment, topic, article_title, article_url, score, sentiment, created_at
FROM ranked WHERE rn = 1
"""


class SnapshotFolder:
    """Versions of the dashboard's CSV snapshot; a refresh writes the next."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, root, SNAPSHOT_SCHEMA, fmt="csv",
                                    options=snapshot.CSV_OPTIONS)

    def latest(self) -> DataFrame:
        """The newest committed snapshot, or an empty table when none exists."""
        version = self.table.latest_version()
        if version is None:
            return snapshot.load_snapshot_csv(self.spark, join_path(self.table.root, "none"))
        return snapshot.load_snapshot_csv(self.spark, self.table.path(version))

    def write(self, comments: DataFrame) -> int:
        """Write ``comments`` as the next snapshot version; returns it."""
        version = self.table.latest_version()
        nxt = 0 if version is None else version + 1
        self.table.write(snapshot.snapshot_rows(comments), nxt)
        return nxt


def refresh_dashboard(spark: SparkSession, snapshot_root: str,
                      new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One dashboard refresh: merge new store rows into the last snapshot.

    Loads the latest snapshot (empty when none exists), lets new rows beat
    snapshot rows per id (a later ``seq`` beats an earlier one), writes the
    merged snapshot as the next version, and publishes the dashboard payload
    computed from exactly the rows written, next to it. Returns the snapshot
    as read back and the payload.
    """
    folder = SnapshotFolder(spark, snapshot_root)
    merged = stores.upsert_by_id(folder.latest(), new_rows, ["seq"],
                                 SNAPSHOT_SCHEMA.fieldNames())
    version = folder.write(merged)
    written = snapshot.load_snapshot_csv(spark, folder.table.path(version))
    rollup = topics.topic_rollup(written)
    payload = dash.dashboard_payload(topics.trending_from_rollup(rollup),
                                     topics.insights_from_rollup(rollup))
    payload.write.mode("overwrite").text(join_path(snapshot_root, "_payload", f"v{version:012d}"))
    return written, payload

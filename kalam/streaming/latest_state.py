"""The latest version of every comment id, kept in Spark's streaming state.

``latest_version_changes`` groups a stream of observations by id and keeps,
per id, the winning version in the state store (RocksDB, checkpointed with
the query). Each micro-batch emits one row per id whose latest version
changed, holding the new version and the one it replaced, so downstream
aggregates can retract the old row and add the new one without reading the
store. The master store can seed the state, so ids first seen in the stream
still retract their stored version.

Per batch, all rows of one id meet in one group; the group's rows arrive as a
sequence of Arrow-sized pandas chunks and only the best row is kept while
reading them, so a hot id costs time in one task but not memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kalam.schema import COMMENT_FIELDS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_VALUE_FIELDS = [(n, t) for n, t in COMMENT_FIELDS if n != "id"]
STATE_SCHEMA = StructType([StructField("side", LongType()), StructField("seq", LongType())]
                          + [StructField(n, t) for n, t in _VALUE_FIELDS])
CHANGE_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("seq", LongType())]
    + [StructField(n, t) for n, t in _VALUE_FIELDS]
    + [StructField("had_old", BooleanType())]
    + [StructField(f"old_{n}", t) for n, t in _VALUE_FIELDS])

_NAMES = [n for n, _ in _VALUE_FIELDS]
_INTEGERS = {n for n, t in _VALUE_FIELDS if isinstance(t, LongType)}
_TIMES = {n for n, t in _VALUE_FIELDS if isinstance(t, TimestampType)}


def _clean(name: str, value):
    if value is None or (not isinstance(value, str) and pd.isna(value)):
        return None
    if name in _INTEGERS or name == "seq" or name == "side":
        return int(value)
    if name in _TIMES:
        return pd.Timestamp(value).to_pydatetime()
    return value


class LatestVersion(StatefulProcessor):
    """Keeps the largest (side, seq) version per id; emits changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.latest = handle.getValueState("latest", STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues
                        ) -> Iterator[pd.DataFrame]:
        best = None
        for chunk in rows:
            top = chunk.loc[chunk["seq"].idxmax()]
            if best is None or top["seq"] > best["seq"]:
                best = top
        old = self.latest.get() if self.latest.exists() else None
        # Stored versions are (side, seq); log rows have side 1, seeded
        # store rows side 0, so any log row beats a seeded one.
        if old is not None and (old[0], old[1]) >= (1, int(best["seq"])):
            return
        new_values = [_clean(n, best[n]) for n in _NAMES]
        self.latest.update(tuple([1, int(best["seq"])] + new_values))
        old_values = list(old[2:]) if old is not None else [None] * len(_NAMES)
        row = [key[0], int(best["seq"])] + new_values + [old is not None] + old_values
        yield pd.DataFrame([row], columns=CHANGE_SCHEMA.fieldNames()).astype(object)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        first = initialState.iloc[0]
        self.latest.update(tuple([0, -1] + [_clean(n, first[n]) for n in _NAMES]))

    def close(self) -> None:
        pass


def latest_version_changes(observations: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Per micro-batch, ids whose latest version changed: new and old values.

    ``observations`` is a stream with ``seq`` and the comment fields;
    ``seed`` (the master store) gives each id's version before the stream.
    The session must use the RocksDB state store provider.
    """
    spark = observations.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = observations.select("id", "seq", *_NAMES)
    initial = None
    if seed is not None:
        initial = seed.select("id", *_NAMES).groupBy("id")
    return rows.groupBy("id").transformWithStateInPandas(
        statefulProcessor=LatestVersion(), outputStructType=CHANGE_SCHEMA,
        outputMode="Update", timeMode="None", initialState=initial)


def new_rows(changes: DataFrame) -> DataFrame:
    """The new versions of a batch of changes, as comment rows with seq."""
    return changes.select("seq", "id", *_NAMES)


def old_rows(changes: DataFrame) -> DataFrame:
    """The superseded versions (only where an id had one)."""
    return changes.where(F.col("had_old")).select(
        "id", *[F.col(f"old_{n}").alias(n) for n in _NAMES])

"""Hand sorted rows to array code in tables that hold whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row begins a group, that is differs from the row before in ``keys``."""
    new = np.zeros(len(table), bool)
    new[:1] = True
    for key in keys:
        column = table[key].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by ``keys`` (none null) into tables of about ``rows`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        last = int(np.flatnonzero(group_starts(table, keys))[-1])
        if last:
            yield table.slice(0, last)
        held = table.slice(last).combine_chunks().to_batches()
        count = len(table) - last
    if count:
        yield pa.Table.from_batches(held)

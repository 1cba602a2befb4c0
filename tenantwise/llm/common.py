"""Helpers that the corpus operators share: saved tables, bounded text slices and sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.session import scratch_dir

#: Text that is taken apart at once, so that a worker's memory doesn't follow the size of Arrow's batches.
SLICE_BYTES = 2 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder: later steps read them and never compute them again."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remainder(key: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: the fold of a row."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def text_slices(batches: Iterable[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of text, or one long row.

    After the last one, freed memory goes back to the system: a worker that
    waits for its next task should hold little.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(sizes)]]) if len(sizes) else [0]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield batch.slice(int(a), int(b - a))
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups out of batches that are sorted by ``keys``: a table and the first row of each of its groups, then its length."""
    rest: list[pa.RecordBatch] = []

    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(max(0, table.num_rows - 1), bool)
        for k in keys:
            values = table.column(k).to_numpy()
            new |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(new) + 1])

    for batch in batches:
        if not batch.num_rows:
            continue
        same = rest and all(rest[-1].column(k)[-1] == batch.column(k)[-1] for k in keys)
        rest.append(batch)
        if same:  # the group goes on; its pieces are put together once
            continue
        table = pa.Table.from_batches(rest)
        at = starts(table)
        last = int(at[-1])
        if last:
            yield table.slice(0, last), np.concatenate([at[:-1], [last]])
        rest = table.slice(last).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, np.concatenate([starts(table), [table.num_rows]])


def merged_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the sets that hold a[i] and b[i], for every i; a set's label is its smallest member's index."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (labels != (up := labels[labels])).any():
            labels = up

"""Near-duplicate embeddings: every pair of vectors within a small angle, found block by block."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import merged_labels, saved, sorted_groups
from tenantwise.llm.graph import connected_components

#: Dimensions of a block; a last block may have fewer.
BLOCK = 8
#: Rows that a task compares at once, and above which a cell is dealt out over more tasks.
CELL_ROWS = 8192
TILE = 512
SLACK = 1e-5


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process: it spreads each direction over all blocks."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0].astype(np.float32)


def turned(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors after the rotation, filled up with zeros to whole blocks: (rows, blocks, BLOCK)."""
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32) @ rotation(vectors.shape[1])
    missing = -unit.shape[1] % BLOCK
    return np.pad(unit, ((0, 0), (0, missing))).reshape(len(unit), -1, BLOCK)


def block_budget(size: int, least_cosine: float) -> float:
    """What one block may hold of two near vectors' squared distance, if every block held its share."""
    return (2 - 2 * least_cosine) / -(-size // BLOCK) + SLACK


def _cells(batches: Iterable[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector's row in its own cell of every block, and in the neighbouring cells that its budget reaches."""
    for batch in batches:
        raw = batch.column("embedding").to_pylist()
        size = np.array([len(v) for v in raw])
        for n in np.unique(size):
            own = np.flatnonzero(size == n)
            y = turned(np.array([raw[i] for i in own], float))
            reach = np.sqrt(block_budget(n, least_cosine)) + 1e-4
            for block in range(y.shape[1]):
                place = y[:, block, :2] / (4 * reach)
                home = np.floor(place).astype(np.int32)
                for dx in (-1, 0, 1):
                    for dy in (-1, 0, 1):
                        cell = home + np.array([dx, dy], np.int32)
                        near = ((place >= cell - 0.25) & (place <= cell + 1.25)).all(axis=1)
                        rows = batch.take(pa.array(own[near]))
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, *(pa.array(np.full(near.sum(), v, np.int32)) for v in (n, block)), pa.array(cell[near, 0]), pa.array(cell[near, 1]), pa.array(np.full(near.sum(), dx == dy == 0))],
                            [*batch.schema.names, "size", "block", "x", "y", "home"])


def near_in_block(a: np.ndarray, b: np.ndarray, ya: np.ndarray, yb: np.ndarray, block: int, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs with the least cosine whose first block within the budget is this one."""
    budget = block_budget(a.shape[1], least_cosine)
    p, q = ya[:, block], yb[:, block]
    apart = (p * p).sum(axis=1)[:, None] + (q * q).sum(axis=1) - 2 * (p @ q.T)
    i, j = np.nonzero(apart <= budget + 10 * SLACK)
    first = ((ya[i] - yb[j]) ** 2).sum(axis=2) <= budget
    found = first[:, block] & ~first[:, :block].any(axis=1)
    i, j = i[found], j[found]
    dot = np.einsum("ij,ij->i", a[i], b[j]) / (np.linalg.norm(a, axis=1)[i] * np.linalg.norm(b, axis=1)[j])
    return i[dot >= least_cosine], j[dot >= least_cosine]


def _linked(batches: Iterable[pa.RecordBatch], least_cosine: float) -> Iterator[pa.RecordBatch]:
    """(a, n, b): how many vectors a links with in a cell, and a smaller vector that links reach from it."""
    for table, starts in sorted_groups(batches, ["label", "size", "block", "x", "y", "own", "other"]):
        ids, weights, roles = (table.column(c).to_numpy() for c in ("first_id", "n", "role"))
        blocks, vectors = table.column("block").to_numpy(), table.column("embedding").combine_chunks()
        for g in np.flatnonzero(np.diff(starts) > 1):
            rows = slice(int(starts[g]), int(starts[g + 1]))
            size = rows.stop - rows.start
            v = vectors.slice(rows.start, size).flatten().to_numpy().astype(float).reshape(size, -1)
            y, role, block = turned(v), roles[rows], int(blocks[rows.start])
            homes, others = np.flatnonzero(role != 1), np.flatnonzero(role != 0)
            count, labels = np.zeros(size, np.int64), np.arange(size)
            for s in range(0, len(homes), TILE):
                for t in range(0, len(others), TILE):
                    h, o = homes[s : s + TILE], others[t : t + TILE]
                    i, j = near_in_block(v[h], v[o], y[h], y[o], block, least_cosine)
                    i, j = h[i], o[j]
                    different = ids[rows][i] != ids[rows][j]
                    i, j = i[different], j[different]
                    count += np.bincount(i, weights[rows][j], size).astype(np.int64)
                    labels = merged_labels(labels, i, j)
            some = np.flatnonzero((count > 0) | (labels != np.arange(size)))
            if len(some):
                yield pa.RecordBatch.from_arrays([pa.array(ids[rows][some]), pa.array(count[some]), pa.array(ids[rows][labels[some]])], ["a", "n", "b"])


def near_vectors(vectors: DataFrame, least_cosine: float = 0.93, key: str = "vec_id", embedding: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every vector: those linked with it, and the smallest key that links reach.

    Vectors link if their labels are equal and their cosine, in double
    precision, is at least ``least_cosine``.  Two such vectors are within the
    proportional budget in one block of coordinates at least; so each block's
    range join finds its part, and every candidate is checked exactly, in the
    first block that has it.  Equal vectors are compared once, for all.

    Null labels, null, empty and zero vectors, and those with a null or
    non-finite component link with nothing; vectors of different lengths
    neither.  Repeated keys stay separate rows, and copies of a row link with
    each other.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"), F.col(embedding).cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = F.coalesce(finite & F.col("label").isNotNull() & F.col("key").isNotNull(), F.lit(False))
    distinct = saved(rows.where(usable).groupBy("label", "embedding").agg(F.min("key").alias("first_id"), F.count("*").alias("n")), "distinct-vectors")

    # a key may repeat with another vector, so cells know vectors by a number of their own
    numbered = saved(distinct.withColumn("number", F.monotonically_increasing_id()), "numbered-vectors")
    plain = numbered.select("label", "embedding", F.col("number").alias("first_id"), "n")
    celled = plain.mapInArrow(lambda it: _cells(it, least_cosine), "label long, embedding array<float>, first_id long, n long, size int, block int, x int, y int, home boolean")
    cell = ["label", "size", "block", "x", "y"]
    crowded = celled.groupBy(*cell).count().where(F.col("count") > CELL_ROWS).select(*cell, F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("parts"))
    one = lambda own, other, role: F.struct(own.alias("own"), other.alias("other"), role.alias("role"))
    zero, parts = F.lit(0), F.col("parts")
    mine = F.pmod(F.xxhash64("first_id"), parts).cast("int")
    all_parts = F.sequence(zero, parts - 1)
    dealt = F.when(parts.isNull(), F.array(one(zero, zero, F.when(F.col("home"), 2).otherwise(1)))).otherwise(
        F.concat(F.transform(all_parts, lambda p: one(p, mine, F.lit(1))), F.when(F.col("home"), F.transform(all_parts, lambda p: one(mine, p, F.lit(0)))).otherwise(F.array().cast("array<struct<own:int,other:int,role:int>>"))))
    groups = celled.join(crowded, cell, "left").select("first_id", "n", "embedding", *cell, F.inline(dealt))
    order = [*cell, "own", "other"]
    links = saved(groups.repartition(*order).sortWithinPartitions(*order).mapInArrow(lambda it: _linked(it, least_cosine), "a long, n long, b long"), "vector-links")

    counts = links.groupBy("a").agg(F.sum("n").alias("linked"))
    parts_of = connected_components(links.select("a", "b"))
    known = numbered.join(counts, F.col("number") == F.col("a"), "left").drop("a").join(parts_of, F.col("number") == F.col("node"), "left")
    known = saved(known.select("label", "embedding", "first_id", F.coalesce("component", "number").alias("part"), (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("n_links")), "known-vectors")
    smallest = known.groupBy("part").agg(F.min("first_id").alias("component_id"))
    found = known.join(smallest, "part").select("label", "embedding", "n_links", "component_id")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    result = rows.where(usable).join(found, ["label", "embedding"]).select("key", "n_links", "component_id").unionByName(alone)
    return result.select(F.col("key").alias(key), "n_links", F.col("component_id").cast("long"), (F.col("key") == F.col("component_id")).alias("kept"))

"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import merged_labels, saved, sorted_groups, text_slices
from tenantwise.llm.graph import connected_components

BITS = 64
#: Fingerprints that share a key beyond this many are dealt out by longer keys.
CROWDED = 4096
QUERIES = 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: a bit is set where over half of the shingles' XXH64 values (seed 42) set it.

    A-Z count as a-z; words are what ASCII white space parts.  Fewer words
    than ``shingle`` make one shingle, and no word at all gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(shingle)), strict=False)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """(key, fingerprint long) of every row of ``docs``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            values = np.array([fingerprint(t.as_py(), shingle) for t in part.column(text)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(values.view(np.int64))], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, fingerprint long").withColumnRenamed("key", key)


def near_pairs(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of 64-bit values that differ in at most ``radius`` bits, in portions.

    The values lie in bit planes: word j of plane p holds bit p of the values
    64j to 64j+63.  One exclusive or compares a plane with a query's bit for 64
    values at once; carry-save counters, one plane for each binary digit, add
    up the differences.  Blocks of 64 in which all are beyond the radius, for
    each query of the portion, are left out of the remaining planes.
    """
    n, size = len(values), -(-len(values) // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    varying = np.flatnonzero(bits.min(axis=0) != bits.max(axis=0))
    padded = np.zeros((len(varying), size * 64), np.uint8)
    padded[:, :n] = bits[:, varying].T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    digits = radius.bit_length()
    for first in range(0, n, QUERIES):
        asked = np.where(bits[first : first + QUERIES, varying], full, np.uint64(0)).T
        blocks = np.arange(first // 64, size)  # earlier ones have met these queries
        count = [np.zeros((asked.shape[1], len(blocks)), np.uint64) for _ in range(digits)]
        beyond = np.zeros_like(count[0]) if digits else np.zeros((asked.shape[1], len(blocks)), np.uint64)
        for p, plane in enumerate(planes):
            carry = plane[blocks][None, :] ^ asked[p][:, None]
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            beyond |= carry
            if p % 8 == 7 and not (live := (beyond != full).any(axis=0)).all():
                blocks, beyond, count = blocks[live], beyond[:, live], [c[:, live] for c in count]
                if not len(blocks):
                    break
        if not len(blocks):
            continue
        # counters hold up to 2**digits - 1; what lies between that and the radius is beyond it too
        more, equal = np.zeros_like(beyond), np.full_like(beyond, full)
        for d in reversed(range(digits)):
            if radius >> d & 1:
                equal &= count[d]
            else:
                more |= equal & count[d]
                equal &= ~count[d]
        near = ~(beyond | more)
        q, b = np.nonzero(near)
        hits = np.unpackbits(near[q, b].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        row, bit = np.nonzero(hits)
        i, j = first + q[row], blocks[b[row]] * 64 + bit
        keep = (j > i) & (j < n)
        yield i[keep], j[keep]


def agreeing_masks(positions: list[int], radius: int) -> list[int]:
    """Masks over bit positions of which two values within the radius agree on at least one.

    Of radius + 2 parts at least two are free of differences, whichever they are.
    """
    parts = np.array_split(np.array(positions), radius + 2)
    masks = [sum(1 << int(i) for x in pair for i in x) for pair in combinations(parts, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Enough links to connect what is near: never more than there are values in a group."""
    for table, starts in sorted_groups(batches, ["mask", "shared", "mask2", "shared2"]):
        values, ids = table.column("fingerprint").to_numpy().view(np.uint64), table.column("first_id").to_numpy()
        a, b = [], []
        for g in np.flatnonzero(np.diff(starts) > 1):
            own = slice(starts[g], starts[g + 1])
            labels = np.arange(own.stop - own.start)
            for i, j in near_pairs(values[own], radius):
                labels = merged_labels(labels, i, j)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            a.append(ids[own][moved])
            b.append(ids[own][labels[moved]])
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])


def linked_fingerprints(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b) between rows of ``distinct`` (fingerprint, first_id): they connect all that lie within ``radius`` bits.

    Rows meet by the bits that they share.  A crowded key is dealt out again
    by parts of its remaining bits; then so few bits are free that a group's
    distinct fingerprints fit one task whatever the size of the corpus.
    """
    masks = agreeing_masks(list(range(BITS)), radius)
    finer = [agreeing_masks([i for i in range(BITS) if not m >> i & 1], radius) for m in masks]
    keyed = distinct.select("*", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("mask", "shared"))
    crowded = keyed.groupBy("mask", "shared").count().where(F.col("count") > CROWDED).select("mask", "shared", F.lit(True).alias("crowded"))
    longer = F.array(*[F.array(*[F.lit(m) for m in f]) for f in finer])[F.col("mask")]
    dealt = keyed.join(crowded, ["mask", "shared"], "left").select(
        "fingerprint", "first_id", "mask", "shared",
        F.posexplode(F.when(F.col("crowded"), F.transform(longer, lambda m: F.col("fingerprint").bitwiseAND(m))).otherwise(F.array(F.lit(0).cast("long")))).alias("mask2", "shared2"),
    )
    order = ["mask", "shared", "mask2", "shared2"]
    return dealt.repartition(*order).sortWithinPartitions(*order, "first_id").mapInArrow(lambda it: _links(it, radius), "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every row of ``docs`` with its fingerprint and group: (key, fingerprint long, component_id).

    Fingerprints link when they differ in at most ``radius`` bits, and a group
    is all that links reach; its id is its smallest key.  Rows without a word
    (null, empty, white space) have fingerprint 0 and group like any other.
    Repeated keys stay separate rows.  A null key is kept, with a group of its
    own fingerprint's others if there are any, else null.  ``docs`` may have
    any further columns; an empty table gives an empty result.
    """
    each = saved(fingerprints(docs, key, text, shingle), "fingerprints")
    distinct = saved(each.groupBy("fingerprint").agg(F.min(key).alias("first_id")), "distinct-fingerprints")
    known = distinct.where("first_id is not null")
    groups = connected_components(linked_fingerprints(known, radius))
    named = distinct.join(groups, distinct["first_id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return each.join(named, "fingerprint").select(key, "fingerprint", "component_id")

"""Exact duplicates by an extendible-hash index in the shared folder.

Each task first merges the equal texts of its own stretch of the input, so a
text that a third of all documents share travels once for each stretch.  The
index's directory then tells which bucket holds a hash: it doubles until no
bucket is overfull.  One owner task takes each bucket's range of hashes, chains
the texts that share a hash, and compares their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import saved, text_slices

#: Text and rows that a task holds at once to find copies next to each other.
STRETCH_BYTES = 32 << 20
STRETCH_ROWS = 200_000
#: Text in one bucket, which is one owner task's work; buckets of very large corpora hold more, so that the directory stays small.
BUCKET_BYTES = 64 << 20
BUCKETS = 1 << 16
#: The directory never has more than 2 ** DEEPEST entries.  A bucket that is still overfull has longer chains.
DEEPEST = 20

WHITE = b"\t\n\x0b\x0c\r "


def normalised(text: bytes) -> bytes:
    """The text with one space for each run of white space, at its ends too."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * (text[0] in WHITE) + b" ".join(words) + b" " * (text[-1] in WHITE)


def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they hold STRETCH_BYTES of text or STRETCH_ROWS rows."""
    held: list[pa.RecordBatch] = []
    size = rows = 0
    for part in text_slices(batches, "text"):
        held.append(part)
        size, rows = size + part.nbytes, rows + part.num_rows
        if size > STRETCH_BYTES or rows > STRETCH_ROWS:
            yield pa.Table.from_batches(held)
            held, size, rows = [], 0, 0
    if held:
        yield pa.Table.from_batches(held)


def merged_stretches(rows: DataFrame, hash_bits: int) -> DataFrame:
    """Every document with its number and its page, the first document of its stretch with this text.

    The page's own row also has the text, its hash, its digest, how many
    documents it stands for, and the key and number of the first of them.
    """
    kind = rows.schema["key"].dataType.simpleString()

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for stretch in stretches(batches):
            keys = stretch.column("key").to_pylist()
            pages: dict[bytes, int] = {}
            page = [pages.setdefault(normalised(t or b""), i) for i, t in enumerate(stretch.column("text").cast(pa.binary()).to_pylist())]
            first: dict[int, tuple] = {}
            for i, p in enumerate(page):
                own = (keys[i] is None, keys[i], i)
                first[p] = min(first.get(p, own), own)
            copies = np.bincount(page, minlength=len(page))
            out = {name: [None] * len(page) for name in ("text", "size", "hash", "sha256", "copies", "first_key", "first_row")}
            for text, p in pages.items():
                digest = hashlib.sha256(text)
                out["text"][p], out["size"][p], out["sha256"][p] = text, len(text), digest.hexdigest()
                out["hash"][p] = int.from_bytes(digest.digest()[:8]) >> 64 - hash_bits << 63 - hash_bits
                out["copies"][p], out["first_key"][p], out["first_row"][p] = int(copies[p]), first[p][1], number + first[p][2]
            at = np.arange(number, number + len(page))
            yield from pa.table({
                "key": stretch.column("key"), "row": at, "page": number + np.array(page, np.int64), "text": pa.array(out["text"], pa.binary()).cast(pa.string()),
                "size": pa.array(out["size"], pa.int64()), "hash": pa.array(out["hash"], pa.int64()), "sha256": pa.array(out["sha256"], pa.string()), "copies": pa.array(out["copies"], pa.int64()),
                "first_key": pa.array(out["first_key"], stretch.schema.field("key").type), "first_row": pa.array(out["first_row"], pa.int64()),
            }).to_batches()
            number += len(page)

    return rows.mapInArrow(merge, f"key {kind}, row long, page long, text string, size long, hash long, sha256 string, copies long, first_key {kind}, first_row long")


def grown_directory(pages: DataFrame, bucket_bytes: int) -> tuple[int, np.ndarray]:
    """The directory's depth, and the bucket of each value of a hash's leading ``depth`` bits.

    It doubles while a bucket with different hashes holds more text than it
    should.  Half of an overfull bucket goes to a new one; two entries share any other.
    """
    total = pages.agg(F.sum("size")).first()[0] or 0
    capacity = max(bucket_bytes, total // BUCKETS)
    depth = min(DEEPEST, (total // capacity).bit_length())
    bucket = np.arange(1 << depth)
    while True:
        filled = pages.groupBy(F.shiftright("hash", 63 - depth).alias("entry")).agg(F.sum("size").alias("size"), (F.min("hash") < F.max("hash")).alias("parts"))
        overfull = np.zeros(1 << depth, bool)
        overfull[[r["entry"] for r in filled.where(F.col("parts") & (F.col("size") > capacity)).collect()]] = True
        if depth == DEEPEST or not overfull.any():
            return depth, np.unique(bucket, return_inverse=True)[1]
        bucket, overfull, depth = np.repeat(2 * bucket, 2), np.repeat(overfull, 2), depth + 1
        bucket[1::2] += overfull[1::2]


def compared_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For pages sorted by hash: which document each one's text is kept in, and how many have that text."""
    now, chain = None, {}
    out: list[tuple] = []

    def rows() -> Iterator[tuple]:
        for pages, size, (_, key, row), digest in chain.values():
            yield from ((page, key, row, size, digest) for page in pages)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)], ["page", "keep_key", "keep_row", "group_size", "sha256"])

    for part in text_slices(batches, "text"):
        kinds = [pa.int64(), part.schema.field("first_key").type, pa.int64(), pa.int64(), pa.string()]
        columns = [part.column(c).to_pylist() for c in ("hash", "page", "copies", "first_key", "first_row", "sha256")]
        for text, hashed, page, copies, key, row, digest in zip(part.column("text").cast(pa.binary()).to_pylist(), *columns, strict=True):
            if hashed != now:
                out += rows()
                now, chain = hashed, {}
            own = (key is None, key, row)
            if text in chain:
                pages, size, first, _ = chain[text]
                pages.append(page)
                chain[text] = pages, size + copies, min(first, own), digest
            else:
                chain[text] = [page], copies, own, digest
        if out:
            yield batch()
            out = []
    out += rows()
    if out:
        yield batch()


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", bucket_bytes: int = BUCKET_BYTES, hash_bits: int = 63) -> DataFrame:
    """(key, keep_id, group_size, kept, text_sha256) of every document.

    Texts are equal when they are identical after each run of ASCII white
    space has become one space; null counts as empty.  Of equal texts the row
    with the smallest key is kept, null keys last, and exactly one where keys
    repeat.  text_sha256 is the digest of the text with single spaces.
    Further columns are ignored; an empty table gives an empty result.  Fewer
    ``hash_bits`` give longer chains and the same result.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = saved(merged_stretches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), hash_bits), "merged-texts")
    pages = rows.where(F.col("hash").isNotNull())
    depth, buckets = grown_directory(pages, bucket_bytes)

    @F.pandas_udf("int")
    def bucket(hashed: pd.Series) -> pd.Series:
        return pd.Series(buckets[hashed.to_numpy() >> 63 - depth].astype(np.int32))

    owned = pages.select("text", "hash", "page", "copies", "first_key", "first_row", "sha256").repartitionById(int(buckets.max()) + 1, bucket("hash")).sortWithinPartitions("hash", "page")
    index = saved(owned.mapInArrow(compared_chains, f"page long, keep_key {kind}, keep_row long, group_size long, sha256 string"), "text-index")
    return rows.select("key", "row", "page").join(index, "page").select(
        F.col("key").alias(key), F.col("keep_key").alias("keep_id"), "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256"))

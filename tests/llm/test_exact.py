"""Exact duplicates against a plain grouping of normalised texts."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenantwise.llm import exact
from tests.llm.rows import odd_documents


def plain_copies(rows):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(key)
    out = Counter()
    for text, keys in groups.items():
        first = min((k for k in keys if k is not None), default=None)
        for n, k in enumerate(sorted(keys, key=lambda k: (k is None, k))):
            out[k, first, len(keys), n == 0, hashlib.sha256(text.encode()).hexdigest()] += 1
    return out


@pytest.mark.parametrize("bits, size", [(63, 64 << 20), (3, 64 << 20), (63, 2000), (6, 500)])
def test_equals_plain_grouping(spark, bits, size):
    """Also where few hash bits give long chains, and where small buckets make the directory double."""
    rows, docs = odd_documents(spark)
    found = exact.exact_copies(docs, bucket_bytes=size, hash_bits=bits).collect()
    assert Counter(tuple(r) for r in found) == plain_copies(rows)


def test_directory_splits_overfull_buckets_alone(spark):
    """Most hashes begin alike: only their bucket splits, and one hash that fills a bucket alone stays whole."""
    hashes = [5 << 58] * 50 + [(3 << 58) + (i << 53) for i in range(32)] + [40 << 57]
    pages = spark.createDataFrame([(h, 10) for h in hashes], "hash long, size long")
    depth, bucket = exact.grown_directory(pages, 100)
    assert len(bucket) == 1 << depth
    own = Counter(bucket[np.array(hashes) >> 63 - depth].tolist())
    full = bucket[5 << 58 >> 63 - depth]
    assert all(n <= 10 for b, n in own.items() if b != full) and own[full] >= 50
    assert (np.diff(bucket) >= 0).all() and len(set(bucket.tolist())) < len(bucket)


def test_empty_table(spark):
    _, docs = odd_documents(spark)
    assert exact.exact_copies(docs.where(F.lit(False))).collect() == []

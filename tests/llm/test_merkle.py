"""Merkle proofs against a tree built in plain Python."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tenantwise.llm import merkle
from tests.llm.rows import odd_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(key, source, lang, n_chars, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, source, lang, n_chars, text)))


def root_and_proofs(nodes):
    """The root of a list of digests, and each one's siblings by level as (before, after)."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, place in enumerate(at):
            run = level[place // 8 * 8 : place // 8 * 8 + 8]
            proofs[i].append((run[: place % 8], run[place % 8 + 1 :]))
            at[i] = place // 8
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], proofs


def plain_manifest(rows, altered):
    groups = defaultdict(list)
    for key, text, lang, source, n_chars, *_ in rows:
        new = text.replace("A", "a") if text and altered(key) else text
        groups[lang].append((key is not None, key or 0, leaf(key, source, lang, n_chars, text), leaf(key, source, lang, n_chars, new), key))
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: root_and_proofs([r[2] for r in sorted(groups[g])]) for g in order}
    root, above = root_and_proofs([trees[g][0] for g in order])
    out = Counter()
    for g, upper in zip(order, above, strict=True):
        for (_, _, own, claimed, key), lower in zip(sorted(groups[g]), trees[g][1], strict=True):
            steps = lower + upper
            for before, after in steps:
                claimed = digest(*before, claimed, *after)
            out[key, own, trees[g][0], root, digest(*(x for b, a in steps for x in b + a)), claimed, claimed == root] += 1
    return out


@pytest.mark.parametrize("where", ["true", "lang = 'en'", "page = 1", "lang is null or page < 9", "page in (1, 2)"])
def test_equals_plain_tree(spark, where):
    """Whole tables, one group, one row, and groups of one row."""
    rows, docs = odd_documents(spark)
    docs = docs.where(where)
    rows = [tuple(r) for r in docs.collect()]
    altered = F.when(F.col("doc_id") % 3 == 0, F.translate("text", "A", "a")).otherwise(F.col("text"))
    found = merkle.manifest(docs, received={"text": altered}).collect()
    assert Counter(tuple(r) for r in found) == plain_manifest(rows, lambda key: key is not None and key % 3 == 0)


def test_untouched_table_is_verified(spark):
    _, docs = odd_documents(spark)
    assert {r["verified"] for r in merkle.manifest(docs).collect()} == {True}


def test_tall_tree(spark):
    """More levels than one jump spans."""
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), F.lit("A").alias("text"))
    found = merkle.manifest(docs).collect()
    assert Counter(tuple(r) for r in found) == plain_manifest([(i, "A", "en", "s", 1) for i in range(5000)], lambda key: False)


def test_empty_table(spark):
    _, docs = odd_documents(spark)
    assert merkle.manifest(docs.where(F.lit(False))).collect() == []

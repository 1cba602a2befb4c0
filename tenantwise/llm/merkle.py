"""A Merkle manifest of a dataset: one digest that stands for every row, and each row's proof.

The tree has runs of eight.  Each group of rows has a tree of its own, and the
groups' roots have one above them.  Proofs come by pointer jumping: every inner
node holds the siblings on its way to an ancestor, and each self-join doubles
that way, so a tree of any height needs a handful of joins.  The eight rows of
a run share all but the last step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.ranking import sequence_numbers
from tenantwise.llm.common import saved

RUN = 8
STEP = "struct<before: string, after: string>"


def field(value: Column) -> Column:
    """A value as a digest takes it: its length in bytes and itself, so that no two rows read alike."""
    value = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def digest_of(values: Sequence[Column]) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def beside(run: Column, place: Column) -> Column:
    """The digests of a run before and after a place that counts from 0."""
    return F.struct(joined(F.slice(run, F.lit(1), place)).alias("before"), joined(F.slice(run, place + 2, F.lit(RUN))).alias("after"))


def climb(nodes: DataFrame, height: int, name: str) -> tuple[DataFrame, DataFrame]:
    """Hash runs of nodes until each tree has one left.

    ``nodes`` are (tree, place, size, node, digest), size being the number of
    nodes beside it and itself.  Returns what is left, and the links (node, up, step).
    """
    left, links = [], []
    for level in range(height + 1):
        left.append(nodes.where("size = 1"))
        if level == height:
            break
        run = F.array_sort(F.collect_list(F.struct("place", "node", "digest")))
        parents = nodes.where("size > 1").groupBy("tree", "size", F.floor(F.col("place") / RUN).alias("run")).agg(run.alias("children"))
        parents = saved(parents.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / RUN).alias("size"), "children",
                                       F.concat_ws("/", F.lit(f"{name}{level + 1}"), "tree", "run").alias("node"), F.sha2(joined(F.col("children.digest")), 256).alias("digest")), "tree-level")
        links.append(parents.select(F.posexplode("children").alias("at", "child"), F.col("node").alias("up"), F.col("children.digest").alias("run"))
                     .select(F.col("child.node").alias("node"), "up", beside(F.col("run"), F.col("at")).alias("step")))
        nodes = parents.drop("children")
    return union(left), union(links) if links else None


def union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def levels(size: int) -> int:
    """How often a run of nodes is hashed until one is left."""
    n = 0
    while size > 1:
        size, n = -(-size // RUN), n + 1
    return n


def ways_to_root(links: DataFrame, root: str, height: int) -> DataFrame:
    """(node, path): the siblings at every level from each node to the root, by doubling the distance that a pointer spans."""
    pointers = saved(links.select("node", "up", F.array("step").alias("path")), "pointers")
    span = 1
    while span < height:
        arrived = pointers.where(F.col("up") == root)
        further = pointers.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("rest"))
        jumped = pointers.where(F.col("up") != root).join(further, "up").select("node", F.col("next").alias("up"), F.concat("path", "rest").alias("path"))
        pointers, span = saved(arrived.unionByName(jumped), "pointers"), 2 * span
    return pointers.select("node", "path")


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), key: str = "doc_id", group: str = "lang",
             received: Mapping[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    A leaf is the SHA-256 of the named columns, with their lengths.  Leaves of
    one ``group`` value lie in the order of the key and give its subroot, and
    the subroots, null first and then in the order of their bytes, give the
    root.  ``received`` gives other values for some columns, those of a copy
    that is to be checked: folded_root follows from them and the row's proof,
    and verified says whether it is the root.
    Null keys lie first, and rows with one key in the order of their digests;
    rows that are equal throughout have one leaf each.  Further columns are
    ignored; an empty table gives an empty result.
    """
    received = received or {}
    leaves = saved(docs.select(
        F.col(key).alias("key"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        digest_of([F.col(c) for c in columns]).alias("leaf"), digest_of([received.get(c, F.col(c)) for c in columns]).alias("claimed")), "leaves")
    numbered = sequence_numbers(leaves, [F.col("key").asc(), F.col("leaf").asc()], ["tree"], col="place")
    run = F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "claimed")))
    runs = saved(numbered.groupBy("tree", F.floor((F.col("place") - 1) / RUN).alias("place")).agg(run.alias("leaves")), "runs-of-rows")
    trees = saved(sequence_numbers(runs.groupBy("tree").agg(F.sum(F.size("leaves")).alias("rows"), F.count("*").alias("size")), [F.col("tree").asc()], col="number"), "trees")
    most, count = trees.agg(F.max("size"), F.count("*")).first()

    node = F.concat_ws("/", F.lit("run"), "number", "place")
    runs = runs.join(trees, "tree").withColumn("node", node)
    digest = F.when(F.col("rows") == 1, F.col("leaves.leaf")[0]).otherwise(F.sha2(joined(F.col("leaves.leaf")), 256))
    subroots, links = climb(runs.select(F.col("number").alias("tree"), "place", "size", "node", digest.alias("digest")), levels(most or 0), "group")
    subroots = saved(subroots, "subroots")
    roots, above = climb(subroots.select(F.lit(0).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(count).alias("size"), "node", "digest"), levels(count), "all")
    root = roots.select("node", "digest").first() or ("", "")
    links = union([x for x in (links, above) if x is not None] or [runs.select("node", F.col("node").alias("up"), F.lit(None).cast(STEP).alias("step")).where("false")])
    ways = ways_to_root(links, root[0], levels(most or 0) + levels(count))

    nothing = F.array().cast(f"array<{STEP}>")
    rows = (runs.join(ways, "node", "left").join(subroots.select(F.col("tree").alias("number"), F.col("digest").alias("subroot")), "number")
            .select("rows", "subroot", F.col("leaves.leaf").alias("run"), F.coalesce("path", nothing).alias("path"), F.posexplode("leaves").alias("at", "own")))
    own = F.when(F.col("rows") > 1, F.array(beside(F.col("run"), F.col("at")))).otherwise(nothing)
    proven = rows.select("subroot", "own", F.concat(own, "path").alias("path"))
    folded = F.aggregate("path", F.col("own.claimed"), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
    siblings = joined(F.transform("path", lambda step: F.concat(step["before"], step["after"])))
    return proven.select(F.col("own.key").alias(key), F.col("own.leaf").alias("leaf"), "subroot", F.lit(root[1]).alias("root"),
                         F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

"""Isolation forest on daily marketing records, and exact Shapley attributions.

Follows Liu, Ting and Zhou, "Isolation Forest" (ICDM 2008): each of 100
trees is grown on psi = min(256, n) sampled rows to depth ceil(log2 psi), and
a row's score is s = 2^(-E[h] / c(psi)), where h is its path length.

Spark does the heavy lifting:

* training rows: each tree draws its psi rows from all of the tenant's rows,
  those with the smallest hash of (seed, tree, record_id).  A hash threshold
  first thins the rows to somewhat more than psi for each tree, then a top-k
  keeps psi, so no tenant is ever collected whole;
* fitting: ``applyInPandas`` per tenant, giving a node table (one row
  per tree node);
* scoring: ``cogroup`` of the rows and the node table on (tenant, salt),
  where a large tenant is split into salts of at most ``ROWS_PER_GROUP``
  rows and its model is replicated per salt;
* the flag: a row is an outlier when its score exceeds the tenant's
  approximate 95th percentile (contamination 0.05).

Attributions use exact Shapley values of the expected path length over the
three features (8 coalitions), where an absent feature is averaged over
both branches weighted by the training rows that went each way.  They are
computed for flagged rows only.  The draws differ from other
implementations, so flagged rows need not match theirs one for one.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.functions.ranking import top_k
from tenantwise.plans.warehouse import Warehouse
from tenantwise.session import stored_once

# The pandas functions below run on Python workers.  Shipping this module by
# value lets them run even where the package is not installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("spend", "conversions", "revenue_attributed")
N_TREES = 100
MAX_SAMPLES = 256
SEED = 42
CONTAMINATION = 0.05
MIN_ROWS = 20
DRAWN_PER_TREE = MAX_SAMPLES + 8 * 16  # expected, before the smallest hashes are kept: eight standard deviations more
ROWS_PER_GROUP = 100_000
EULER_GAMMA = 0.5772156649015329

NODE_SCHEMA = ("company_id long, tree int, node int, feature int, threshold double, "
               "left_child int, right_child int, size long, depth int, psi int")


def average_path(n):
    """c(n): average unsuccessful-search path length in a binary search tree of n points."""
    n = np.asarray(n, dtype=float)
    out = np.zeros_like(n)
    big = n > 2
    out[big] = 2.0 * (np.log(n[big] - 1.0) + EULER_GAMMA) - 2.0 * (n[big] - 1.0) / n[big]
    out[n == 2] = 1.0
    return out


# ------------------------------------------------------------------- fitting
def _grow_tree(x: np.ndarray, rng: np.random.Generator, limit: int):
    feature, threshold, left, right, size, depth = [], [], [], [], [], []
    columns = x.T.tolist()  # most nodes hold few points, for which plain lists are faster than arrays
    stack = [(list(range(len(x))), 0, None, None)]
    while stack:
        idx, d, parent, side = stack.pop()
        node = len(feature)
        if parent is not None:
            (left if side == 0 else right)[parent] = node
        feature.append(-1), threshold.append(0.0), left.append(-1), right.append(-1)
        size.append(len(idx)), depth.append(d)
        if d >= limit or len(idx) <= 1:
            continue
        spans = []
        for f, column in enumerate(columns):
            points = [column[i] for i in idx]
            lo, hi = min(points), max(points)
            if hi > lo:
                spans.append((f, lo, hi))
        if not spans:
            continue
        f, lo, hi = spans[int(rng.integers(len(spans)))]
        t = float(rng.uniform(lo, hi))
        feature[node], threshold[node] = f, t
        column = columns[f]
        stack.append(([i for i in idx if not column[i] < t], d + 1, node, 1))
        stack.append(([i for i in idx if column[i] < t], d + 1, node, 0))
    return feature, threshold, left, right, size, depth


def fit_forest(samples: pd.DataFrame) -> pd.DataFrame:
    """Grow the trees of one tenant from the rows drawn for each: at most N_TREES x MAX_SAMPLES rows."""
    samples = samples.sort_values(["tree", "record_id", *FEATURES])
    company, x, trees = int(samples["company_id"].iloc[0]), samples[list(FEATURES)].to_numpy(dtype=float), samples["tree"].to_numpy()
    starts = np.flatnonzero(np.diff(trees, prepend=trees[0] - 1))
    columns: list[list] = [[] for _ in range(9)]
    for start, end in zip(starts, [*starts[1:], len(x)], strict=True):
        tree, psi = int(trees[start]), int(end - start)
        limit = int(math.ceil(math.log2(psi))) if psi > 1 else 0
        nodes = _grow_tree(x[start:end], np.random.default_rng([SEED, company, tree]), limit)
        n = len(nodes[0])
        for column, values in zip(columns, ([tree] * n, range(n), *nodes, [psi] * n), strict=True):
            column.extend(values)
    names = ("tree", "node", "feature", "threshold", "left_child", "right_child", "size", "depth", "psi")
    out = pd.DataFrame(dict(zip(names, columns, strict=True)))
    out.insert(0, "company_id", company)
    return out


def fit_tree(sample: pd.DataFrame) -> pd.DataFrame:
    """Grow one tree of one tenant from the rows drawn for it."""
    return fit_forest(sample)


@dataclass
class Nodes:
    """The nodes of all trees of a forest, one after the other; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    inner: np.ndarray

    @property
    def leaf_value(self) -> np.ndarray:
        return self.depth + average_path(self.size)


def forest_nodes(model: pd.DataFrame) -> Nodes:
    m = model.sort_values(["tree", "node"])
    roots = np.flatnonzero(m["node"].to_numpy() == 0)
    start = np.repeat(roots, np.diff([*roots, len(m)]))
    feature, own = m["feature"].to_numpy(), np.arange(len(m))
    inner = feature >= 0
    left, right = (np.where(inner, m[side].to_numpy() + start, own) for side in ("left_child", "right_child"))
    return Nodes(roots, np.where(inner, feature, 0), m["threshold"].to_numpy(), left, right, m["size"].to_numpy(), m["depth"].to_numpy(), inner)


def _in_parts(x: np.ndarray, rows: int):
    return (x[i : i + rows] for i in range(0, max(len(x), 1), rows))


def path_lengths(model: pd.DataFrame, x: np.ndarray) -> np.ndarray:
    """Mean path length of each row over the forest: some rows go down all trees at once."""
    trees = forest_nodes(model)
    value, found = trees.leaf_value, []
    for part in _in_parts(x, 2048):
        node, row = np.repeat(trees.roots[:, None], len(part), axis=1), np.arange(len(part))
        for _ in range(int(trees.depth.max())):
            node = np.where(part[row, trees.feature[node]] < trees.threshold[node], trees.left[node], trees.right[node])
        found.append(np.cumsum(value[node], axis=0)[-1] / len(trees.roots))
    return np.concatenate(found)


def coalition_values(model: pd.DataFrame, x: np.ndarray) -> dict[frozenset, np.ndarray]:
    """Expected path length of each row for every coalition of known features.

    A split on a known feature follows the row; a split on an unknown one
    averages both children weighted by the training rows that reached them.
    Values go up all trees at once, level by level.
    """
    m = x.shape[1]
    coalitions = [frozenset(c) for k in range(m + 1) for c in combinations(range(m), k)]
    trees = forest_nodes(model)
    levels = [np.flatnonzero(trees.inner & (trees.depth == d)) for d in reversed(range(int(trees.depth.max())))]
    out: dict[frozenset, list[np.ndarray]] = {s: [] for s in coalitions}
    for part in _in_parts(x, 64):
        below = [part.T[trees.feature[level]] < trees.threshold[level, None] for level in levels]
        for s in coalitions:
            value = np.repeat(trees.leaf_value[:, None], len(part), axis=1)
            for level, is_left in zip(levels, below, strict=True):
                left, right = value[trees.left[level]], value[trees.right[level]]
                to_left, to_right = (trees.size[side[level]][:, None] for side in (trees.left, trees.right))
                mean = (to_left * left + to_right * right) / np.maximum(to_left + to_right, 1)
                known = np.isin(trees.feature[level], list(s))[:, None]
                value[level] = np.where(known, np.where(is_left, left, right), mean)
            out[s].append(np.cumsum(value[trees.roots], axis=0)[-1] / len(trees.roots))
    return {s: np.concatenate(parts) for s, parts in out.items()}


def shapley_values(values: dict[frozenset, np.ndarray], m: int) -> np.ndarray:
    """Exact Shapley values from coalition values; rows sum to v(all) - v(none)."""
    phi = np.zeros((len(next(iter(values.values()))), m))
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for k in range(m):
            weight = math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m)
            for c in combinations(others, k):
                s = frozenset(c)
                phi[:, i] += weight * (values[s | {i}] - values[s])
    return phi


# ------------------------------------------------------------------- Spark
def complete_rows(wh: Warehouse) -> DataFrame:
    fm = wh.fact_marketing
    cols = [F.col(c).cast("double").alias(c) for c in FEATURES]
    rows = fm.select("company_id", "record_id", "date", *cols)
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return rows.filter(ok)


def training_rows(rows: DataFrame) -> DataFrame:
    """The rows of each tree: up to MAX_SAMPLES drawn from all rows of a tenant that has at least MIN_ROWS."""
    sizes = rows.groupBy("company_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= MIN_ROWS)
    share = F.least(F.lit(1.0), F.lit(float(DRAWN_PER_TREE)) / F.col("_n"))
    draws = F.transform(F.sequence(F.lit(0), F.lit(N_TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.xxhash64(F.lit(SEED), t, F.col("record_id")).alias("_h")))
    drawn = rows.join(sizes, "company_id").select("company_id", "record_id", *FEATURES, F.inline(F.filter(
        draws, lambda d: F.pmod(d["_h"], F.lit(1 << 40)) < share * float(1 << 40))))
    order = [F.pmod(F.col("_h"), F.lit(1 << 40)), F.col("record_id"), *[F.col(c) for c in FEATURES]]
    # a tenant's draws are few whatever its size, so they meet once, for choosing and for growing trees
    return top_k(drawn.repartition("company_id"), ["company_id", "tree"], order, MAX_SAMPLES, rank_col="_r").select(
        "company_id", "tree", "record_id", *FEATURES)


def fit_forests(rows: DataFrame) -> DataFrame:
    """Node table of every tenant's forest (tenants with at least MIN_ROWS complete rows)."""
    return training_rows(rows).groupBy("company_id").applyInPandas(fit_forest, NODE_SCHEMA)


def _salted(rows: DataFrame, model: DataFrame) -> tuple[DataFrame, DataFrame]:
    sizes = rows.groupBy("company_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(ROWS_PER_GROUP)).cast("int").alias("_salts"))
    salted_rows = rows.join(sizes, "company_id").withColumn(
        "salt", F.pmod(F.xxhash64(F.col("record_id")), F.col("_salts")).cast("int")).drop("_salts")
    salted_model = model.join(sizes, "company_id").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return salted_rows, salted_model


def _score_group(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    out = rows.drop(columns="salt").assign(score=np.zeros(len(rows)))
    if rows.empty or model.empty:
        return out.iloc[:0]
    psi = int(model["psi"].iloc[0])
    h = path_lengths(model, rows[list(FEATURES)].to_numpy(dtype=float))
    out["score"] = np.power(2.0, -h / (float(average_path(np.array([psi]))[0]) or 1.0))
    return out


def score_rows(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Every row with all of its columns and its score; repeated records stay as often as they are."""
    salted_rows, salted_model = _salted(rows, model)
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in salted_rows.drop("salt").schema]
    return (salted_rows.groupBy("company_id", "salt")
            .cogroup(salted_model.groupBy("company_id", "salt"))
            .applyInPandas(_score_group, ", ".join(fields) + ", score double"))


def isolation_forest_anomalies(wh: Warehouse) -> DataFrame:
    """Marketing records flagged by each tenant's forest, with feature values and tenant means."""
    rows = complete_rows(wh)
    return flagged_rows(rows, fit_forests(rows))


def flagged_rows(rows: DataFrame, model: DataFrame) -> DataFrame:
    """The rows that a fitted forest scores above the tenant's usual range."""
    scored = score_rows(rows, model)
    cut = scored.groupBy("company_id").agg(
        F.percentile_approx("score", 1.0 - CONTAMINATION, 10000).alias("_cut"))
    means = rows.groupBy("company_id").agg(*[F.avg(c).alias(f"_mean_{c}") for c in FEATURES])
    j = scored.join(cut, "company_id").withColumn("if_score", F.round(F.col("_cut") - F.col("score"), 4))
    flagged = j.filter(F.col("if_score") < 0).join(means, "company_id")
    fv = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.round(F.col(c), 2))])
    fm = F.create_map(*[x for c in FEATURES for x in (F.lit(c), F.round(F.col(f"_mean_{c}"), 2))])
    return flagged.select(
        "company_id", "record_id", F.lit("marketing").alias("domain"), F.lit("pattern_anomaly").alias("type"),
        F.lit("medium").alias("severity"), F.lit("isolation_forest").alias("method"), "date",
        F.round(F.col("spend"), 2).alias("value"), "if_score", fv.alias("feature_values"),
        fm.alias("feature_means"),
        F.concat(F.lit("Unusual mix of spend, conversions and attributed revenue (score "),
                 F.format_number(F.col("if_score"), 4), F.lit(")")).alias("message"))


def _attribute_group(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    if rows.empty or model.empty:
        return pd.DataFrame(columns=["company_id", "record_id", *[f"shap_{c}" for c in FEATURES]])
    x = rows[list(FEATURES)].to_numpy(dtype=float)
    phi = shapley_values(coalition_values(model, x), len(FEATURES))
    out = pd.DataFrame({"company_id": rows["company_id"].to_numpy(), "record_id": rows["record_id"].to_numpy()})
    for i, c in enumerate(FEATURES):
        out[f"shap_{c}"] = phi[:, i]
    return out


def ranked_features(targets: DataFrame, model: DataFrame) -> DataFrame:
    """(company_id, record_id, features): each feature's Shapley value in a fitted forest, the strongest first."""
    salted_rows, salted_model = _salted(targets, model)
    schema = "company_id long, record_id long, " + ", ".join(f"shap_{c} double" for c in FEATURES)
    phi = (salted_rows.groupBy("company_id", "salt").cogroup(salted_model.groupBy("company_id", "salt"))
           .applyInPandas(_attribute_group, schema))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(f"shap_{c}"), 4).alias("value"))
                      for c in FEATURES])
    ranked = F.array_sort(pairs, lambda a, b: F.when(F.abs(a["value"]) > F.abs(b["value"]), -1)
                          .when(F.abs(a["value"]) < F.abs(b["value"]), 1).otherwise(0))
    return phi.select("company_id", "record_id", ranked.alias("features"))


def anomaly_attribution(wh: Warehouse, flagged: DataFrame | None = None) -> DataFrame:
    """Shapley value of each feature for every flagged record, and its three strongest features."""
    rows = complete_rows(wh)
    model = stored_once(fit_forests(rows), "forests")
    flagged = flagged if flagged is not None else flagged_rows(rows, model)
    targets = rows.join(flagged.select("company_id", "record_id"), ["company_id", "record_id"], "left_semi")
    features = F.col("features")
    return ranked_features(targets, model).select(
        "company_id", "record_id",
        F.map_from_entries(features).alias("shap_values"),
        F.slice(features, 1, 3).alias("shap_top_features"),
        features[0]["feature"].alias("top_feature"))

"""A quality classifier whose whole model can be read: additive lookup tables over a few counts of the text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import text_slices

FEATURES = (
    "words", "word_length", "longest_word", "distinct_words", "repeated_next", "lines", "distinct_lines", "line_ends",
    "capitals", "digits", "symbols", "sentence_marks", "bars", "beyond_ascii",
)


def _bytes_in(letters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(letters))


CLASSES = np.stack([
    _bytes_in(bytes(range(65, 91))), _bytes_in(b"0123456789"), _bytes_in(b"#*$%&<>@\\^_~={}[]"), _bytes_in(b".,;:!?"), _bytes_in(b"|"), np.arange(256) > 127,
]).astype(np.int64)


def text_features(text: str | None) -> list[float]:
    """FEATURES of a whole text; all but the first ones are shares, so that length alone doesn't move them."""
    raw = (text or "").encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    n, size = max(1, len(words)), max(1, len(raw))
    counts = CLASSES @ np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    return [
        np.log1p(len(words)), sum(map(len, words)) / n, np.log1p(max(map(len, words), default=0)), len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
        len(lines) / n, len(set(lines)) / max(1, len(lines)), sum(x.rstrip()[-1:] in b".!?" for x in lines) / max(1, len(lines)), *(counts / size),
    ]


@dataclass
class AdditiveModel:
    """Log-odds as a sum of table entries: one for each feature's bin and one for each chosen pair of bins."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], side="right") for j, e in enumerate(self.edges)])

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.base)
        for table, b in zip(self.single, bins, strict=True):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[bins[i], bins[j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.log_odds(self.bins(x)), -30, 30)))


def _cut(gain: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The cut of a row of bins that lowers the loss most, and by how much."""
    g, w = np.cumsum(gain), np.cumsum(weight) + 1e-9
    better = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1) - g[-1] ** 2 / (w[-1] + 1)
    return (int(better.argmax()) + 1, float(better.max())) if len(better) else (len(gain), 0.0)


def _small_tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree of two levels over one feature's bins: each bin's step."""
    step = np.zeros(len(gain))
    middle = _cut(gain, weight)[0]
    for part in (slice(0, middle), slice(middle, None)):
        if len(gain[part]):
            cut = _cut(gain[part], weight[part])[0]
            for leaf in (slice(0, cut), slice(cut, None)):
                step[part][leaf] = gain[part][leaf].sum() / (weight[part][leaf].sum() + 1)
    return step


def _pair_tree(gain: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: it cuts the one, then each part by the other."""
    step = np.zeros_like(gain)
    middle = _cut(gain.sum(axis=1), weight.sum(axis=1))[0]
    for part in (slice(0, middle), slice(middle, None)):
        cut = _cut(gain[part].sum(axis=0), weight[part].sum(axis=0))[0]
        for leaf in (slice(0, cut), slice(cut, None)):
            step[part, leaf] = gain[part, leaf].sum() / (weight[part, leaf].sum() + 1)
    return step


def fit_additive(x: np.ndarray, y: np.ndarray, bins: int = 48, rounds: int = 150, rate: float = 0.15, n_pairs: int = 6) -> AdditiveModel:
    """Boost small trees over one feature after the other, round by round, then over the pairs that still help most.

    Without rows the score is 0.5 everywhere; with one class it is near that
    class everywhere.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for c in x.T]
    rate_of_ones = (y.sum() + 0.5) / (len(y) + 1)
    model = AdditiveModel(edges, float(np.log(rate_of_ones / (1 - rate_of_ones))), [np.zeros(len(e) + 1) for e in edges])
    if not len(x) or y.min() == y.max():
        return model
    b = model.bins(x)
    odds = model.log_odds(b)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.single):
            g, w = slopes()
            step = rate * _small_tree(np.bincount(b[j], g, len(table)), np.bincount(b[j], w, len(table)))
            table += step
            odds += step[b[j]]

    def grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.single[i]), len(model.single[j])
        return np.bincount(b[i] * shape[1] + b[j], values, shape[0] * shape[1]).reshape(shape)

    g, w = slopes()
    gains = {}
    for i, j in combinations(range(len(edges)), 2):
        step = _pair_tree(grid(i, j, g), grid(i, j, w))
        gains[i, j] = float((step[b[i], b[j]] * g).sum())
    for pair in sorted(gains, key=gains.get, reverse=True)[:n_pairs]:
        model.pairs[pair] = np.zeros((len(model.single[pair[0]]), len(model.single[pair[1]])))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            g, w = slopes()
            step = rate * _pair_tree(grid(i, j, g), grid(i, j, w))
            table += step
            odds += step[b[i], b[j]]
    return model


def _with_features(docs: DataFrame, key: str, text: str) -> DataFrame:
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array([text_features(t) for t in part.column(text).to_pylist()], pa.list_(pa.float64()))], ["a", "b"])

    return docs.select(key, text).mapInArrow(run, f"key {kind}, features array<double>")


def train_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most: int = 20_000) -> AdditiveModel:
    """Fit the model to labelled documents: all of them, or the ``most`` whose ids have the smallest hashes.

    Rows without a label or text are left out; an id's label is its largest
    if it has several.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.max(label).alias("y"))
        .orderBy(F.xxhash64("key"), "key").limit(most)
    )
    known = docs.where(F.col(text).isNotNull()).select(key, text).join(F.broadcast(chosen.select(F.col("key").alias(key))), key, "left_semi")
    rows = _with_features(known, key, text).join(F.broadcast(chosen), "key").select("key", "features", "y").collect()  # at most ``most`` rows of a few numbers
    rows.sort(key=lambda r: (r["key"], r["features"]))
    x = np.array([r["features"] for r in rows], float).reshape(len(rows), len(FEATURES))
    return fit_additive(x, np.array([float(r["y"] > 0) for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, key: str = "doc_id", text: str = "text", threshold: float = 0.3, keep: bool = False) -> DataFrame:
    """(key, score, predicted) of every whole text, or with ``keep`` the columns of ``docs`` and these two.

    score is 0 to 1, higher for better text; predicted is 1 from ``threshold``
    on.  Null and empty texts are scored as texts of no words.  Repeated keys
    stay separate rows; an empty table gives an empty result.
    """
    if keep:
        added = "score", "predicted"
        docs = docs.drop(*added)
    else:
        docs = docs.select(key, text)
    names = [c for c in docs.columns if keep or c != text]
    fields = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            x = np.array([text_features(t) for t in part.column(text).to_pylist()], float).reshape(-1, len(FEATURES))
            score = model.score(x)
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(score), pa.array((score >= threshold).astype(np.int32))], [*names, "score", "predicted"])

    return docs.mapInArrow(run, f"{fields}, score double, predicted int")

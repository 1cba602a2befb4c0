"""Language identification by a small recurrent network that reads the bytes of a text in both directions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import saved, text_slices

LETTER = regex.compile(r"\p{L}")
#: Bytes that the network reads at a stretch; its memory is empty at each end.
WINDOW = 64
LANES = 2048
UNKNOWN = "und"
#: Documents that a language is learned from at least, however many languages there are.
LEAST = 50
#: Range of the hashes that documents are drawn by.
PLACES = 1 << 40


def windows(text: bytes) -> np.ndarray:
    """A text's bytes in rows of WINDOW, the last one filled up with zeros."""
    rows = np.zeros(-(-len(text) // WINDOW) * WINDOW, np.uint8)
    rows[: len(text)] = np.frombuffer(text, np.uint8)
    return rows.reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Gated recurrent units in two directions; their states give each byte's language.

    The gates are clipped lines in place of sigmoid and tanh, in training as
    well: a few times faster, and languages are told apart as well.
    """

    names: list[str]
    table: list[np.ndarray]  # by direction: what a byte adds to the three gates
    within: list[np.ndarray]  # what the state adds to them
    out: list[np.ndarray]
    bias: np.ndarray

    @classmethod
    def new(cls, names: list[str], size: int = 8, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
        return cls(names, [draw(0.3, 3 * size, 256) for _ in "fb"], [draw(0.4, 3 * size, size) for _ in "fb"], [draw(0.3, len(names), size) for _ in "fb"], np.zeros((len(names), 1), np.float32))

    def states(self, way: int, text: np.ndarray, trace: list | None = None) -> list[np.ndarray]:
        """The state after each byte of ``text`` (WINDOW, lanes), in the order of the text."""
        table, within = self.table[way], self.within[way]
        size = within.shape[1]
        h = np.zeros((size, text.shape[1]), np.float32)
        found: list = [None] * len(text)
        for t in range(len(text)) if not way else reversed(range(len(text))):
            x, u = np.take(table, text[t], axis=1, mode="clip"), within @ h
            gates = x[: 2 * size]
            gates += u[: 2 * size]
            gates *= 0.25
            gates += 0.5
            np.clip(gates, 0, 1, out=gates)
            r, z = gates[:size], gates[size:]
            new = r * u[2 * size :]
            new += x[2 * size :]
            np.clip(new, -1, 1, out=new)
            if trace is not None:
                trace.append((t, h, r, z, new, u[2 * size :]))
            h = h - new
            h *= z
            h += new
            found[t] = h
        return found

    def label(self, forth: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Each language's probability at one place of every lane."""
        p = self.out[0] @ forth
        p += self.out[1] @ back
        p += self.bias
        p -= p.max(axis=0)
        np.exp(p, out=p)
        p /= p.sum(axis=0)
        return p

    def pooled(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Sums of the probabilities over the first ``sizes`` bytes of each row: (rows, languages)."""
        total = np.zeros((len(rows), len(self.names)))
        for first in range(0, len(rows), LANES):
            lanes = slice(first, first + LANES)
            text, left = np.ascontiguousarray(rows[lanes].T).astype(np.intp), sizes[lanes]
            sums = np.zeros((len(self.names), text.shape[1]), np.float32)
            for t, (f, b) in enumerate(zip(self.states(0, text), self.states(1, text), strict=True)):
                p = self.label(f, b)
                sums += p if t < left.min(initial=WINDOW) else p * (left > t)
            total[lanes] = sums.T
        return total

    def gradients(self, text: np.ndarray, target: np.ndarray, weight: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Loss and slopes by backpropagation through time; every byte's target is its text's language."""
        traces: list[list] = [[], []]
        states = [self.states(way, text, traces[way]) for way in (0, 1)]
        wanted = np.eye(len(self.names), dtype=np.float32)[:, target]
        d_out, d_bias, errors, loss = [np.zeros_like(o) for o in self.out], np.zeros_like(self.bias), [], 0.0
        for t in range(len(text)):
            p, w = self.label(states[0][t], states[1][t]), weight[t] / weight.sum()
            loss -= float((np.log((p * wanted).sum(axis=0) + 1e-9) * w).sum())
            e = (p - wanted) * w
            errors.append(e)
            d_bias += e.sum(axis=1, keepdims=True)
            for way in (0, 1):
                d_out[way] += e @ states[way][t].T
        d_table, d_within = [], []
        for way in (0, 1):
            within, size = self.within[way], self.within[way].shape[1]
            dw, dx, dh = np.zeros_like(within), np.zeros((len(text), 3 * size, text.shape[1]), np.float32), 0.0
            for t, h, r, z, new, u in reversed(traces[way]):
                dh = dh + self.out[way].T @ errors[t]
                dn = dh * (1 - z) * (np.abs(new) < 1)
                dx[t] = np.concatenate([dn * u * 0.25 * ((r > 0) & (r < 1)), dh * (h - new) * 0.25 * ((z > 0) & (z < 1)), dn])
                du = dx[t].copy()
                du[2 * size :] *= r
                dw += du @ h.T
                dh = dh * z + within.T @ du
            flat = text.reshape(-1)
            d_table.append(np.stack([np.bincount(flat, dx[:, g].reshape(-1), 256) for g in range(3 * size)]).astype(np.float32))
            d_within.append(dw)
        return loss, [*d_table, *d_within, *d_out, d_bias]

    def train(self, rows: np.ndarray, sizes: np.ndarray, target: np.ndarray, steps: int = 400, lanes: int = 256, rate: float = 0.02, seed: int = 11) -> None:
        """Adam over random rows, each language as often as any other."""
        rng = np.random.default_rng(seed)
        own = [np.flatnonzero(target == k) for k in range(len(self.names))]
        own = [o for o in own if len(o)]
        values = [*self.table, *self.within, *self.out, self.bias]
        first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step in range(1, steps + 1):
            pick = np.concatenate([rng.choice(o, lanes // len(own) + 1) for o in own])
            text = np.ascontiguousarray(rows[pick].T).astype(np.intp)
            _, slopes = self.gradients(text, target[pick], (np.arange(WINDOW)[:, None] < sizes[pick]).astype(np.float32))
            pace = rate * (1 - step / (steps + 1))
            for v, g, m, s in zip(values, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= pace * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)


def train_language(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", most: int = 4_000) -> ByteNetwork | None:
    """Learn every language that ``lang`` names, each from the documents with the smallest hashes.

    ``most`` documents are shared out equally between the languages, and each
    has LEAST at least, or all of its own if there are fewer.  Up to 16 windows
    spread over each chosen text are learned from.  Null languages and texts
    without a letter teach nothing; None if nothing is left.
    """
    place = F.pmod(F.xxhash64(key, text), F.lit(PLACES))
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).withColumn("_place", place)
    sizes = saved(usable.groupBy(lang).agg(F.approx_count_distinct("_place").alias("_size"), F.min("_place").alias("_lowest")), "languages")
    share = max(LEAST, most // max(1, sizes.count()))
    every = F.greatest(F.lit(1), F.ceil(F.length(text) / (16 * WINDOW)))
    parts = F.transform(F.sequence(F.lit(0), F.least(F.lit(15), F.floor((F.length(text) - 1) / WINDOW)).cast("int")), lambda i: F.substring(F.col(text), (i * every * WINDOW + 1).cast("int"), F.lit(WINDOW)))
    # places are spread evenly: the lowest ones hold twice a share, of which the surplus goes below
    low = (F.col("_place") == F.col("_lowest")) | (F.col("_place").cast("double") * F.col("_size") < F.lit(float(PLACES * (2 * share + 50))))
    drawn = usable.join(F.broadcast(sizes), lang).where(low).select(F.col(lang).alias("lang"), F.col("_place").alias("place"), parts.alias("parts")).distinct().collect()
    drawn.sort(key=lambda r: (r["lang"], r["place"], r["parts"]))
    rows = [r for _, own in groupby(drawn, key=lambda r: r["lang"]) for r in islice(own, share)]
    names = sorted({r["lang"] for r in rows})
    if not names:
        return None
    number = {name: k for k, name in enumerate(names)}
    pieces = [(p.encode()[:WINDOW], number[r["lang"]]) for r in rows for p in r["parts"] if p]
    network = ByteNetwork.new(names)
    if len(names) > 1:
        network.train(np.concatenate([windows(p) for p, _ in pieces]), np.array([len(p) for p, _ in pieces]), np.array([k for _, k in pieces]))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text", keep: bool = False) -> DataFrame:
    """(key, lang_pred, score) of every whole text, or with ``keep`` the columns of ``docs`` and these two.

    Every byte gets each language's probability; their mean over the text
    decides, and the winner's is the score.  Null texts, texts without a
    letter and all texts if nothing was learned give `und` and 0.  Repeated
    keys stay separate rows; an empty table gives an empty result.
    """
    docs = docs.drop("lang_pred", "score") if keep else docs.select(key, text)
    names = [c for c in docs.columns if keep or c != text]
    fields = ", ".join(f"`{n}` {docs.schema[n].dataType.simpleString()}" for n in names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            texts = [t.encode() if t and network and LETTER.search(t) else b"" for t in part.column(text).to_pylist()]
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            some = [i for i, t in enumerate(texts) if t]
            if some:
                rows = [windows(texts[i]) for i in some]
                n = np.array([len(r) for r in rows])
                sizes = np.full(n.sum(), WINDOW)
                sizes[np.cumsum(n) - 1] = [(len(texts[i]) - 1) % WINDOW + 1 for i in some]
                shares = np.add.reduceat(network.pooled(np.concatenate(rows), sizes), np.cumsum(n) - n)
                shares /= shares.sum(axis=1, keepdims=True)
                score[some] = shares.max(axis=1)
                for i, k in zip(some, shares.argmax(axis=1), strict=True):
                    lang[i] = network.names[k]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(lang, pa.string()), pa.array(score)], [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")

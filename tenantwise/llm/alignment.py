"""How the tokens of two tokenizers lie over the same bytes, and which ids go together.

Wherever a token of each tokenizer ends at one byte, the text is cut.  Most
pieces then hold one token of each with the same bytes: an array from A's ids to
B's ids of the same bytes knows those pairs in advance, and they are counted in
one number for each A id.  Only the other pairs are shuffled.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.llm.common import saved, text_slices

#: The words of the byte-level tokenizer: its merges never cross them.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text whose irregular pairs are counted together before they are shuffled.
STRETCH_BYTES = 6 << 20
#: Text that is aligned at once.
ALIGNED_BYTES = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the B id with the bytes of each A id.

    ``byte_level`` is the text of a tokenizers file whose ids follow the order of its
    merges; ``pieces`` are the bytes of a sentencepiece model.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        spec, letters = json.loads(byte_level), byte_letters()
        special = {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(letters.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (1 + max(ranks.values()))
        for t, i in ranks.items():
            self.a_bytes[i] = t
        self.b_bytes = [self.piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        known = {t: i for i, t in reversed(list(enumerate(self.b_bytes))) if t and not self.b.is_byte(i)}
        self.same = np.array([known.get(t, -1) for t in self.a_bytes], np.int64)
        # ids with the mark behind them, as the digest of a document's groups has them
        self.shown = [f"{i}{mark}" for n, marks in ((len(self.a_bytes), ",|"), (len(self.b_bytes), ",;")) for mark in marks for i in range(n)]

    def piece_bytes(self, i: int) -> bytes:
        if self.b.is_byte(i):
            return bytes([int(self.b.id_to_piece(i)[3:5], 16)])
        return b"" if self.b.is_control(i) or self.b.is_unknown(i) else self.b.id_to_piece(i).replace("▁", " ").encode()

    def encoded(self, texts: list[str | None]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids; none where either doesn't give the text's bytes back."""
        a = [self.a.encode_ordinary(" " + t) if t else [] for t in texts]
        b = self.b.encode([t or "" for t in texts], num_threads=1)
        for i, t in enumerate(texts):
            whole = b" " + t.encode() if t else b""
            if b"".join(map(self.a_bytes.__getitem__, a[i])) != whole or b"".join(map(self.b_bytes.__getitem__, b[i])) != whole:
                a[i], b[i] = [], []
        return a, b

    def align(self, texts: list[str | None]) -> tuple[dict[str, np.ndarray | list[str]], np.ndarray, np.ndarray, np.ndarray]:
        """Each text's counts and digest; and the A id, the B id and whether it is regular of every link.

        Between two neighbouring ends of tokens lie exactly one pair's common
        bytes, so there are as many links as places where any token ends.
        """
        a_lists, b_lists = self.encoded(texts)
        n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (a_lists, b_lists))
        a, b = (np.fromiter(chain.from_iterable(lists), np.int64, n.sum()) for lists, n in ((a_lists, n_a), (b_lists, n_b)))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_text = np.concatenate([[0], a_ends])[np.cumsum(n_a)]
        in_a, in_b = np.zeros((2, 1 + ends_text[-1]), bool)
        in_a[a_ends], in_b[b_ends] = True, True
        any_end, cut = in_a | in_b, in_a & in_b
        ends, links_until, cuts_until = np.flatnonzero(any_end), np.cumsum(any_end), np.cumsum(cut)
        group = cuts_until - cut  # of the token that ends at a byte
        link_a, link_b = a[(np.cumsum(in_a) - in_a)[ends]], b[(np.cumsum(in_b) - in_b)[ends]]
        regular = (np.bincount(group[ends])[group[ends]] == 1) & (self.same[link_a] == link_b) if len(ends) else np.zeros(0, bool)

        # each group's ids of A, then those of B, with the marks behind them
        of_a, of_b = group[a_ends], group[b_ends]
        line = np.empty(len(a) + len(b), np.int64)
        line[np.arange(len(a)) + np.searchsorted(of_b, of_a)] = a + len(self.a_bytes) * cut[a_ends]
        line[np.arange(len(b)) + np.searchsorted(of_a, of_b, side="right")] = b + 2 * len(self.a_bytes) + len(self.b_bytes) * cut[b_ends]
        shown, until = list(map(self.shown.__getitem__, line.tolist())), np.cumsum(n_a + n_b).tolist()
        written = ["".join(shown[i:j])[:-1] for i, j in zip([0, *until[:-1]], until, strict=True)]
        each = {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(cuts_until[ends_text], prepend=0), "n_links": np.diff(links_until[ends_text], prepend=0),
            "groups_sha256": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written],
        }
        return each, link_a, link_b, regular


_aligners: dict[str, Aligner] = {}


def aligner(byte_level: str, pieces: bytes) -> Aligner:
    """This worker process's pair of tokenizers."""
    name = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    if name not in _aligners:
        _aligners.clear()
        _aligners[name] = Aligner(byte_level, pieces)
    return _aligners[name]


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every whole text.

    A is the tokenizers file ``byte_level``, a byte-level BPE whose ids follow
    the order of its merges, on a space and the text; B is the sentencepiece
    model ``pieces``, which adds the space itself.  Special tokens written in a
    text are plain text.  A link is a token of A and one of B that share bytes,
    and its count how many links of the whole table join the same two ids.
    n_best links have the highest count of their B id; count_sum adds up all.
    Null and empty texts have no tokens, and neither have texts whose bytes one
    of the tokenizers changes: zeros and an empty groups_sha256.  Repeated keys
    stay separate rows, further columns are ignored, and an empty table gives
    an empty result.
    """
    spark, kind = docs.sparkSession, docs.schema[key].dataType.simpleString()
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))  # two vocabularies: a few MB whatever the corpus
    own = Aligner(*files.value)
    n_a, n_b, same = len(own.a_bytes), len(own.b_bytes), own.same
    names = ["key", *(c.split()[0] for c in COUNTS.split(", ")), "links", "part", "pairs", "times", "regular"]

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts with their links, then a row for each stretch with its irregular pairs, and one for the task with its regular ones."""
        both, part = aligner(*files.value), TaskContext.get().partitionId() << 32
        regular_times = np.zeros(n_a, np.int64)
        held: list[tuple] = []
        size = 0

        def row(**columns: pa.Array) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, kinds[c]) for c in names], names)

        def stretch() -> Iterator[pa.RecordBatch]:
            pairs, place, times = np.unique(np.concatenate([p for *_, p in held]), return_inverse=True, return_counts=True)
            place, start = (n_a + place).astype(np.int32), 0
            for keys, each, link, own in held:
                link[link < 0] = place[start : start + len(own)]
                start += len(own)
                bounds = np.concatenate([[0], np.cumsum(each["n_links"])]).astype(np.int32)
                links = pa.ListArray.from_arrays(pa.array(bounds), pa.array(link))
                yield row(key=keys, links=links, part=pa.array(np.full(len(keys), part)), **{c: pa.array(v) for c, v in each.items()})
            yield row(part=pa.array([part]), pairs=pa.array([pairs]), times=pa.array([times]))

        for piece in text_slices(batches, "text", ALIGNED_BYTES):
            kinds = dict(zip(names, [piece.schema.field("key").type, *[pa.int64()] * 4, pa.string(), pa.list_(pa.int32()), pa.int64(), *[pa.list_(pa.int64())] * 3], strict=True))
            each, a, b, regular = both.align(piece.column("text").to_pylist())
            regular_times += np.bincount(a[regular], minlength=n_a)
            held.append((piece.column("key"), each, np.where(regular, a, -1).astype(np.int32), (a * n_b + b)[~regular]))
            size += piece.nbytes
            if size > STRETCH_BYTES:
                yield from stretch()
                held, size, part = [], 0, part + 1
        if held:
            yield from stretch()
        if regular_times.any():
            yield row(regular=pa.array([regular_times]))

    aligned = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        align, f"key {kind}, {COUNTS}, links array<int>, part long, pairs array<long>, times array<long>, regular array<long>"), "aligned-texts")

    # one number for each A id: at most a vocabulary's length, here and in every task
    regular = aligned.where(F.col("regular").isNotNull()).select(F.posexplode("regular").alias("a", "n")).groupBy("a").agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    ids, n = (regular.column(c).to_numpy() for c in ("a", "n"))
    known = spark.createDataFrame(pa.table({"pair": ids * n_b + same[ids], "n": n.astype(np.int64), "regular": np.ones(len(ids), bool)}), "pair long, n long, regular boolean")
    irregular = aligned.where(F.col("pairs").isNotNull()).select("part", F.posexplode(F.arrays_zip("pairs", "times")).alias("place", "p")).select("part", "place", F.col("p.pairs").alias("pair"), F.col("p.times").alias("n"))
    counts = irregular.select("pair", "n", F.lit(False).alias("regular")).unionByName(known).groupBy("pair").agg(F.sum("n").alias("n"), F.max("regular").alias("regular"))
    highest = F.max("n").over(Window.partitionBy(F.col("pair") % n_b))  # a B id has at most as many pairs as A has ids
    counts = saved(counts.select("pair", "n", "regular", (F.col("n") == highest).alias("best")), "pair-counts")
    found = counts.where("regular").select("pair", "n", "best").toArrow()
    regular_counts = np.zeros((2, n_a), np.int64)
    regular_counts[:, found.column("pair").to_numpy() // n_b] = found.column("n").to_numpy(), found.column("best").to_numpy()

    def add_up(texts: pa.Table, pairs: pa.Table) -> pa.Table:
        texts = texts.combine_chunks()
        times = np.zeros((2, n_a + pairs.num_rows), np.int64)
        times[:, :n_a] = regular_counts
        times[:, n_a + pairs.column("place").to_numpy()] = pairs.column("n").to_numpy(), pairs.column("best").to_numpy()
        until = np.concatenate([[0], np.cumsum(texts.column("n_links").to_numpy())])
        sums = np.zeros((2, until[-1] + 1), np.int64)
        np.cumsum(times[:, pc.list_flatten(texts.column("links")).to_numpy()], axis=1, out=sums[:, 1:])
        count_sum, n_best = np.diff(sums[:, until])
        columns = {c: texts.column(c) for c in names[:6]} | {"n_best": n_best, "count_sum": count_sum}
        return pa.table({c: columns[c] for c in ("key", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")})

    texts = aligned.where(F.col("links").isNotNull()).select(*names[:8]).groupBy("part")
    pairs = irregular.drop("n").join(counts, "pair").select(F.col("part").alias("stretch"), "place", "n", "best").groupBy("stretch")
    return texts.cogroup(pairs).applyInArrow(
        add_up, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string").withColumnRenamed("key", key)

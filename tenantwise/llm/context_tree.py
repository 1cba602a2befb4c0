"""How likely a text is: context-tree weighting over the bytes of its words, beside a plain count of words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.llm.common import SLICE_BYTES, saved, text_slices

#: Bytes of context.  How often each context has each next byte is a table that grows with the corpus.
DEPTH = 5
#: Contexts that share this many nearest bytes are one tree and go to one task: below 256**2 of them, whatever the corpus.
SHARED = 3
#: Bits of a code below its shared bytes: rows hold these once and the rest of each code as four bytes.
REST = 8 * (DEPTH + 1 - SHARED)
#: Stands for the end of a text, where UTF-8 never has it; texts begin after line breaks, which no word holds.
END, BEFORE = b"\xff", b"\n" * DEPTH
#: Text whose words share one dictionary on their way to the counts.
DICTIONARY_BYTES = 24 << 20
#: Text that is scored at once, next to all that its stretch knows.
SCORED_BYTES = 1 << 18
#: Codes, of four bytes, that are weighed at once; a single tree may be larger.
TREE_BYTES = 1 << 19


def byte_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and each one's end: its context, nearest byte first, and then itself; and how many each text has."""
    line = np.frombuffer(b"".join([BEFORE + t + END for t in texts]), np.uint8)
    codes = line.astype(np.int64)
    for back in range(1, DEPTH + 1):
        codes[DEPTH:] |= line[DEPTH - back : len(line) - back].astype(np.int64) << 8 * (DEPTH + 1 - back)
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes + DEPTH) - sizes
    keep = np.ones(len(line), bool)
    for back in range(1, DEPTH + 1):
        keep[starts - back] = False
    return codes[keep], sizes


def shortened(keys: np.ndarray, depth: int) -> np.ndarray:
    """The same codes or nodes with only the nearest ``depth`` bytes of context."""
    return keys & (((1 << 8 * depth) - 1) << 8 * (DEPTH + 1 - depth) | 0xFF)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0: Stirling's series eight steps up."""
    up = x + 8
    steps = np.ones_like(x)
    for i in range(8):
        steps *= x + i
    return (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + 1 / (12 * up) - 1 / (360 * up**3) - np.log(steps)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Tier:
    """The nodes of one depth: counts of zeros and ones, log of the weighted probability, and how much of it stopping here has earned."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    weighted: np.ndarray
    stay: np.ndarray
    up: np.ndarray | None = None  # each node's place in the next shorter tier


def weigh(keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depths: range, below: np.ndarray | None = None) -> list[Tier]:
    """Tiers of the given depths, longest contexts first.

    A node is a context and a binary choice on the way to the next byte: the
    choices form a heap from 1 to 255.  ``below`` is the log probability that
    still longer contexts give; without it the first tier is the last of its tree.
    """
    tiers: list[Tier] = []
    for depth in depths:
        if tiers:
            last = tiers[-1]
            keys, last.up = np.unique(shortened(last.keys, depth), return_inverse=True)
            zeros, ones, below = (np.bincount(last.up, x, len(keys)) for x in (last.zeros, last.ones, last.weighted))
        here = _estimate(zeros, ones)
        weighted = here if below is None else np.logaddexp(here, below) + np.log(0.5)
        stay = np.ones(len(keys)) if below is None else np.exp(here + np.log(0.5) - weighted)
        tiers.append(Tier(keys, zeros, ones, weighted, stay))
    return tiers


def mix(tiers: list[Tier], mixed: np.ndarray, going: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of a one in each node of the longest tier, mixed over all depths, and the weight left for still longer contexts.

    ``mixed`` and ``going`` are those that the nodes of the shortest tier start with.
    """
    for i, tier in reversed(list(enumerate(tiers))):
        part = going * tier.stay
        mixed, going = mixed + part * (tier.ones + 0.5) / (tier.zeros + tier.ones + 1), going - part
        if i:
            mixed, going = mixed[tiers[i - 1].up], going[tiers[i - 1].up]
    return mixed, going


def choices(codes: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of a byte's eight binary choices: nodes, their zeros and ones, each code's node and whether it takes the one there."""
    byte = codes & 0xFF
    for level in range(8):
        each = codes - byte | 1 << level | byte >> 8 - level
        new = np.concatenate([[True], each[1:] != each[:-1]])
        node, one = np.cumsum(new) - 1, (byte >> 7 - level & 1).astype(bool)
        ones = np.bincount(node, n * one)
        yield each[new], np.bincount(node, n) - ones, ones, node, one


def packed(codes: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """Sorted codes and their values as one row for each tree: shared, codes and a column for each kind of value."""
    shared = codes >> REST
    starts = np.flatnonzero(np.concatenate([[True], shared[1:] != shared[:-1]])) if len(codes) else np.zeros(0, np.int64)
    ends = np.append(starts, len(codes))
    columns = {"shared": pa.array(shared[starts].astype(np.int32))}
    for name, x in {"codes": (codes & (1 << REST) - 1).astype("<i4"), **values}.items():
        columns[name] = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((ends * x.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(x))])
    return pa.RecordBatch.from_pydict(columns)


def unpacked(column: pa.Array, kind: str) -> np.ndarray:
    """The numbers of all rows of a packed column, one after the other."""
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def unpacked_codes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    sizes = pc.binary_length(rows.column("codes")).to_numpy(zero_copy_only=False) // 4
    return np.repeat(rows.column("shared").to_numpy().astype(np.int64) << REST, sizes) | unpacked(rows.column("codes"), "<i4")


def _summed_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each tree out of those of all stretches, sorted by tree; only the last tree waits for more."""
    codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for part in text_slices(batches, "codes"):
        codes, at = np.unique(np.concatenate([codes, unpacked_codes(part)]), return_inverse=True)
        n = np.bincount(at, np.concatenate([n, unpacked(part.column("n"), "<i8")]), len(codes)).astype(np.int64)
        last = np.searchsorted(codes, codes[-1] >> REST << REST) if len(codes) else 0
        yield packed(codes[:last], n=n[:last])
        codes, n = codes[last:], n[last:]
    yield packed(codes, n=n)


def byte_chances(trees: DataFrame) -> DataFrame:
    """(shared, codes, chance): log10 of each code's probability, out of how often (n) the training text has each.

    Each row is a whole tree of contexts with SHARED equal nearest bytes and is
    weighed by itself.  What the trees earned adds up to the few short contexts
    above them, whose table has a fixed bound: two bytes and a choice.
    """
    depths = range(DEPTH, SHARED - 1, -1)

    def groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for part in text_slices(batches, "codes", TREE_BYTES):
            yield unpacked_codes(part), unpacked(part.column("n"), "<i8")

    def earned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, n in groups(batches):
            for nodes, zeros, ones, _, _ in choices(codes, n):
                top = weigh(nodes, zeros, ones, depths)[-1]
                keys, up = np.unique(shortened(top.keys, SHARED - 1), return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), *(pa.array(np.bincount(up, x, len(keys))) for x in (top.zeros, top.ones, top.weighted))], ["key", "zeros", "ones", "below"])

    sums = trees.mapInArrow(earned, "key long, zeros double, ones double, below double").groupBy("key").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below")))
    short = sums.orderBy("key").toArrow()
    short_keys, zeros, ones, below = (short.column(c).to_numpy() for c in ("key", "zeros", "ones", "below"))
    tiers = weigh(short_keys, zeros, ones, range(SHARED - 1, -1, -1), below)
    above = trees.sparkSession.sparkContext.broadcast((short_keys, *mix(tiers, np.zeros(len(tiers[-1].keys)), np.ones(len(tiers[-1].keys)))))

    def chances(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, mixed, going = above.value
        for codes, n in groups(batches):
            total = np.zeros(len(codes))
            for nodes, zeros, ones, node, one in choices(codes, n):
                tiers = weigh(nodes, zeros, ones, depths)
                at = np.searchsorted(keys, shortened(tiers[-1].keys, SHARED - 1))
                chance = mix(tiers, mixed[at], going[at])[0][node]
                total += np.log10(np.where(one, chance, 1 - chance))
            yield packed(codes, chance=total)

    return trees.mapInArrow(chances, "shared int, codes binary, chance binary")


def _looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch's codes with their chances; rows are sorted by tree, and the tree's own row, without a part, comes first."""
    codes, chances = np.zeros(0, np.int64), np.zeros(0)
    for rows in text_slices(batches, "codes"):
        own = rows.filter(pc.is_null(rows.column("part")))
        codes, chances = np.concatenate([codes, unpacked_codes(own)]), np.concatenate([chances, unpacked(own.column("chance"), "<f8")])
        asked = rows.filter(pc.is_valid(rows.column("part")))
        found = chances[np.searchsorted(codes, unpacked_codes(asked))]
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(asked.column("codes")).to_numpy(zero_copy_only=False) * 2)]).astype(np.int32)
        column = pa.BinaryArray.from_buffers(pa.binary(), asked.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(found)])
        yield pa.RecordBatch.from_arrays([asked.column("part"), asked.column("shared"), asked.column("codes"), column], ["part", "shared", "codes", "chance"])
        if rows.num_rows:
            last = np.searchsorted(codes, rows.column("shared")[-1].as_py() << REST)
            codes, chances = codes[last:], chances[last:]


def compressed(data: bytes) -> bytes:
    """The data's length and then its zstd form."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def opened(value: pa.BinaryScalar) -> bytes:
    data = value.as_py()
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def spelled(words: list[bytes], line: np.ndarray, sizes: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Documents out of their words' numbers, a space between words: about ``most`` bytes at once, and the first one's place."""
    first, texts, held, start = 0, [], 0, 0
    for i, size in enumerate(sizes.tolist()):
        texts.append(b" ".join(map(words.__getitem__, line[start : start + size].tolist())))
        start, held = start + size, held + len(texts[-1])
        if held > most:
            yield first, texts
            first, texts, held = i + 1, [], 0
    if texts:
        yield first, texts


def _listed_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each word of a stretch's dictionary: its place there, and how often training texts have it."""
    for batch in batches:
        for part, words, times in zip(*(batch.column(c) for c in ("part", "words", "times")), strict=True):
            words = pa.array(opened(words).split(), pa.binary()).cast(pa.string())
            rows = [pa.array(np.full(len(words), part.as_py(), np.int64)), pa.array(np.arange(len(words), dtype=np.int32)), words, times.values]
            yield pa.RecordBatch.from_arrays(rows, ["part", "place", "word", "times"])


def _counted_codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch's distinct codes, and how often its training documents have them."""
    for batch in batches:
        for i in range(batch.num_rows):
            part, learned, sizes, line, words = (batch.column(c)[i] for c in ("part", "learned", "sizes", "line", "words"))
            learned, sizes, found = learned.values.to_numpy(zero_copy_only=False).astype(bool), sizes.values.to_numpy(), []
            for first, texts in spelled(opened(words).split(), np.frombuffer(opened(line), "<i4"), sizes):
                codes, own = byte_codes(texts)
                used = np.repeat(learned[first : first + len(texts)], own)
                found.append(np.unique(codes[used], return_counts=True))
                rest = np.unique(codes[~used])
                found.append((rest, np.zeros(len(rest), np.int64)))
            codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
            trees = packed(codes, n=n)
            yield trees.append_column("part", pa.array(np.full(trees.num_rows, part.as_py(), np.int64)))


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, held_out, n_tokens, n_known, train_tokens, base_score, score) of every whole text.

    Rows where ``held_out`` isn't true are learned from.  Texts count as their
    words, with A-Z as a-z and one space between them, and an end.  score is
    the log10 probability that the context tree gives these bytes.  base_score
    is that of the words and the end under counts of the training words, each
    one higher; n_known of the n_tokens occur there.
    A null text counts as an empty one.  Repeated keys stay separate rows; an
    empty table gives an empty result, and without training rows all bytes are
    equally likely.
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def dictionaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for a stretch of text: its distinct words, how often training texts have them, and its documents' words by number."""
        number, part_id = 0, TaskContext.get().partitionId()
        words: dict[bytes, int] = {}
        lines: list[np.ndarray] = []
        learned: list[bool] = []
        keys: list = []
        size = 0

        def row() -> pa.RecordBatch:
            used = [x for x, own in zip(lines, learned, strict=True) if own]
            times = np.zeros(len(words), np.int64)
            for x in used:
                np.add.at(times, x, 1)
            line = np.concatenate(lines)
            columns = {
                "part": pa.array([part_id << 32 | number], pa.int64()), "keys": pa.array([keys], pa.list_(rows_key)), "learned": pa.array([learned], pa.list_(pa.bool_())),
                "sizes": pa.array([[len(x) for x in lines]], pa.list_(pa.int64())), "line": pa.array([compressed(line.tobytes())], pa.binary()),
                "words": pa.array([compressed(b" ".join(words))], pa.binary()), "times": pa.array([times], pa.list_(pa.int64())),
            }
            return pa.RecordBatch.from_pydict(columns)

        for part in text_slices(batches, "text"):
            rows_key = part.column("key").type
            texts = [(t or "").encode().lower() for t in part.column("text").to_pylist()]
            for t in texts:
                own = t.split()
                for w in own:
                    if w not in words:
                        words[w] = len(words)
                lines.append(np.fromiter(map(words.__getitem__, own), "<i4", len(own)))
                size += len(t)
            keys += part.column("key").to_pylist()
            learned += [not h for h in part.column("held_out").to_pylist()]
            if size > DICTIONARY_BYTES:
                yield row()
                number, size, words, lines, learned, keys = number + 1, 0, {}, [], [], []
        if keys:
            yield row()

    schema = f"part long, keys array<{kind}>, learned array<boolean>, sizes array<long>, line binary, words binary, times array<long>"
    parts = saved(rows.mapInArrow(dictionaries, schema), "dictionaries")
    each = parts.select("part", "words", "times").mapInArrow(_listed_words, "part long, place int, word string, times long")
    same = Window.partitionBy("word")  # a row for each stretch that has the word; the first one counts it
    each = each.select("part", "place", "times", F.sum("times").over(same).alias("c"), (F.min("part").over(same) == F.col("part")).alias("first"))
    found = each.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("place", "c"))).alias("found"), F.sum("times").alias("words"), F.count_if(F.col("first") & (F.col("c") > 0)).alias("kinds"))
    found = saved(found.select("part", F.col("found.c").alias("c"), "words", "kinds"), "word-counts")
    words, kinds = found.select(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    ends = parts.select(F.coalesce(F.sum(F.size(F.filter("learned", lambda x: x))), F.lit(0))).first()[0]
    total, distinct = words + ends, kinds + (ends > 0)

    codes = saved(parts.select("part", "learned", "sizes", "line", "words").mapInArrow(_counted_codes, "shared int, codes binary, n binary, part long"), "byte-codes")
    by_tree = codes.select("shared", "codes", "n").repartition("shared").sortWithinPartitions("shared")
    chances = byte_chances(saved(by_tree.mapInArrow(_summed_trees, "shared int, codes binary, n binary"), "byte-counts"))
    asked = codes.select("part", "shared", "codes").unionByName(chances, allowMissingColumns=True).repartition("shared").sortWithinPartitions("shared", F.asc_nulls_first("part"))
    known = asked.mapInArrow(_looked_up, "part long, shared int, codes binary, chance binary")

    def add_up(stretch: pa.Table, known_codes: pa.Table) -> pa.Table:
        keys, learned, sizes, line, words, c = (stretch.column(n)[0] for n in ("keys", "learned", "sizes", "line", "words", "c"))
        c = c.values.to_numpy().astype(float) if c.is_valid else np.zeros(0)
        logs, sizes, line = np.log10(c + 1), sizes.values.to_numpy(), np.frombuffer(opened(line), "<i4")
        starts = np.concatenate([[0], np.cumsum(sizes)])
        code, chance = unpacked_codes(known_codes), unpacked(known_codes.column("chance").combine_chunks(), "<f8")
        order = np.argsort(code)
        code, chance = code[order], chance[order]
        known, base, scores = [], [], []
        for first, texts in spelled(opened(words).split(), line, sizes, SCORED_BYTES):
            end = first + len(texts)
            used, doc = line[starts[first] : starts[end]], np.repeat(np.arange(len(texts)), sizes[first:end])
            known.append(np.bincount(doc, c[used] > 0, len(texts)))
            base.append(np.bincount(doc, logs[used], len(texts)))
            own, lengths = byte_codes(texts)
            order = np.argsort(own)  # a sorted search stays in the processor's cache
            each = np.empty(len(own))
            each[order] = chance[np.searchsorted(code, own[order])]
            scores.append(np.add.reduceat(each, np.cumsum(lengths) - lengths))
        known = np.concatenate(known).astype(np.int64) + (ends > 0)
        base = np.concatenate(base) + np.log10(ends + 1) - (sizes + 1) * np.log10(total + distinct + 1)
        return pa.table([
            keys.values, pa.array([not x for x in learned.as_py()], pa.bool_()), pa.array(sizes + 1), pa.array(known), pa.array(np.full(len(sizes), total, np.int64)), pa.array(base), pa.array(np.concatenate(scores)),
        ], [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    stretches = parts.drop("times").join(found.select("part", "c"), "part", "left").groupBy("part")
    return stretches.cogroup(known.groupBy("part")).applyInArrow(
        add_up, f"`{key}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")

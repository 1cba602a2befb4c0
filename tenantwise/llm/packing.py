"""Packing of tokenized documents into training sequences of one length, with hardly any padding."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantwise.llm.bpe import pieces_of
from tenantwise.llm.common import saved, text_slices


def fill_closest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of available lengths whose sum comes closest to ``room`` from below.

    Bit s of a bitset says that some choice sums up to s.  Each length enters
    in portions of 1, 2, 4 ... copies, a shift and an or each; the bitsets
    before every portion lead back to how many copies the best sum took.
    """
    full = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, portion = min(counts[length], room // length), 1
        while left:
            take = min(portion, left)
            steps.append((reached, length, take))
            reached |= reached << length * take & full
            left, portion = left - take, portion * 2
        if reached >> room:
            break
    at, chosen = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, sequence of that rank, offset), sorted.

    From its first rank on, each next piece of the length goes to the next
    sequence, at the same offset, until the length's next row.  Each window
    starts with the longest length left and is filled by fill_closest(); the
    same filling is used for as long as the lengths last, so the number of
    steps depends on the capacity and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    rows, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        window = fill_closest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        window[longest] = window.get(longest, 0) + 1
        times = min(left[n] // k for n, k in window.items())
        offset = 0
        for length in sorted(window, reverse=True):
            for _ in range(window[length]):
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            left[length] -= window[length] * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


#: Words that the tokenizers library gets at once.
PORTION = 20_000
#: Distinct words that a worker remembers, as one Arrow array; beyond that it starts anew.
REMEMBERED = 2_000_000
#: Text whose distinct words are looked up together.
LOOKED_UP_BYTES = 8 << 20
#: Letters whose lower case or normal form may hold a mark, which parts a word: İ, and scripts where some do.
PARTED = r"[İ\x{900}-\x{1DFF}\x{2000}-\x{ABFF}\x{D7A4}-\x{10FFFF}]"
_words: dict[str, _WordIds] = {}


class _WordIds:
    """Token ids of texts by the tokenizers library, which gets each distinct word once.

    A piece between white space is mostly a word, or a word and a comma or
    full stop; other pieces count as words of their own.  Arrow parts the texts
    and finds the words, so that Python only meets new ones.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        marks = [self.tokenizer.encode(m, add_special_tokens=False).ids for m in ",."]
        suffix = self.tokenizer.model.end_of_word_suffix
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for t, i in self.tokenizer.get_vocab().items() if suffix and t.endswith(suffix)]] = True
        self.plain = bool(suffix) and all(len(ids) == 1 for ids in marks)
        self.comma, self.stop = (ids[0] for ids in marks) if self.plain else (-1, -1)
        self.clear()

    def clear(self) -> None:
        self.words = pa.array([], pa.string())
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def letters_only(self, words: pa.Array) -> pa.Array:
        """Which words of letters the tokenizer surely leaves whole."""
        return pc.and_(pc.utf8_is_alpha(words), pc.invert(pc.match_substring_regex(words, PARTED))) if self.plain else pa.array(np.zeros(len(words), bool))

    def each_encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([len(c) for c in coded], np.int64), np.fromiter(chain.from_iterable(coded), np.uint32)

    def learn(self, new: pa.Array) -> np.ndarray:
        """Encode distinct new words; their numbers."""
        whole = self.letters_only(new).to_numpy(zero_copy_only=False)
        order = np.concatenate([np.flatnonzero(whole), np.flatnonzero(~whole)])
        words, joined = new.take(pa.array(order)), int(whole.sum())
        sizes, ids = [], [self.ids]
        for first, until in [(0, joined), (joined, len(words))]:
            for at in range(first, until, PORTION):
                portion = words.slice(at, min(PORTION, until - at)).to_pylist()
                if at < joined:  # each word's last token ends it, so they can go in one text
                    coded = np.array(self.tokenizer.encode_batch_fast([" ".join(portion)], add_special_tokens=False)[0].ids, np.uint32)
                    own = np.diff(np.flatnonzero(self.ends[coded]), prepend=-1)
                else:
                    own, coded = self.each_encoded(portion)
                sizes.append(own)
                ids.append(coded)
        numbers = np.empty(len(new), np.int64)
        numbers[order] = np.arange(len(self.words), len(self.words) + len(new))
        self.words = pa.concat_arrays([self.words, words])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(ids)
        return numbers

    def look_up(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For distinct pieces: the number of each one's word, and the id of the mark behind it or -1.

        Latin-1 pieces are lowered first: their tokens are the same, and there are fewer words.
        """
        pieces = pc.if_else(pc.match_substring_regex(pieces, r"[^\x{00}-\x{FF}]|<\|"), pieces, pc.utf8_lower(pieces))
        comma, stop = pc.ends_with(pieces, ","), pc.ends_with(pieces, ".")
        stems = pc.if_else(pc.or_(comma, stop), pc.utf8_slice_codeunits(pieces, 0, -1), pieces)
        whole = self.letters_only(stems)
        coded = pc.if_else(whole, stems, pieces).dictionary_encode()
        if len(self.words) > REMEMBERED:
            self.clear()
        number = pc.index_in(coded.dictionary, value_set=self.words)
        new = number.is_null()
        number = number.fill_null(0).to_numpy().astype(np.int64)
        if pc.any(new).as_py():
            number[new.to_numpy(zero_copy_only=False)] = self.learn(coded.dictionary.filter(new))
        whole, comma, stop = (x.to_numpy(zero_copy_only=False) for x in (whole, comma, stop))
        return number[coded.indices.to_numpy()], np.where(whole & comma, self.comma, np.where(whole & stop, self.stop, -1))

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one after another, and where each text's begin."""
        texts = texts.fill_null("")
        if pc.any(pc.match_substring_regex(texts, "[\x1c-\x1f]")).as_py():  # white space to Arrow, but not to the tokenizer
            lists = pa.array([pieces_of(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            lists = pc.utf8_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        word, mark = self.look_up(coded.dictionary)
        at = coded.indices.to_numpy()
        word, mark = word[at], mark[at]
        own = self.starts[word + 1] - self.starts[word]
        ends = np.cumsum(own + (mark >= 0))
        flat, marked = np.empty(ends[-1] if len(ends) else 0, np.uint32), np.zeros(ends[-1] if len(ends) else 0, bool)
        marked[ends[mark >= 0] - 1] = True
        flat[marked] = mark[mark >= 0]
        until = np.cumsum(own)
        flat[~marked] = self.ids[np.repeat(self.starts[word] - until + own, own) + np.arange(until[-1] if len(until) else 0)]
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])].astype(np.int64)
        return flat, bounds


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` ids: full ones from each document's start, then the rest.

    (key, start, length, ids_crc32, doc_tokens, part, nth): nth counts the
    earlier pieces of this length in the same part of the input.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB whatever the corpus
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _words:
            _words.clear()
            _words[tokenizer] = _WordIds(spec.value)
        seen, part_id = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for part in text_slices(batches, text, LOOKED_UP_BYTES):
            ids, bounds = _words[tokenizer].of(part.column(text))
            rows, out = [], []
            for i in range(part.num_rows):
                own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)).astype("<u4")
                for start in range(0, len(own), capacity):
                    piece = own[start : start + capacity]
                    rows.append(i)
                    out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(own), part_id, seen[len(piece)]))
                    seen[len(piece)] += 1
            columns = np.array(out, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([part.column(key).take(pa.array(rows, pa.int64())), *map(pa.array, columns)], list("abcdefg"))

    return docs.select(key, text).mapInArrow(
        run, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, part long, nth long").withColumnRenamed("key", key)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every token of every document goes: (key, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document's ids are those of its whole text and ``end_id``; null and
    empty texts have ``end_id`` alone.  Long documents fill whole sequences
    first.  What remains is packed by minimum bin slack over the numbers of
    pieces of each length, at most ``capacity`` numbers whatever the corpus.
    Sequences count from 0 without a gap, as do offsets in each.  Repeated
    keys stay separate documents; an empty table gives an empty result.
    """
    pieces = saved(cut_documents(docs, tokenizer, capacity, end_id, key, text), "pieces")
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    total = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_windows(total, capacity)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    names = [key, "start", "length", "ids_crc32", "doc_tokens"]

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = plan[:, 0] << 48 | plan[:, 1]
        for b in batches:
            length, rank = b.column(2).to_numpy(), b.column(5).to_numpy()
            row = np.searchsorted(order, length << 48 | rank, side="right") - 1
            sequence = plan[row, 2] + rank - plan[row, 1]
            yield pa.RecordBatch.from_arrays([*b.columns[:5], pa.array(sequence), pa.array(plan[row, 3])], list("abcdefg"))

    kind = docs.schema[key].dataType.simpleString()
    return pieces.join(base, ["length", "part"]).select(*names, (F.col("base") + F.col("nth")).alias("rank")).mapInArrow(
        place, f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long").withColumnRenamed("key", key)

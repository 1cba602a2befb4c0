"""Byte-pair encoding and decoding of whole texts, with the encodings of shared word prefixes computed once."""

from __future__ import annotations

import gc
import hashlib
import json
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tenantwise.llm.common import text_slices

#: White space as the tokenizer files mean it.  Python's own split() also parts text at U+001C to U+001F.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Encoded pieces, and checked pairs, that a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000


def pieces_of(text: str) -> list[str]:
    """What white space parts in a text: no token reaches across it.

    Latin-1 texts are lowered first: their tokens are the same, and there are
    fewer distinct pieces.
    """
    if SEPARATORS.search(text):
        return [p for p in SPACE.split(text) if p]
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text.split()
    return text.split() if "<|" in text else text.lower().split()


def stem_of(piece: str) -> str | None:
    """The word of a piece that is a word, or one with a comma or full stop behind it."""
    stem = piece[:-1] if piece[-1] in ".," else piece
    return stem if stem.isalpha() and (stem.isascii() or unicodedata.normalize("NFC", stem).lower().isalpha()) else None


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class PrefixTrieEncoder:
    """Encodes words by the last token of each of their prefixes.

    The last token t of a prefix's encoding settles the rest: before it stands
    the encoding of the prefix without t, and t may follow that one's last
    token only if merging leaves the two as they are.  Exactly one suffix of
    the prefix passes.  Words share their prefixes' answers through a trie.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.end: str = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.ids |= self.special
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        split = next(p["pattern"]["Regex"] for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word_pattern = regex.compile(split)
        self.hidden = {b: letter for b, letter in enumerate(byte_letters()) if ord(letter) != b}
        self.pairs: dict[tuple[str, str], bool] = {}
        #: Lengths of the tokens with these last two letters, longest first; by whether the word ends there.
        self.sizes: tuple[dict[str, list[int]], dict[str, list[int]]] = {}, {}
        for token in model["vocab"]:
            final = self.end != "" and token.endswith(self.end)
            own = token[: -len(self.end)] if final else token
            if len(own) > 1 and self.merged(self.symbols(token)) == [token]:
                self.sizes[final].setdefault(own[-2:], [1]).append(len(own))
        for sizes in self.sizes:
            for ending in sizes:
                sizes[ending] = sorted(set(sizes[ending]), reverse=True)
        self.longest = max(s[0] for sizes in self.sizes for s in sizes.values())

    def symbols(self, token: str) -> list[str]:
        own = token.removesuffix(self.end) if self.end else token
        return [*own[:-1], token[len(own) - 1 :]] if own else []

    def merged(self, parts: list[str]) -> list[str]:
        """Symbols after all merges, earliest rule first: the definition that the trie's answers rest on."""
        get, none = self.ranks.get, len(self.ranks)
        parts = list(parts)
        ranks = [get(p, none) for p in zip(parts, parts[1:], strict=False)]
        while ranks and (least := min(ranks)) < none:
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]  # only the ranks beside the new symbol change
            if i:
                ranks[i - 1] = get((parts[i - 1], parts[i]), none)
            if i < len(ranks):
                ranks[i] = get((parts[i], parts[i + 1]), none)
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether merging leaves the two tokens side by side."""
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            known = self.pairs[before, token] = self.merged(self.symbols(before) + self.symbols(token)) == [before, token]
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of each distinct word, written in byte letters."""
        trie: dict = {}
        for word in words:
            node = trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[""] = word  # ends here
        found: dict[str, list[str]] = {}
        last, tails, longest, end, ids, known, one = [""], [""], self.longest, self.end, self.ids, self.pairs, (1,)

        def last_token(final: bool) -> str:
            """The one suffix of the prefix that is a token and may follow the tokens before it."""
            for size in self.sizes[final].get(tail[-2:], one):
                if size < depth + 1:
                    token = tail[-size:] + end if final else tail[-size:]
                    if token in ids:
                        before = last[-size]
                        if not before or (follows if (follows := known.get((before, token))) is not None else self.follows(before, token)):
                            return token
            raise ValueError(f"the vocabulary has no token for {tail[-1:]!r}")

        waiting = [(node, 1, letter) for letter, node in trie.items()]
        while waiting:
            node, depth, letter = waiting.pop()
            if len(last) > depth:
                del last[depth:], tails[depth:]
            tail = tails[-1] + letter
            if depth > longest:
                tail = tail[-longest:]
            word = node.pop("", None)
            if word is not None:
                token = last_token(True)
                tokens, at = [token], depth - len(token) + len(end)
                while at:
                    tokens.append(last[at])
                    at -= len(last[at])
                found[word] = tokens[::-1]
            if node:
                last.append(last_token(False))
                tails.append(tail)
                depth += 1
                waiting += [(below, depth, x) for x, below in node.items()]
        return found

    def words_of(self, piece: str) -> list[tuple[str, bool]]:
        """The words of a piece without white space, in byte letters; True marks special tokens, which stay as written."""
        if piece.isascii() and (stem := stem_of(piece)):
            return [(stem.lower(), False)] if len(stem) == len(piece) else [(stem.lower(), False), (piece[-1], False)]
        words: list[tuple[str, bool]] = []
        for i, part in enumerate(self.special_pattern.split(piece) if self.special_pattern else [piece]):
            if i % 2:
                words.append((part, True))
            elif part.isascii():
                words += [(w.translate(self.hidden), False) for w in self.word_pattern.findall(part.lower())]
            elif part:
                # capital sigma has one small form here, wherever it stands
                normal = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                words += [(w.encode().decode("latin-1").translate(self.hidden), False) for w in self.word_pattern.findall(normal)]
        return words

    def encode_pieces(self, pieces: Iterable[str]) -> dict[str, list[str]]:
        """Tokens of each piece, as the vocabulary writes them."""
        plain, parted = {}, {}
        for p in pieces:
            if p.isascii() and p.isalpha():
                plain[p] = p.lower()
            else:
                parted[p] = self.words_of(p)
        known = self.encode_words({*plain.values(), *(w for words in parted.values() for w, special in words if not special)})
        coded = {p: known[w] for p, w in plain.items()}
        return coded | {p: [t for w, special in words for t in ([w] if special else known[w])] for p, words in parted.items()}


class _Known:
    """Ids and token texts of the pieces that a worker has met."""

    def __init__(self, spec: str):
        self.encoder = PrefixTrieEncoder(spec)
        self.numbers = {t: str(i) for t, i in self.encoder.ids.items()}
        self.ids: dict[str, str] = {}
        self.tokens: dict[str, str] = {}

    def learn(self, texts: list[list[str]]) -> None:
        present = set().union(*texts)
        new = present - self.ids.keys()
        if len(self.ids) + len(new) > REMEMBERED:  # what these texts have too is common
            self.ids, self.tokens = ({p: known[p] for p in present & known.keys()} for known in (self.ids, self.tokens))
        marked = [p for p in new if p[-1] in ".," and stem_of(p)]
        whole = ({".", ","} | new.difference(marked) | {p[:-1] for p in marked}) - self.ids.keys()
        number = self.numbers.__getitem__
        for piece, tokens in self.encoder.encode_pieces(whole).items():
            self.ids[piece] = " ".join(map(number, tokens))
            self.tokens[piece] = " ".join(tokens)
        for p in marked:  # a mark behind a word is a token of its own
            self.ids[p] = f"{self.ids[p[:-1]]} {self.ids[p[-1]]}"
            self.tokens[p] = f"{self.tokens[p[:-1]]} {self.tokens[p[-1]]}"


_workers: dict[str, _Known] = {}


def _known(spec: str) -> _Known:
    """What this worker process knows of a tokenizer."""
    name = hashlib.sha256(spec.encode()).hexdigest()
    if name not in _workers:
        _workers.clear()
        _workers[name] = _Known(spec)
    return _workers[name]


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, ids, decoded) of every whole text: ids are decimal numbers joined by spaces.

    ``tokenizer`` is the path of a tokenizers file with a byte-level BPE model,
    a word-end suffix and no decoder; so the decoded text is the tokens' own
    text joined by spaces.  Special tokens written in a text count as such.
    Null and empty texts give no token and two empty strings.  Repeated keys
    stay separate rows, further columns are ignored, an empty table gives an
    empty result.
    """
    kind = docs.schema[key].dataType.simpleString()
    coded = encoded_parts(docs, tokenizer, key, text, lambda ids, decoded: (ids, decoded))
    return docs.select(key, text).mapInArrow(coded, f"key {kind}, n_tokens long, ids string, decoded string").withColumnRenamed("key", key)


def encode_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As encode_texts(), with the SHA-256 of ids and decoded text (UTF-8) in their place."""
    kind = docs.schema[key].dataType.simpleString()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    coded = encoded_parts(docs, tokenizer, key, text, lambda ids, decoded: (digest(ids), digest(decoded)))
    return docs.select(key, text).mapInArrow(coded, f"key {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)


def encoded_parts(docs: DataFrame, tokenizer: str, key: str, text: str, shown):
    """The function that encodes Arrow batches; ``shown`` makes the two text columns out of ids and decoded text."""
    with open(tokenizer, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: a few MB whatever the corpus

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(spec.value)
        gc.disable()  # millions of small objects and no cycles among them
        for part in text_slices(batches, text):
            texts = [pieces_of(t or "") for t in part.column(text).to_pylist()]
            known.learn(texts)
            rows = []
            for pieces in texts:
                ids = " ".join(map(known.ids.__getitem__, pieces))
                rows.append((ids.count(" ") + 1 if ids else 0, *shown(ids, " ".join(map(known.tokens.__getitem__, pieces)))))
            n, a, b = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())], ["a", "b", "c", "d"])

    return run

"""Aligned tokens against the tokenizers' own ids and a comparison of every pair of tokens."""

import hashlib
import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tenantwise.llm import alignment
from tests.llm.rows import odd_documents

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def ends(sizes):
    out, at = [], 0
    for s in sizes:
        out.append((at, at + s))
        at += s
    return out


def plain_alignment(rows):
    letters = alignment.byte_letters()
    first = Tokenizer.from_file(BYTE_LEVEL)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = []
    for key, text, *_ in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        of_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        of_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if text and (b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode()):
            a, b, of_a, of_b = [], [], [], []
        spans_a, spans_b = ends(map(len, of_a)), ends(map(len, of_b))
        cuts = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        sides = [([], []) for _ in cuts]
        for side, ids, spans in ((0, a, spans_a), (1, b, spans_b)):
            for i, (_, e) in zip(ids, spans, strict=True):
                sides[bisect_left(cuts, e)][side].append(str(i))
        groups = ["|".join(map(",".join, x)) for x in sides]
        links, j = [], 0
        for x, (s, e) in zip(a, spans_a, strict=True):
            while j and spans_b[j - 1][1] > s:
                j -= 1
            while spans_b[j][1] <= s:
                j += 1
            k = j
            while k < len(b) and spans_b[k][0] < e:
                links.append((x, b[k]))
                k += 1
        texts.append((key, len(a), len(b), groups, links))
    count = Counter(link for *_, links in texts for link in links)
    best = defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return Counter((key, n_a, n_b, len(groups), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                    hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for key, n_a, n_b, groups, links in texts)


@pytest.mark.parametrize("parts", [1, 6])
def test_equals_plain_alignment(spark, parts):
    rows, docs = odd_documents(spark)
    found = alignment.align_tokens(docs.repartition(parts), BYTE_LEVEL, PIECES).collect()
    assert Counter(tuple(r) for r in found) == plain_alignment(rows)


def test_tables_without_tokens(spark):
    _, docs = odd_documents(spark)
    assert alignment.align_tokens(docs.where(F.lit(False)), BYTE_LEVEL, PIECES).collect() == []
    empty = alignment.align_tokens(docs.where("text is null"), BYTE_LEVEL, PIECES).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, 0, 0, "")}

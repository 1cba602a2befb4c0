"""Documents that the tests of whole-text operators share."""

import random

WORDS = "The harbour Über наука opens at dawn, naïve résumé 漢字 price: 12.50 don't stop ! … <s> <0x41> x▁y".split()


def odd_texts(n=80, seed=5):
    """Invented texts: prose, copies that differ in white space alone, null, empty, blank and very long ones."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 120))) for _ in range(n)]
    texts += [texts[i].replace(" ", rng.choice(["  ", "\n", "\t \r"])) for i in range(0, 20)] + texts[:10]
    texts += [None, "", " ", "\n\t ", " a", "a", "a ", "\xa0a", "<|endoftext|>", "Aa" * 20_000, "word " * 20_000, "\x1c\x1d", "\U0001f600́"]
    return texts + [None, ""]


def odd_documents(spark):
    """The texts with clashing column names, null and repeated ids, and one language for most rows."""
    rows = []
    for i, t in enumerate(odd_texts()):
        key = None if i in (3, 84) else 7 if i in (8, 9, 90) else i
        lang = None if i % 11 == 0 else "en" if i % 5 else ["", "de", "é", "zz", "e", "en "][i // 5 % 6]
        rows.append((key, t, lang, None if i % 4 == 0 else f"s{i % 3}", None if t is None else len(t), i, "x"))
    return rows, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, page long, tree string").repartition(6)

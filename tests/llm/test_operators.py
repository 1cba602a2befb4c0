"""Corpus operators against plain definitions, on small tables with odd rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tenantwise.llm import bpe, context_tree, language, lines, packing, quality, simhash, surrogates, vectors, wrappers

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SYLLABLES = "the re on an ing ed or st ou ly ble sh en nt tion".split()


def words(rng, n):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]


def corpus(n=60, seed=3):
    """Invented documents: prose, near copies, repeated rows, null, empty, blank and very long texts."""
    rng = random.Random(seed)
    texts = [" ".join(words(rng, rng.randint(1, 300))) + "." for _ in range(n)]
    for i in range(0, 12):
        w = texts[i].split()
        w[len(w) // 2] = "changed"
        texts.append(" ".join(w))
    texts += [None, "", "  \n\t", "É" * 50, "a " * 9000 + "z", "x" * 5000, texts[0], texts[0].upper(), "A b c\x1cd", "I'm <|endoftext|> 12 漢字 ΑΣ İx", "\ufb2a\ufb1d\u05e8, \u0958\u0932\u092e. Ünïcode, don't."]
    return [(i, t) for i, t in enumerate(texts)] + [(5, texts[5]), (5, texts[5])]


@pytest.fixture(scope="module")
def docs(spark):
    """The documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", 0.5, 1) for i, t in corpus()], "doc_id long, text string, key string, score double, n int").repartition(5)


def test_every_operator_takes_an_empty_table(spark, docs):
    none = docs.where("false")
    assert simhash.simhash_groups(none).count() == 0
    assert packing.pack_documents(none, TOKENIZER).count() == 0
    assert bpe.encode_texts(none, TOKENIZER).count() == 0
    assert lines.clean_documents(none).count() == 0
    assert surrogates.replace_personal_data(none, "k").count() == 0
    assert context_tree.score_texts(none, F.lit(False)).count() == 0
    assert language.train_language(none.withColumn("lang", F.lit("en"))) is None
    assert quality.score_quality(none, quality.train_quality(none, spark.createDataFrame([], "doc_id long, quality int"))).count() == 0
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert wrappers.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def components(ids, near):
    """Smallest id reachable, by the plainest method."""
    found = {i: i for i in ids}
    while True:
        low = {i: min([found[i], *(found[j] for j in near[i])]) for i in ids}
        if low == found:
            return found
        found = low


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        w = w.replace(c, " ")
    w = [x for x in w.split(" ") if x]
    h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.simhash_groups(docs).collect()
    own = {i: plain_fingerprint(t) for i, t in corpus()}
    near = defaultdict(set)
    for i in own:
        near[i] = {j for j in own if (own[i] ^ own[j]).bit_count() <= 2}
    wanted = components(own, near)
    assert len(rows) == len(corpus())
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in rows} == {(i, own[i], wanted[i]) for i in own}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_equal_plain_distances(radius):
    rng = np.random.default_rng(radius)
    values = rng.integers(0, 2**63, 700).astype(np.uint64)
    values[300:600] = values[:300] ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    found = {(int(i), int(j)) for a, b in simhash.near_pairs(values, radius) for i, j in zip(a, b, strict=True)}
    assert found == {(i, j) for i in range(700) for j in range(i + 1, 700) if int(values[i] ^ values[j]).bit_count() <= radius}


def test_crowded_fingerprint_keys_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWDED", 3)
    rng = random.Random(1)
    values = [rng.getrandbits(62) for _ in range(40)]
    values += [v ^ 1 << rng.randrange(62) ^ 1 << rng.randrange(62) for v in values for _ in range(4)]
    values = sorted(set(values))
    found = simhash.connected_components(simhash.linked_fingerprints(spark.createDataFrame(list(zip(values, range(len(values)), strict=True)), "fingerprint long, first_id long"), 2))
    near = {i: {j for j, w in enumerate(values) if (v ^ w).bit_count() <= 2} for i, v in enumerate(values)}
    wanted = {i: c for i, c in components(near, near).items() if len(near[i]) > 1}
    assert {r.node: r.component for r in found.collect()} == wanted


def test_encoding_equals_the_tokenizers_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    wanted = []
    for i, t in corpus():
        ids = library.encode(t or "", add_special_tokens=False).ids
        wanted.append((i, len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, bpe.encode_texts(docs, TOKENIZER).collect())) == sorted(wanted)
    digests = {(r.doc_id, r.ids_sha256) for r in bpe.encode_digests(docs, TOKENIZER).collect()}
    assert digests == {(i, hashlib.sha256(ids.encode()).hexdigest()) for i, _, ids, _ in wanted}


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(docs, TOKENIZER, capacity=128).collect()
    wanted = Counter()
    for i, t in corpus():
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 1]
        wanted.update((i, s, len(p := ids[s : s + 128]), zlib.crc32(np.array(p, "<u4").tobytes()), len(ids)) for s in range(0, len(ids), 128))
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == wanted
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    assert set(by) == set(range(len(by)))
    total = 0
    for pieces in by.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
        total += end
    assert len(by) <= math.ceil(total / 128) + 2


def test_windows_are_filled_as_close_as_any_choice_could():
    rng = random.Random(5)
    for _ in range(50):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(1, 90)
        sums = {0}
        for n, c in counts.items():
            sums |= {s + n * k for s in sums for k in range(c + 1)}
        chosen = packing.fill_closest(counts, room)
        assert all(k <= counts[n] for n, k in chosen.items())
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 24))
    rows = [(i, [float(np.float32(x)) for x in v], int(i % 3)) for i, v in enumerate(base)]
    rows += [(100 + i, [float(np.float32(x)) for x in base[i % 20] + rng.normal(size=24) * rng.choice([0.1, 0.3, 0.4])], int(i % 20 % 3)) for i in range(150)]
    rows += [(300, rows[0][1], 0), (301, rows[0][1], 0), (302, rows[0][1], None), (303, None, 0), (304, [], 0), (305, [0.0] * 24, 0), (306, [float("nan")] * 24, 0), (307, [None] * 24, 0), (308, [1.0], 0), rows[7]]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, embedding array<float>, label int, n double")
    usable = [i for i, (_, v, k) in enumerate(rows) if k is not None and v and None not in v and all(map(math.isfinite, v)) and any(v)]
    near = {i: set() for i in range(len(rows))}
    for i in usable:
        for j in usable:
            if i != j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1]), np.array(rows[j][1])
                if a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.93:
                    near[i].add(j)
    keys = [r[0] for r in rows]
    low = {i: keys[i] for i in near}
    for _ in rows:
        low = {i: min([low[i], *(low[j] for j in near[i])]) for i in near}
    wanted = Counter((keys[i], len(near[i]), low[i], keys[i] == low[i]) for i in near)
    assert Counter(map(tuple, vectors.near_vectors(table).collect())) == wanted
    monkeypatch.setattr(vectors, "CELL_ROWS", 5)  # crowded cells are dealt out, with the same result
    assert Counter(map(tuple, vectors.near_vectors(table).collect())) == wanted


def test_line_counts_equal_their_definitions(docs):
    import re

    def plain(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
        count = Counter(windows)
        covered = {j for i, x in enumerate(windows) if count[x] > 1 for j in range(i, i + 8)}
        full = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(full) - len(set(full)), len(covered)

    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in lines.clean_documents(docs).collect())
    assert found == Counter((i, *plain(t)) for i, t in corpus())
    rng = random.Random(9)
    for _ in range(200):
        t = " ".join(rng.choices("ab", k=rng.randint(0, 40)))
        assert lines.text_counts(t)[4] == plain(t)[4]


def test_faulty_lines_go_and_poor_documents_with_them(spark):
    prose = "The meeting went on for hours, and nobody could say why it had begun so late. " * 2
    menu = "Home | News | Sport | Weather | Contact | About | Help"
    rows = {r.doc_id: r for r in lines.clean_documents(spark.createDataFrame([
        (1, prose + "\n" + prose.replace("late", "early")), (2, prose + "\n" + menu), (3, "\n".join([prose[:78], menu, menu + " | Jobs", "Buy### now$$$ cheap*** offer%%% " * 3])),
        (4, "Too short."), (5, None), (6, prose + "\nAll rights reserved.")], "doc_id int, text string"), most_repeated=100).collect()}
    assert [rows[i].kept for i in range(1, 7)] == [True, True, False, False, False, True]
    assert rows[2].cleaned == prose and rows[6].cleaned == prose


def test_menus_with_one_item_a_line_go():
    items = ["Home", "About us", "Contact", "Our services", "Latest news", "Jobs", "Press room", "Site map", "Help", "Log in", "Prices and plans", "Partners"]
    prose = "The meeting went on for hours, and nobody could say why it had begun so late."
    assert lines.clean_text("\n".join(items))[0] == ""
    assert lines.clean_text("\n\n".join([*items, prose]))[0].strip() == prose
    shaped = "\n".join(["A long day", "Part one", prose, "Nobody left", prose, "“Why?”", "“No idea.”", "He sat down.", "She did not.", "Silence.", prose, "This is what they had brought along:", *"bread cheese apples water salt tea".split(), prose])
    assert lines.clean_text(shaped)[0] == shaped


def test_documents_of_menu_items_are_not_kept(spark):
    menu = "\n".join(f"{a} {b}" for a in ("Our", "All", "New") for b in ("shops", "prices", "offers", "guides", "events"))
    found = lines.clean_documents(spark.createDataFrame([(1, menu)], "doc_id int, text string")).first()
    assert not found.base_failed and not found.kept


def page(host, i, body):
    return f"https://{host}/p/{i}", f'<!DOCTYPE html><html><head><title>T{i}</title><script>var a="</p>";</script></head><body>{body}</body></html>'


def test_pages_give_their_articles_alone(spark):
    menu = "<nav><ul>" + "".join(f'<li><a href="/{k}">M{k}</a></li>' for k in range(4)) + "</ul></nav>"
    made = []
    for i in range(8):
        paragraphs = "".join(f"<p>Text {i}.{k} &amp; <b>more</b>\n here</p>" for k in range(i % 3 + 1))
        advert = '<div class="ad">Buy</div>' if i % 2 else ""
        made.append((i, *page("a.example", i, f'{menu}{advert}<article><h1>Head {i}</h1>{paragraphs}<section class="comments"><p>No!</p></section></article><footer>&copy; x</footer>'),
                     "\n".join([f"Head {i}", *(f"Text {i}.{k} & more here" for k in range(i % 3 + 1))])))
        made.append((100 + i, *page("b.example", i, f'<div id="top-menu"><a href="/">Start</a></div><div class="c1"><p>One {i}<br>two<p>Three</div><div class="sidebar">Side</div><form><label>Name</label></form>'), f"One {i} two\nThree"))
    made += [(200, "https://a.example/x", None, ""), (201, None, "", ""), (202, None, "plain text", "plain text"), (0, *made[0][1:])]
    found = wrappers.extract_main_text(spark.createDataFrame([m[:3] for m in made], "page_id long, url string, html string")).collect()
    assert Counter((r.page_id, r.text) for r in found) == Counter((m[0], m[3]) for m in made)


def test_pages_of_other_templates_keep_their_text(spark):
    links = "".join(f'<a href="/{k}">Link number {k}</a> ' for k in range(30))
    made = [
        (1, *page("a.example", 1, "<article><p>In an article</p></article><div>Beside it</div>"), "In an article"),
        (2, *page("a.example", 2, "<section><p>In a section</p></section>"), "In a section"),
        (3, *page("a.example", 3, '<article class="post no-comments"><p>Open</p><div class="comments">No!</div></article>'), "Open"),
        (4, "https://a.example/4", '<body class="has-sidebar"><div class="with-sidebar"><p>Wide</p></div><div class="sidebar">Side</div></body>', "Wide"),
        (5, *page("b.example", 5, f"<div>{links}</div>"), ""),
        (6, *page("b.example", 6, "<div>A text among lists</div>"), "A text among lists"),
        (7, None, "<main>Main</main>", "Main"), (8, None, "<div>Plain</div>", "Plain"),
    ]
    found = wrappers.extract_main_text(spark.createDataFrame([m[:3] for m in made], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {m[0]: m[3] for m in made}


def test_text_comes_from_slots_that_vary_between_pages(spark):
    def body(i):
        return f'<div class="x1"><p>We have moved to a new house.</p></div><div class="x2"><h2>Summary</h2><p>Story {i}</p></div><div class="x3">All prices include tax.</div>'

    made = [(i, *page("a.example", i, body(i)), f"Summary\nStory {i}") for i in range(5)]
    # one page under two addresses, and a page whose text a host repeats beside other menus: nothing tells a template here
    made += [(10 + i, *page("b.example", 1, "<div><p>Only story</p></div>"), "Only story") for i in range(2)]
    made += [(20 + i, *page("c.example", i, f"<nav>Menu {i}</nav><article><p>Same story</p></article>"), "Same story") for i in range(3)]
    found = wrappers.extract_main_text(spark.createDataFrame([m[:3] for m in made], "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {m[0]: m[3] for m in made}


def test_wrapper_has_repeated_and_optional_groups(spark):
    rows = [(i, *page("a.example", i, "<ul>" + "<li>x</li>" * (i + 1) + "</ul>" + "<p>y</p>" * (i % 2))) for i in range(4)]
    found = wrappers.infer_wrappers(spark.createDataFrame(rows, "page_id long, url string, html string")).first()
    assert found.wrapper == "<html> <head> <title> # </title> </head> <body> <ul> ( <li> # </li> )+ </ul> ( <p> )? ( # )? ( </p> )? </body> </html>"


def test_surrogates_keep_kind_identity_and_difference(spark):
    # every name, number and address here is made up for the test
    texts = [
        "Mrs. Anna Berg met Mr. Jon Berg; anna.berg@corp-x.com, +1 (017) 555-7713, 10.2.3.4, 4111 1111 1111 1111.",
        "Frau Eva Lund (eva@corp-x.com). Again anna.berg@corp-x.com and г-жа Анна Иванова.", None, "", "Nothing of this sort in 2024, page 12.",
        'token = "4d44c79e8bf7c55759c4958dd60ed83d2ef8cd4e"###', "Frau Eva Lund (eva@corp-x.com). Again anna.berg@corp-x.com and г-жа Анна Иванова.",
    ]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, entity string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "secret").collect()}
    assert [found[i].n_entities for i in range(7)] == [6, 4, 0, 0, 0, 1, 4]
    assert found[2].text is None and found[3].text == "" and found[4].text == texts[4] and found[1].text == found[6].text and found[0].entity == "x"
    for old in ("Anna", "Berg", "anna.berg", "corp-x", "555-7713", "10.2.3.4", "4111", "Иванова", "4d44c79e"):
        assert not any(old in (r.text or "") for r in found.values())
    import re

    mail = re.findall(r"[\w.]+@[\w.-]+\w", found[0].text + found[1].text)
    assert mail[0] == mail[2] != mail[1] and mail[0].split("@")[1] == mail[1].split("@")[1]
    m = re.fullmatch(r"Mrs\. (\w+na) (\w+) met Mr\. (\w+ton) (\w+); \S+, \+1 \(\d{3}\) \d{3}-\d{4}, [\d.]+, ((?:\d{4} ?){4})\.", found[0].text)
    assert m and m[2] == m[4]
    digits = [int(c) for c in m[5] if c != " "][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.search(r"г-жа [А-Яа-я]+на [А-Яа-я]+\.", found[1].text)


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "surrogate", lambda entity, kind, key, attempt: F.concat(F.lit("s"), F.pmod(F.hash(entity, attempt), F.lit(40)).cast("string")))
    found = surrogates.assign_surrogates(spark.createDataFrame([(f"e{i}",) for i in range(25)] + [("s3",)], "entity string"), "k").collect()
    assert len(found) == 26 and len({r.surrogate for r in found}) == 26 and "s3" not in {r.surrogate for r in found}


def test_base_score_equals_its_definition(docs):
    held = F.col("doc_id") % 4 == 1
    found = context_tree.score_texts(docs, held).collect()

    def tokens(t):
        return ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in (t or "").encode().split() for w in [w.decode()]] + [None]

    counts = Counter(w for i, t in corpus() if i % 4 != 1 for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    wanted = sorted((i, i % 4 == 1, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens(t)), 6)) for i, t in corpus())
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == wanted


def test_score_equals_context_tree_weighting_by_its_definition(spark):
    # made-up texts
    made = [(1, "abra cadabra"), (2, "Abra  abba\n"), (3, "cab zo"), (4, None), (5, "ra é"), (5, "abra cadabra")]
    found = context_tree.score_texts(spark.createDataFrame(made, "doc_id int, text string"), F.col("doc_id").isin(3, 5)).collect()

    def steps(text):
        """(context, choices so far, choice) of every bit; the nearest byte is the context's first."""
        line = b"\n" * 5 + b" ".join((text or "").lower().encode().split()) + b"\xff"
        for i in range(5, len(line)):
            bits = f"{line[i]:08b}"
            yield from ((line[i - 5 : i][::-1], bits[:k], int(bits[k])) for k in range(8))

    seen = Counter(s for i, t in made if i not in (3, 5) for s in steps(t))

    def counts(context, before):
        return [sum(n for (c, b, x), n in seen.items() if c.startswith(context) and b == before and x == bit) for bit in (0, 1)]

    def estimate(zeros, ones):
        return math.prod((i + 0.5) for i in range(zeros)) * math.prod((i + 0.5) for i in range(ones)) / math.factorial(zeros + ones)

    @cache
    def weighted(context, before):
        here = estimate(*counts(context, before))
        if len(context) == 5:
            return here
        longer = {c[: len(context) + 1] for c, b, _ in seen if c.startswith(context) and b == before}
        return (here + math.prod(weighted(c, before) for c in longer)) / 2

    @cache
    def chance(context, before, bit, depth=0):
        own = counts(context[:depth], before)
        here = (own[bit] + 0.5) / (sum(own) + 1)
        if depth == 5:
            return here
        stay = estimate(*own) / 2 / weighted(context[:depth], before)
        return stay * here + (1 - stay) * chance(context, before, bit, depth + 1)

    wanted = sorted((i, round(sum(math.log10(chance(*s)) for s in steps(t)), 6)) for i, t in made)
    assert sorted((r.doc_id, round(r.score, 6)) for r in found) == wanted


def test_language_and_quality_are_learned(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    found = language.identify_language(docs, language.train_language(docs.where(fold % 4 != 2)), keep=True).where(fold % 4 == 2).collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.97 * len(found)
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = quality.train_quality(docs, labels.where(fold % 5 != 0))
    found = quality.score_quality(docs, model).where(fold % 5 == 0).join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in found) > 0.93 * len(found)


def test_rare_languages_are_learned(spark):
    # made-up texts: two frequent languages and one with a few documents
    rng = random.Random(4)
    made = [(i, " ".join(words(rng, 12)), "aa") if i % 2 else (i, " ".join(w.translate(str.maketrans("aeionrst", "äéïöñřšť")) for w in words(rng, 12)), "bb") for i in range(3000)]
    made += [(5000 + i, " ".join("".join(rng.choices("абвгдежзик", k=5)) for _ in range(12)), "cc") for i in range(3)]
    made += [(None, "".join(rng.choices("가나다라마바사", k=40)), "dd")] * 4
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    net = language.train_language(table, most=300)
    assert net.names == ["aa", "bb", "cc", "dd"]
    found = language.identify_language(table.where("lang in ('cc', 'dd')"), net, keep=True).collect()
    assert len(found) == 7 and all(r.lang == r.lang_pred for r in found)


def test_scorers_take_odd_texts(docs):
    net = language.train_language(docs.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb")))
    rows = language.identify_language(docs, net, keep=True).collect()
    assert len(rows) == len(corpus())
    assert {r.lang_pred for r in rows if not any(c.isalpha() for c in r.text or "")} == {"und"}
    assert all(0 <= r.score <= 1 for r in rows)
    assert quality.score_quality(docs, quality.fit_additive(np.zeros((0, 14)), np.zeros(0))).select("score").distinct().collect()[0].score == 0.5


def test_byte_network_slopes_match_differences():
    rng = np.random.default_rng(0)
    net = language.ByteNetwork.new(["a", "b", "c"], size=4)
    for values in (net.table, net.within, net.out):
        values[:] = [v.astype(float) for v in values]
    text = rng.integers(0, 256, (6, 5))
    target, weight = rng.integers(0, 3, 5), np.ones((6, 5))
    slopes = net.gradients(text, target, weight)[1]
    for values, slope in zip([*net.table, *net.within, *net.out, net.bias], slopes, strict=True):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        old = values[at]
        values[at] = old + 1e-3
        up = net.gradients(text, target, weight)[0]
        values[at] = old - 1e-3
        down = net.gradients(text, target, weight)[0]
        values[at] = old
        assert (up - down) / 2e-3 == pytest.approx(slope[at], rel=0.05, abs=1e-3)


def test_contexts_travel_as_one_row_for_each_tree(spark, docs):
    folder = Path(spark.sparkContext.getConf().get("spark.checkpoint.dir"))
    earlier = set(folder.glob("byte-codes-*"))
    context_tree.score_texts(docs, F.col("doc_id") % 4 == 1)
    stored = spark.read.parquet(*map(str, set(folder.glob("byte-codes-*")) - earlier))
    trees = stored.select("part", "shared").distinct().count()
    assert stored.count() == trees < stored.agg(F.sum(F.length("codes") / 4)).first()[0]

"""Cleaning of documents line by line: lines that aren't prose go, and documents that lose too much go as a whole."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tenantwise.llm.common import text_slices

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
BARS = "|»›•·>"
ASCII_MARKS = ".,;:!?"
#: Marks that end or part sentences: Latin, Greek and Cyrillic, then Chinese and Japanese, Indic, Arabic, Armenian, Ethiopic, Burmese, Khmer, Tibetan.
MARKS = ASCII_MARKS + "…。、！？，；：．।॥،؛؟۔։።၊။។།"
#: What marks a heading, a list item or a quotation in front of its words.
LEAD = re.compile(r"\s*[#*>•·›]{1,6}\s")
#: Thai and Lao part sentences by spaces alone.
UNMARKED = re.compile("[\u0e00-\u0eff]")
#: Scripts without spaces between words: two letters count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u3040-\u30ff\u3400-\u9fff]")
REPEATED = 8
#: A menu has so many items in a row at least, each of so many words and characters at most.
MENU_LINES = 5
ITEM_WORDS = 4
ITEM_CHARS = 40
#: Names of pages are short: lines of verse hold this many words or more on average.
VERSE_WORDS = 2.5

#: Wording of notices and page furniture rather than of a page's own text.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "cookie settings", "accept cookies",
    "accept all cookies", "enable javascript", "subscribe to our newsletter", "sign up for our", "click here to", "skip to content",
    "skip to main content", "back to top", "share on facebook", "share on twitter", "permission is hereby granted", "lorem ipsum",
    "alle rechte vorbehalten", "alle cookies akzeptieren", "zum inhalt springen", "newsletter abonnieren", "nach oben scrollen",
    "tous droits réservés", "politique de confidentialité", "accepter les cookies", "aller au contenu", "retour en haut",
    "todos los derechos reservados", "política de privacidad", "aceptar las cookies", "saltar al contenido", "volver arriba",
)


def count_of(text: str, letters: str) -> int:
    return sum(map(text.count, letters))


def repeated_words(words: list, size: int = REPEATED) -> int:
    """Words that lie in a window of ``size`` words that the text has twice or more."""
    if len(words) <= size:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    line = np.fromiter(map(numbers.__getitem__, words), np.uint64, len(words))
    windows = np.lib.stride_tricks.sliding_window_view(line, size)
    sums = np.zeros(len(windows), np.uint64)
    for k in range(size):
        sums = sums * np.uint64(0x9E3779B97F4A7C15) + windows[:, k]
    ordered = np.sort(sums)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):  # equal windows have equal sums
        return 0
    alike = np.flatnonzero(np.isin(sums, twice))
    found = [windows[i].tobytes() for i in alike]
    counts, covered, end = Counter(found), 0, 0
    for i, window in zip(alike.tolist(), found, strict=True):
        if counts[window] > 1:
            covered += i + size - max(i, end)
            end = i + size
    return covered


def line_fault(line: str) -> str | None:
    """The rule that a line breaks: punctuation, navigation or boilerplate; None for a line of prose."""
    if lead := LEAD.match(line):
        line = line[lead.end() :]
    words = line.encode().split()
    if not words:
        return None
    marks = count_of(line, ASCII_MARKS if line.isascii() else MARKS)
    unmarked = len(words) >= 40 and not marks and not UNMARKED.search(line)
    if 10 * count_of(line, SYMBOLS) > len(line) - count_of(line, SPACES) or 2 * marks > max(4, 2 * len(words)) or unmarked:
        return "punctuation"
    if count_of(line, BARS) and 5 * sum(w in BARS for w in line.split()) > len(words):
        return "navigation"
    if len(words) <= 60 and any(map(line.lower().__contains__, BOILERPLATE)):
        return "boilerplate"
    return None


def item_words(line: str) -> float:
    """Words of a short line, also in scripts that don't part them."""
    words = len(line.encode().split())
    return words if line.isascii() else max(words, len(UNSPACED.findall(line)) / 2)


def menu_lines(lines: list[str]) -> set[int]:
    """Places of the lines that make up menus with one item a line.

    A menu is a run of short lines without end punctuation; empty lines don't
    part it.  Fewer of them are headings or short lines of the text, a run
    after a longer line that ends with a colon is a list which that line opens,
    and one with more words to a line is verse.
    """
    found: set[int] = set()
    run: list[int] = []
    size, opened = 0.0, False

    def is_menu() -> bool:
        return len(run) >= MENU_LINES and not opened and size < VERSE_WORDS * len(run)

    for i, line in enumerate(lines):
        line = line.strip(SPACES)
        if not line:
            continue
        short = len(line) <= ITEM_CHARS and len(line.encode().split()) <= ITEM_WORDS
        if short and not line.rstrip("\"'”’)").endswith(tuple(MARKS)):
            run.append(i)
            size += item_words(line)
            continue
        if is_menu():
            found.update(run)
        run, size, opened = [], 0.0, not short and line.endswith((":", "："))
    if is_menu():
        found.update(run)
    return found


def clean_text(text: str | None) -> tuple[str, int, int]:
    """What remains of a text, the characters in words that it had, and those that it lost."""
    kept, total, lost = [], 0, 0
    lines = (text or "").split("\n")
    menus = menu_lines(lines)
    for i, line in enumerate(lines):
        size = len(line) - count_of(line, SPACES)
        total += size
        if i in menus or line_fault(line):
            lost += size
        else:
            kept.append(line)
    return "\n".join(kept), total, lost


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, lines equal to an earlier one, and words in repeated windows."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # of bytes: ASCII white space alone parts words
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return len(words), len(text) - count_of(text, SPACES), count_of(text, SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)


def clean_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 20, most_repeated: int = 30, most_lost: int = 30, with_text: bool = True) -> DataFrame:
    """Counts, verdict and cleaned text of every document.

    (key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, lost_chars, cleaned).  base_failed: under
    ``least_words`` words, or over ``most_repeated`` percent of them in
    repeated windows.  Of the rest, a document is kept unless faulty lines
    hold over ``most_lost`` percent of its characters.  A null text counts as
    an empty one; repeated keys stay separate rows; an empty table gives an
    empty result.  ``with_text`` False leaves out the cleaned text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            rows = []
            for t in part.column(text).to_pylist():
                counts, (cleaned, total, lost) = text_counts(t), clean_text(t)
                failed = counts[0] < least_words or 100 * counts[4] > most_repeated * counts[0]
                rows.append((*counts, failed, not failed and 100 * lost <= most_lost * total, lost, *([cleaned] if with_text else [])))
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.int64()] + [pa.string()] * with_text
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([part.column(key), *(pa.array(c, k) for c, k in zip(columns, types, strict=True))], [str(i) for i in range(len(types) + 1)])

    schema = f"`{key}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_chars long"
    return docs.select(key, text).mapInArrow(run, schema + ", cleaned string" * with_text)

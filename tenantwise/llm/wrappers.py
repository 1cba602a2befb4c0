"""Structure that the pages of a host share, and the main text of each page.

A wrapper is a regular expression without alternatives over tags and text
slots, such as ``<body> <nav> ( <a> # </a> )+ </nav> <article> ( <p> # </p> )+
</article> ( <div.ad> # </div> )? </body>``.  Slots whose text is the same on all
pages of a host belong to its template; the main text comes from those that vary.
Of these, element names, class words and the share of links tell adverts and
comments from the article.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantwise.llm.common import saved, text_slices

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|button)\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
NAME = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind, as a browser would.
CLOSES_ITSELF = frozenset("p li dt dd tr td th option".split())
ASIDE_TAGS = frozenset("head title nav header footer aside form menu dialog".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|nav(?:bar|igation)?|menu|breadcrumbs?|header|masthead|footer|sidebar|widget|related|share|social|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|replies|disqus|pagination|pager|toolbar|login|search|navigation|complementary|contentinfo)(?:$|[\s_-])",
    re.I,
)
#: Class words such as `has-sidebar` and `no-comments`: they tell what else a page has, not what the element is.
STATES = re.compile(r"(?:^|\s)(?:has|no|with|without)[_-]\S+", re.I)
#: Elements around the text, whatever their class words say.
FRAMES = frozenset("html body main article".split())
MAIN = re.compile(r"(?:^|/)(?:article|main)(?:[./]|$)")
#: Elements that hold a field of a page; headings, lists and tables belong to the field around them.
HOLDERS = frozenset("html body div section main article td".split())
SALTS = 16


@dataclass
class Slot:
    """A piece of text: the blocks around it, the innermost block's number, and whether a link holds it."""

    path: str
    block: int
    linked: bool
    text: str


def slots(page: str) -> tuple[list[Slot], list[str]]:
    """Text slots of a page, and its structure as tags and, for text, `#` with the slot's path."""
    found: list[Slot] = []
    shape: list[str] = []
    open_: list[tuple[str, str]] = []  # tag, and how paths name it
    path, block, links, at, aside = "", 0, 0, 0, 0

    def text(piece: str) -> None:
        if piece and not piece.isspace():
            found.append(Slot(path, block, links > 0, piece))
            if not shape or shape[-1] != f"#{path}":
                shape.append(f"#{path}")
        elif piece and found and found[-1].block == block:
            found[-1].text += " "

    for m in TAG.finditer(page):
        text(page[at : m.start()])
        at, (_, closing, tag, rest) = m.end(), m.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "a":
                links = max(0, links + (-1 if closing else 1))
            elif tag == "br" and found and found[-1].block == block:
                found[-1].text += " "
            continue
        block += 1
        if tag in EMPTY:
            continue
        names = [o[0] for o in open_]
        if closing:
            if tag in names:
                del open_[len(names) - 1 - names[::-1].index(tag) :]
            shape.append(f"</{tag}>")
        else:
            if tag in CLOSES_ITSELF and open_ and open_[-1][0] == tag:
                open_.pop()
                shape.append(f"</{tag}>")
            own = " ".join(a or b or c for _, a, b, c in NAME.findall(rest)) if rest else ""
            named = f"{tag}.{'.'.join(own.split())}" if own else tag
            open_.append((tag, named))
            shape.append(f"<{named}>")
        path = "/".join(o[1] for o in open_ if o[0] not in CLOSES_ITSELF)
        links = 0 if tag not in CLOSES_ITSELF else links
    text(page[at:])
    return found, shape


def folded(tokens: list[str]) -> tuple[str, ...]:
    """A structure with each run of equal neighbours written once, as a repeated group: inner runs first."""
    letters: dict[str, str] = {}
    line = "".join(letters.setdefault(t, chr(0x100 + len(letters) + 0x800 * (len(letters) >= 0xD000))) for t in tokens)
    names = {c: t for t, c in letters.items()}
    for size in (1, 2, 3, 4, 6, 8, 12, 16, 24):
        def group(m: re.Match) -> str:
            body = "( " + " ".join(names[c] for c in m[1]) + " )+"
            letter = letters.setdefault(body, chr(0x100 + len(letters) + 0x800 * (len(letters) >= 0xD000)))
            names[letter] = body
            return letter
        line = re.sub(rf"(.{{1,{size}}}?)\1+", group, line, flags=re.S)
    return tuple(names[c] for c in line)


def aligned(wrapper: tuple[str, ...], page: tuple[str, ...]) -> tuple[str, ...]:
    """The smallest change of a wrapper that also takes in another structure.

    A repeated group on one side takes in single copies of its body on the
    other.  What then has no partner becomes an optional group.
    """
    def regrouped(line: tuple[str, ...], other: tuple[str, ...]) -> tuple[str, ...]:
        for group in {t for t in other if t.endswith(")+")} - set(line):
            body = tuple(group[2:-3].split(" "))
            i, out = 0, []
            while i < len(line):
                if line[i : i + len(body)] == body:
                    out.append(group)
                    i += len(body)
                else:
                    out.append(line[i])
                    i += 1
            line = tuple(out)
        return line

    def bare(t: str) -> str:
        return t[2:-3] if t.endswith(")?") else t

    a, b = regrouped(wrapper, page), regrouped(page, wrapper)
    x, y = [bare(t) for t in a], [bare(t) for t in b]
    best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in reversed(range(len(x))):
        for j in reversed(range(len(y))):
            best[i][j] = best[i + 1][j + 1] + 1 if x[i] == y[j] else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    optional = lambda t: t if t.endswith(")?") else f"( {t} )?"
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i] == y[j]:
            out.append(a[i] if a[i] == b[j] else optional(bare(a[i])))
            i, j = i + 1, j + 1
        elif j == len(y) or (i < len(x) and best[i + 1][j] >= best[i][j + 1]):
            out.append(optional(a[i]))
            i += 1
        else:
            out.append(optional(b[j]))
            j += 1
    return tuple(out)


@lru_cache(1 << 14)
def beside_the_text(path: str) -> bool:
    """Whether a slot lies in a menu, header, footer, sidebar, notice, advert, form or comments."""
    for step in path.split("/"):
        tag, _, names = step.partition(".")
        if tag in ASIDE_TAGS or (names and tag not in FRAMES and ASIDE_NAMES.search(STATES.sub(" ", names.replace(".", " ")))):
            return True
    return False


def field_of(path: str) -> str:
    """The field that a slot is part of: the article or main element around it, or else the closest holder."""
    steps = path.split("/")
    tags = [step.partition(".")[0] for step in steps]
    for i, tag in enumerate(tags):
        if tag in ("article", "main"):
            return "/".join(steps[: i + 1])
    while tags and tags[-1] not in HOLDERS:
        tags.pop()
    return "/".join(steps[: len(tags)])


def digest(texts: Iterable[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(" ".join(t.split()) for t in texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def main_paths(slots_: Iterable[tuple[str, int, int, bool]]) -> list[str]:
    """Which of a wrapper's slots hold main text, out of (path, characters, characters in links, whether it varies).

    Those that vary from page to page, unless they are beside the text or, outside of articles, mostly links.
    """
    return sorted(p for p, n, k, varies in slots_ if varies and (2 * k <= n or MAIN.search(p)) and not beside_the_text(p))


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, wrapper, paths) for every host: the expression that all of its pages follow, and which of its slots hold main text.

    A slot belongs to the template if its field has one text on pages that
    otherwise differ.  Copies of a page don't tell, nor does a slot that only
    one page has: these count as varying.

    Structures are counted before they meet, so a host's millions of pages
    become its few distinct structures; these are aligned in SALTS portions
    and then the portions' wrappers with each other.
    """
    def summary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "page"):
            seen: dict[tuple[str, str, str], list[int]] = {}
            for host, source in zip(part.column("host").to_pylist(), part.column("page").to_pylist(), strict=True):
                found, shape = slots(source or "")
                seen.setdefault((host, "structure", "\n".join(folded(shape))), [0] * 6)[0] += 1
                found = [s for s in found if not beside_the_text(s.path)]
                fields: dict[str, list[str]] = {}
                for s in found:
                    fields.setdefault(field_of(s.path), []).append(s.text)
                own, whole_page = {f: digest(texts) for f, texts in fields.items()}, digest(s.text for s in found)
                for s in found:
                    field = own[field_of(s.path)]
                    sums = seen.setdefault((host, "slot", s.path), [0, 0, field, field, whole_page, whole_page])
                    sums[0] += len(s.text)
                    sums[1] += len(s.text) * s.linked
                    sums[2:] = min(sums[2], field), max(sums[3], field), min(sums[4], whole_page), max(sums[5], whole_page)
            keys = list(zip(*seen, strict=True)) or [(), (), ()]
            sums = list(zip(*seen.values(), strict=True)) or [()] * 6
            yield pa.RecordBatch.from_arrays([*(pa.array(k, pa.string()) for k in keys), *(pa.array(s, pa.int64()) for s in sums)], list("abcdefghi"))

    known = saved(
        pages.select(host_of(url).alias("host"), F.col(page).alias("page")).mapInArrow(
            summary, "host string, kind string, value string, n long, linked long, low long, high long, first_page long, last_page long")
        .groupBy("host", "kind", "value").agg(
            F.sum("n").alias("n"), F.sum("linked").alias("linked"), ((F.min("low") != F.max("high")) | (F.min("first_page") == F.max("last_page"))).alias("varies")),
        "structures",
    )

    def align(group: pd.DataFrame) -> pd.DataFrame:
        lines = sorted({tuple(v.split("\n")) if v else () for v in group["value"]}, key=lambda v: (-len(v), v))
        wrapper = lines[0]
        for line in lines[1:]:
            wrapper = aligned(wrapper, line)
        return pd.DataFrame({"host": [group["host"].iloc[0]], "value": ["\n".join(wrapper)]})

    portions = known.where("kind = 'structure'").select("host", "value").groupBy("host", F.pmod(F.xxhash64("value"), F.lit(SALTS))).applyInPandas(align, "host string, value string")
    whole = saved(portions.groupBy("host").applyInPandas(align, "host string, value string"), "host-wrappers")

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]], "paths": [main_paths(zip(group["value"], group["n"], group["linked"], group["varies"], strict=True))]})

    in_wrapper = whole.select("host", F.explode(F.array_distinct(F.regexp_extract_all("value", F.lit(r"(?:^|\s)#(\S*)"), F.lit(1)))).alias("value"))
    paths = known.where("kind = 'slot'").join(in_wrapper, ["host", "value"]).select("host", "value", "n", "linked", "varies").groupBy("host").applyInPandas(choose, "host string, paths array<string>")
    wrapper = F.regexp_replace(F.translate("value", "\n", " "), r"(^| )#\S*", "$1#")
    return whole.select("host", wrapper.alias("wrapper")).join(paths, "host", "left")


def text_of(page: str | None, paths: frozenset[str]) -> str:
    """A page's main text: each block's on a line.

    It is what the page has in the slots at ``paths``, within article or main
    elements if there are any.  Where these are empty, as on a text page among
    lists of links or a notice that a host repeats as a page of its own, it is
    what the page has where its own text isn't mostly links.
    """
    left = [s for s in slots(page or "")[0] if not beside_the_text(s.path)]
    varying = [s for s in left if s.path in paths]

    def joined(chosen: Iterable[Slot]) -> str:
        blocks: dict[int, str] = {}
        for s in chosen:
            blocks[s.block] = blocks.get(s.block, "") + s.text
        lines = (" ".join(html.unescape(b).split()) for b in blocks.values())
        return "\n".join(x for x in lines if x)

    found = joined(s for s in varying if MAIN.search(s.path)) or joined(varying) or joined(s for s in left if MAIN.search(s.path))
    if found or not left:
        return found
    linked: Counter[str] = Counter()
    for s in left:
        linked[s.path] += len(s.text) * (1 if s.linked else -1)
    return joined(s for s in left if linked[s.path] <= 0)


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(key, url, text) of every page: its main text, one line for each block, without markup and what stands beside it.

    The text comes from those slots of the host's wrapper that vary from page
    to page.  Null and empty pages give an empty text.  Adverts that change,
    with neutral names and few links, can count as main text.  Repeated keys stay separate rows; further
    columns are ignored; an empty table gives an empty result.
    """
    wrappers = saved(infer_wrappers(pages, url, page).select("host", "paths"), "wrappers")
    kind = pages.schema[key].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[str, ...], frozenset[str]] = {}
        for part in text_slices(batches, "page"):
            texts = []
            for source, paths in zip(part.column("page").to_pylist(), part.column("paths").to_pylist(), strict=True):
                paths = tuple(paths or ())
                texts.append(text_of(source, known.setdefault(paths, frozenset(paths))))
            yield pa.RecordBatch.from_arrays([part.column("key"), part.column("url"), pa.array(texts, pa.string())], ["a", "b", "c"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host_of(url).alias("host"))
    return rows.join(wrappers, "host", "left").select("key", "url", "page", "paths").mapInArrow(run, f"`{key}` {kind}, `{url}` string, text string")

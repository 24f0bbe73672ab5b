"""Main text of web pages, by wrappers learnt per host.

Pages of a host come from templates.  Their streams of tags and text slots are
aligned one after another: what all have in common is required, what only some
have becomes optional, and a group that follows itself becomes a repetition.
The result is a regular expression without unions, the host's wrapper.  It
shows where the article is and which text slots it has.

Then the slots are compared over all pages of the host.  Text that every page
with a slot has there is the template's, such as a box that asks to subscribe;
text that differs is the page's own and is read.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Callable, Collection, Iterator
from difflib import SequenceMatcher
from math import ceil

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows
from stillwater.session import cut, ship_package

TOKEN = re.compile(
    r"""(?is)<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<[!?/][^>]*>|<[a-z][^>]*(?:>|$)"""
)
NAMES = re.compile(r"""(?i)\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")

#: Elements of forms that stand within a line of text.
CONTROLS = frozenset("button select".split())
#: Elements that hold others and are always closed; all else only marks up text.
CONTAINERS = CONTROLS | frozenset(
    "html body main article section div nav header footer aside form table ul ol dl figure".split()
)
#: Elements that begin and end a block of text.
BLOCKS = (CONTAINERS - CONTROLS) | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre hr address figcaption summary details".split())
#: Elements that are not the article.
ASIDE = CONTROLS | frozenset("nav aside form footer".split())
#: Words in class, id or role that say the same, alone or with words for boxes: ``share-buttons``, not ``share-prices``.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertisements alert banner breadcrumb breadcrumbs comment comments cookie "
    "cookies disqus footer menu navigation nav navbar newsletter notice popup promo related share sharing sidebar "
    "signup social sponsor sponsored subscribe".split()
)
BOX_NAMES = frozenset(
    "area articles bar block bottom box button buttons container content form group header icons inner item items left "
    "links list message panel posts right section stories text thread title top widget wrap wrapper".split()
)
#: Different pages of a host that must have a slot before its text can count as the template's.
ALIKE = 5
#: Elements that hold the article where a page has them.
ROOTS = ("article", "main")


def tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """(kind, name, text): an opened or closed element, or text; scripts, styles and comments are left out."""
    at = 0
    for tag in TOKEN.finditer(page):
        if tag.start() > at:
            yield "text", "", page[at : tag.start()]
        at = tag.end()
        if tag[3]:
            name = tag[3].lower()
            yield ("close" if tag[2] else "open"), name, tag[4]
    if at < len(page):
        yield "text", "", page[at:]


def _labels(attributes: str) -> list[str]:
    """Names in class, id and role in small letters, with a dash for all else, so that numbers don't matter."""
    found = NAMES.findall(attributes) if "=" in attributes else []
    names = (re.sub(r"[^a-z]+", "-", name).strip("-") for parts in found for name in "".join(parts).lower().split())
    return sorted(set(filter(None, names)))


def _named_aside(labels: list[str]) -> bool:
    words = [set(label.split("-")) for label in labels]
    return any(w & ASIDE_NAMES and w <= ASIDE_NAMES | BOX_NAMES for w in words)


def _is_aside(name: str, labels: list[str], inside: bool) -> bool:
    return name in ASIDE or (name == "header" and not inside) or _named_aside(labels)


Item = tuple  # (symbol or repeated group of symbols, required)


def skeleton(page: str) -> list[Item]:
    """A page as symbols: elements with their labels, ``#`` for text, and repeated groups folded."""
    symbols: list = []
    for kind, name, text in tokens(page):
        if kind == "text":
            if text.strip() and symbols[-1:] != ["#"]:
                symbols.append("#")
        elif name in BLOCKS:
            symbols.append(f"/{name}" if kind == "close" else " ".join((name, *_labels(text))))
    return [(s, True) for s in fold(symbols)]


def fold(symbols: list, longest: int = 8) -> list:
    """Replace a group that follows itself by one repeated group, shortest groups first."""
    for size in range(1, longest + 1):
        out: list = []
        for symbol in symbols:
            out.append(symbol)
            last = tuple(out[-size:])
            if len(out) > size and out[-size - 1] == ("+", *last):
                del out[-size:]
            elif len(out) >= 2 * size and tuple(out[-2 * size : -size]) == last:
                if not (size == 1 and isinstance(last[0], tuple)):
                    out[-2 * size :] = [("+", *last)]
                else:
                    del out[-1:]
        symbols = out
    return symbols


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper of two wrappers: what only one of them has becomes optional."""
    left, right = [x[0] for x in a], [x[0] for x in b]
    out: list[Item] = []
    for kind, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [(x[0], x[1] and y[1]) for x, y in zip(a[i:j], b[k:m])]
        else:
            out += [(x[0], False) for x in (*a[i:j], *b[k:m])]
    return out


def article_of(wrapper: list[Item]) -> str:
    """The symbol of the element that holds the article in a wrapper, or an empty string.

    An element made for articles wins; else the container with the most text
    slots directly in blocks of its own, menus and the like aside.
    """

    def flat(symbol: str | tuple, weight: int = 1) -> Iterator[tuple[str, int]]:
        if isinstance(symbol, tuple):
            for part in symbol[1:]:
                yield from flat(part, 4 * weight)  # repeated text is more likely the article's
        else:
            yield symbol, weight

    opened: list[tuple[str, bool]] = []
    score: dict[str, int] = {}
    for symbol, _ in wrapper:
        for part, weight in flat(symbol):
            name, *labels = part.split(" ")
            if part == "#":
                if opened and not any(aside for _, aside in opened):
                    score[opened[-1][0]] = score.get(opened[-1][0], 0) + weight
            elif name[:1] == "/":
                while name[1:] in CONTAINERS and any(o[0].split(" ")[0] == name[1:] for o in opened):
                    if opened.pop()[0].split(" ")[0] == name[1:]:
                        break
            elif name in CONTAINERS:
                opened.append((part, _is_aside(name, labels, any(o[0].split(" ")[0] in ROOTS for o in opened))))
    for root in ROOTS:
        if found := [s for s in score if s.split(" ")[0] == root]:
            return max(found, key=lambda s: (score[s], s))
    return max(score, key=lambda s: (score[s], s), default="")


def article_blocks(page: str, article: str = "article") -> list[tuple[str, str]]:
    """(slot, text) of each block inside the elements written as ``article``, without what is aside.

    A slot is known by the elements around it, up to the article, and their
    labels.  A page without such an element is read in its own article
    elements, which may have other labels, else in its main element, else as a
    whole.
    """
    for root, labelled in ((article, True), *((name, False) for name in ROOTS), ("", False)):
        if labelled and not root:
            continue
        found: list[tuple[str, str]] = []
        words: list[str] = []
        stack: list[tuple[str, bool, bool, str]] = []
        block, skipped, inside, aside, seen = "", False, 0, 0, not root

        def end_block() -> None:
            if text := " ".join(html.unescape("".join(words)).split()):
                start = next((i for i, opened in enumerate(stack) if opened[1]), 0)
                found.append((" > ".join((*(opened[3] for opened in stack[start:]), block)), text))
            words.clear()

        for kind, name, text in tokens(page):
            if kind == "text":
                if not aside and not skipped and (inside or not root):
                    words.append(text)
                continue
            labels = _labels(text) if kind == "open" and name in BLOCKS | CONTROLS else []
            if name in BLOCKS:
                end_block()
                opens = kind == "open" and name not in CONTAINERS
                block, skipped = " ".join((name, *labels)) if opens else "", opens and _named_aside(labels)
            elif name == "br":
                words.append(" ")
            if name not in CONTAINERS:
                continue
            if kind == "open":
                symbol = " ".join((name, *labels))
                is_aside = _is_aside(name, labels, inside > 0)
                is_root = bool(root) and (symbol == root if labelled else name == root and not is_aside)
                is_aside = is_aside and not is_root
                stack.append((name, is_root, is_aside, symbol))
                inside, aside, seen = inside + is_root, aside + is_aside, seen or is_root
            elif any(name == opened[0] for opened in stack):
                while True:
                    closed, was_root, was_aside, _ = stack.pop()
                    inside, aside = inside - was_root, aside - was_aside
                    if closed == name:
                        break
        end_block()
        if seen and (found or labelled):
            return found
    return []


def slot_text(slot: str, text: str) -> int:
    """A number for a text in its slot."""
    return xxhash.xxh64_intdigest(f"{slot}\n{text}") - 2**63


def main_text(page: str, article: str = "article", template: Collection[int] = ()) -> str:
    """The article's blocks of text, without those whose :func:`slot_text` is in ``template``."""
    blocks = article_blocks(page, article)
    return "\n\n".join(text for slot, text in blocks if not template or slot_text(slot, text) not in template)


def _host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))


def _tuples(value: list | str) -> tuple | str:
    return tuple(map(_tuples, value)) if isinstance(value, list) else value


def _merge(frame: pd.DataFrame) -> pd.DataFrame:
    """One wrapper for all rows of a group, aligned in order of length."""
    merged: list[Item] = []
    for text in sorted(frame["wrapper"], key=lambda s: (len(s), s)):
        wrapper = [(_tuples(symbol), required) for symbol, required in json.loads(text)]
        merged = align(merged, wrapper) if merged else wrapper
    return frame[["host"]].head(1).assign(wrapper=json.dumps(merged))


def wrappers(pages: DataFrame, together: int = 32) -> DataFrame:
    """(host, wrapper) for every host, the wrapper as JSON.

    Equal skeletons count once, so a host's size does not matter, only its
    variety.  About ``together`` of a host's wrappers are aligned in one task,
    and their results in further steps until one is left.
    """

    def make() -> Callable:
        return lambda columns: ((host, json.dumps(skeleton(page))) for host, page in zip(*columns))

    found = cut(map_rows(_host(pages).select("host", "html"), "host string, wrapper string", make).distinct())
    while (most := found.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("wrapper"), F.lit(ceil(most / together)))
        merged = found.groupBy("host", part).applyInPandas(lambda _, frame: _merge(frame), "host string, wrapper string")
        found = cut(merged.distinct())
    return found


def template_texts(pages: DataFrame, least: int = ALIKE) -> DataFrame:
    """(host, template) with the numbers of the texts that belong to a host's template, not to its pages.

    ``pages`` has (host, html, article).  A text is the template's if all
    different pages that have its slot have it there, at least ``least``.
    Copies of a page count once, so an article that is published again stays.
    """

    def make() -> Callable:
        def read(columns: list[list]) -> Iterator[tuple]:
            for host, page, article in zip(*columns):
                blocks = article_blocks(page, article or "")
                whole = slot_text("", "\n".join(text for _, text in blocks))
                yield from {(host, whole, slot_text(slot, ""), slot_text(slot, text)) for slot, text in blocks}

        return read

    seen = cut(map_rows(pages.select("host", "html", "article"), "host string, page long, slot long, text long", make).distinct())
    having = seen.select("host", "slot", "page").distinct().groupBy("host", "slot").agg(F.count("*").alias("pages"))
    having = having.where(F.col("pages") >= least)
    alike = seen.groupBy("host", "slot", "text").agg(F.count("*").alias("pages"))
    return alike.join(having, ["host", "slot", "pages"]).groupBy("host").agg(F.collect_list("text").alias("template"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every page.

    Missing and empty pages have an empty text.  Pages without a host share
    one wrapper and are not compared with each other; repeated rows give
    repeated rows.
    """
    ship_package(pages.sparkSession)

    def roots() -> Callable:
        return lambda columns: (
            (host, article_of([(_tuples(s), r) for s, r in json.loads(text)])) for host, text in zip(*columns)
        )

    found = cut(map_rows(wrappers(pages), "host string, article string", roots))
    kind = dict(pages.dtypes)
    placed = _host(pages).join(found, "host", "left")
    shared = cut(template_texts(placed.where(F.col("host") != "")))

    def read() -> Callable:
        def texts(columns: list[list]) -> Iterator[tuple]:
            for i, url, page, root, template in zip(*columns):
                yield i, url, main_text(page, root or "", frozenset(template or ()))

        return texts

    joined = placed.join(shared, "host", "left").select("page_id", "url", "html", "article", "template")
    return map_rows(joined, f"page_id {kind['page_id']}, url string, text string", read)


def main_texts(pages: DataFrame) -> DataFrame:
    """Main text of every page and its number of code points."""
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))

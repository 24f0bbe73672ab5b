"""Find credentials in texts.

Three fixed patterns find assignments, access keys and long hexadecimal runs.
Values that stand in a credential context are also judged by how many guesses
an attacker would need: the cheapest way to write the value as a sequence of
known words, dates, repeats, keyboard walks and brute-forced rest decides.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows, texts
from stillwater.session import cut, ship_package

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A lower-case text without any of these strings has no assignment.
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")

#: Names, schemes and headers after which a credential is expected.
CONTEXT = re.compile(
    r"""(?ai:(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|api_?key|access_?key|auth_?key|private_?key)["']?\x20*(?::=|=>|[:=])\x20*|authorization:\x20*(?:bearer|basic)\x20+)["']?([^\s"'<>,;@]{6,})"""
)
CONTEXT_NAMES = ("pass", "pwd", "secret", "token", "credential", "key", "authorization")
#: A password in an address; a port has no @ after it.
ADDRESS = re.compile(r"://[^\s:/@]*:([^\s/@]{6,})@")

#: Common parts of chosen passwords, the most common first; the rank is the guess count.
#: The most frequent words of the scanned texts follow them.
WORDS = (
    "password", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "sunshine",
    "princess", "football", "baseball", "shadow", "secret", "changeme", "default", "example", "test",
    "user", "root", "guest", "hello", "love", "summer", "winter", "spring", "autumn", "monday",
    "friday", "january", "february", "march", "april", "june", "july", "august", "september",
    "october", "november", "december", "token", "value", "string", "none", "null", "true", "false",
    "your", "here", "required", "optional", "the", "and", "for", "this", "that", "with", "key",
    "pass", "word", "name", "server", "database", "service", "prod", "production", "staging",
    "development", "local", "public", "private", "access", "company", "office", "computer",
    "internet", "super", "star", "blue", "green", "black", "white", "happy", "money", "house",
)
LEET = str.maketrans("4@301!5$7", "aaeoiisst")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qazwsxedcrfvtgbyhnujm")
DATE = re.compile(
    r"(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:3[01]|[12]\d|0?[1-9])"
    r"|(?:3[01]|[12]\d|0?[1-9])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d"
)

#: log10 of the guesses beyond which a value counts as a secret.
MIN_GUESSES = 10.0
#: log10 of the guesses below which an assigned value is left in a text, as "token: required".
MIN_MASKED = 6.0
#: Words of the scanned texts that an attacker would try, and their greatest length.
VOCABULARY = 50_000
WORD_LETTERS = 24


class Ranks(dict):
    """Guess count of each known word."""

    @cached_property
    def longest(self) -> int:
        return max(map(len, self), default=0)


COMMON = Ranks({word: i + 1 for i, word in enumerate(WORDS)})


def known_words(docs: DataFrame, size: int = VOCABULARY) -> Ranks:
    """The built-in words, then the most frequent words of all texts, ties in alphabetical order.

    Words are taken by classes of about equal frequency, as many whole classes
    as hold up to ``size`` words together.  Only words of letters count, so
    that a credential which is copied often doesn't become known by it.
    """
    words = docs.select(F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0))).alias("word"))
    counts = words.where(F.length("word") <= WORD_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = cut(counts.withColumn("class", F.floor(8 * F.log2("n"))))
    total, least = 0, math.inf
    for r in counts.groupBy("class").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("class")).collect():
        total += r.words
        if total > size:
            break
        least = r["class"]
    found = sorted((-r.n, r.word) for r in counts.where(F.col("class") >= least).collect())
    return Ranks({word: i + 1 for i, word in enumerate(dict.fromkeys((*WORDS, *(word for _, word in found))))})


def _walks(value: str) -> Iterable[tuple[int, int, float]]:
    """Maximal runs along a keyboard row or the alphabet, in either direction."""
    rows = (*KEY_ROWS, "abcdefghijklmnopqrstuvwxyz")
    for row in rows:
        for line in (row, row[::-1]):
            start = 0
            while start < len(value) - 2:
                end, at = start + 1, line.find(value[start])
                while at >= 0 and end < len(value) and line[at + 1 : at + 2] == value[end]:
                    at, end = at + 1, end + 1
                if end - start >= 3:
                    yield start, end, math.log10(2 * len(line) * (end - start))
                start = max(start + 1, end - 1)


def _repeats(value: str) -> Iterable[tuple[int, int, float]]:
    """A unit of up to eight characters said at least twice (thrice for one character)."""
    for m in re.finditer(r"(.{1,8}?)\1+", value):
        times = (m.end() - m.start()) // len(m[1])
        if times * len(m[1]) >= 3:
            yield m.start(), m.end(), _brute(m[1]) + math.log10(times)


def _brute(part: str) -> float:
    """log10 guesses for trying every string over the character classes that occur."""
    size = (
        10 * any("0" <= c <= "9" for c in part)
        + 26 * any("a" <= c <= "z" for c in part)
        + 26 * any("A" <= c <= "Z" for c in part)
        + 33 * any(not c.isalnum() for c in part)
        + 100 * any(c.isalnum() and not c.isascii() for c in part)
    )
    return len(part) * math.log10(max(size, 10))


def guess_cost(value: str, ranks: Ranks = COMMON, enough: float = math.inf) -> float:
    """log10 of the guesses for the cheapest segmentation of ``value``; exact as long as it is below ``enough``.

    ``best[e][k]`` is the least sum of segment costs that covers the first
    ``e`` characters with ``k`` segments.  An attacker also tries the orders
    of the segments, hence the factorial of their number; more segments than
    have ``enough`` orders can't cost less than that.  An empty value costs 0.
    With a finite ``enough``, time grows with the length.  Of ``best`` only
    what a later segment can start from is kept.
    """
    lower = value.lower()
    plain = lower.translate(LEET)
    n = len(value)
    ending: defaultdict[int, list[tuple[int, float]]] = defaultdict(list)
    longest = ranks.longest
    for start in range(n):
        for end in range(start + 3, min(n, start + longest) + 1):
            rank = ranks.get(lower[start:end]) or ranks.get(plain[start:end])
            if rank:
                part = value[start:end]
                varied = (part != part.lower()) + (lower[start:end] not in ranks)
                ending[end].append((start, math.log10(rank + 1) + varied * math.log10(4)))
    for m in DATE.finditer(value):
        ending[m.end()].append((m.start(), math.log10(365 * 120 if len(m[0]) > 4 else 120)))
    for start, end, cost in (*_walks(lower), *_repeats(value)):
        ending[end].append((start, cost))
    per_char = _brute(value) / max(n, 1)
    most = next((k for k in range(1, n) if math.lgamma(k + 1) >= enough * math.log(10)), max(n, 1))
    starts = {start for segments in ending.values() for start, _ in segments}
    last = [0.0] + [math.inf] * most
    best = {0: last}
    # as last, but the last segment is brute-forced and may still grow at no new segment
    rest = [math.inf] * (most + 1)
    for end in range(1, n + 1):
        rest = [math.inf] + [per_char + min(rest[k], last[k - 1]) for k in range(1, most + 1)]
        last = rest
        if end in ending:
            known = [min(best[s][k - 1] + c for s, c in ending[end]) for k in range(1, most + 1)]
            last = [math.inf, *map(min, rest[1:], known)]
        if end in starts:
            best[end] = last
    if not n:
        return 0.0
    return min(cost + math.lgamma(k + 1) / math.log(10) for k, cost in enumerate(last) if cost < math.inf)


def find_spans(text: str, ranks: Ranks = COMMON, min_guesses: float = MIN_GUESSES) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every span in code points, in order; kinds index ``KINDS``.

    A costly value inside a span of the fixed patterns adds no span of its own.
    """
    lower = text.lower()
    found = []
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    values = [*CONTEXT.finditer(text)] if any(name in lower for name in CONTEXT_NAMES) else []
    values += ADDRESS.finditer(text) if "://" in text else []
    base = list(found)
    for start, end in {m.span(1) for m in values}:
        if not any(a <= start and end <= b for a, _, b in base):
            if guess_cost(text[start:end], ranks, min_guesses) >= min_guesses:
                found.append((start, 3, end))
    return sorted(found)


def secret_spans(docs: DataFrame, min_guesses: float = MIN_GUESSES) -> DataFrame:
    """(doc_id, found: array of (kind, start, end)) for every row of ``docs``.

    A missing or empty text has no spans; repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known_words(docs))

    def make() -> Callable:
        ranks = shared.value
        return lambda columns: (
            (key, [(KINDS[kind], start, end) for start, kind, end in find_spans(text, ranks, min_guesses)])
            for key, text in zip(*columns)
        )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, found array<struct<kind:string,start:int,end:int>>"
    return map_rows(texts(docs), schema, make)


def redact(text: str | None, ranks: Ranks = COMMON, min_guesses: float = MIN_GUESSES, mark: str = "[SECRET]") -> str | None:
    """``text`` with every found span replaced by ``mark``; overlapping spans become one mark.

    An assignment stays if its value takes fewer guesses than ``MIN_MASKED``.
    """
    if not text:
        return text
    out, at = [], 0
    for start, kind, end in find_spans(text, ranks, min_guesses):
        if kind == 0 and guess_cost(ASSIGN.match(text, start)[2], ranks, MIN_MASKED) < MIN_MASKED:
            continue
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def redact_secrets(docs: DataFrame, min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars``, if present, recounted.

    Every row and every other column stays; a missing text stays missing.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(known_words(docs))

    @F.pandas_udf("string")
    def masked(column: pd.Series) -> pd.Series:
        return column.map(lambda text: redact(text, shared.value, min_guesses), na_action="ignore")

    out = docs.withColumn("text", masked("text"))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def secret_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each fixed kind, a digest of those spans, and all spans.

    Spans are written ``kind:start:end``, ordered by start and then kind, and
    joined by commas; the digest is the SHA-256 of that string without the
    spans that only their guess cost revealed.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return secret_spans(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(F.filter("found", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )

"""Count word pieces without building them.

A word is cut greedily: the longest vocabulary piece that it begins with, then
the longest piece of the rest, and so on.  A trie of the vocabulary with
failure links does this in one pass over the word: where the trie ends, the
link leads to the node of what remains after the finished pieces, whose number
was worked out beforehand.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame

from stillwater.llm.batches import map_rows, texts

#: Words, single digits and runs of other characters, as the vocabulary expects them.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
END = "</w>"
#: Words whose count a task remembers.
REMEMBERED = 200_000


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a tokenizer file whose word ends are written ``</w>``."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


def byte_letters() -> dict[int, str]:
    """The printable letter that such vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Counter:
    """An automaton over vocabulary pieces; nodes are numbers and 0 is the root."""

    def __init__(self, pieces: list[str]) -> None:
        self.next: list[dict[str, int]] = [{}]
        ends = {0: False}
        for piece in pieces:
            node, letters = 0, self.symbols(piece)
            for letter in letters:
                if letter not in self.next[node]:
                    self.next[node][letter] = len(self.next)
                    self.next.append({})
                node = self.next[node][letter]
            ends[node] = bool(letters)
        # link[v]: the node after the finished pieces of v, or -1 if v begins no cut; popped[v]: their number
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            below = []
            for parent in level:
                for letter, node in self.next[parent].items():
                    below.append(node)
                    if ends.get(node):
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, count = self.link[parent], self.popped[parent]
                    while at >= 0 and letter not in self.next[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at >= 0:
                        self.link[node], self.popped[node] = self.next[at][letter], count
            level = below

    @staticmethod
    def symbols(piece: str) -> list[str]:
        """The letters of a piece; the end of a word is one letter."""
        return [*piece.removesuffix(END), END] if piece.endswith(END) else list(piece)

    def count(self, word: list[str]) -> int:
        """Number of pieces of a word; a word that can't be cut is one unknown piece."""
        node = total = 0
        following, link, popped = self.next, self.link, self.popped
        for letter in word:
            while letter not in following[node]:
                total += popped[node]
                node = link[node]
                if node < 0 or not node and letter not in following[0]:
                    return 1
            node = following[node][letter]
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return total


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs``.

    ``vocabulary`` is a tokenizer file on the driver; without one,
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.  Text is
    lower-cased and split into words first.  Missing and empty texts have no
    tokens.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def make() -> Callable:
        automaton, letters = _automaton(shared.value), byte_letters()
        known: dict[str, int] = {}

        def tokens(word: str) -> int:
            found = known.get(word)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                written = [letters[b] for b in word.encode("utf-8", "surrogatepass")]
                found = known[word] = automaton.count([*written, END])
            return found

        def count(text: str) -> tuple[int, int]:
            words = SPLIT.findall(text.lower())
            return len(words), sum(map(tokens, words))

        return lambda columns: ((key, *count(text)) for key, text in zip(*columns))

    return map_rows(texts(docs), f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_tokens long", make)


_BUILT: dict[int, Counter] = {}


def _automaton(pieces: list[str]) -> Counter:
    """The automaton of a vocabulary, built once per Python worker."""
    key = hash((len(pieces), *pieces[:3], *pieces[-3:]))
    if key not in _BUILT:
        _BUILT.clear()
        _BUILT[key] = Counter(pieces)
    return _BUILT[key]

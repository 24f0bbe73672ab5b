"""Hashed character n-grams of whole texts, computed for all positions at once."""

from __future__ import annotations

import numpy as np

BITS = 18
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D), np.uint32(0x27D4EB2F), np.uint32(0x165667B1))
_SPACE = np.uint32(32)
#: True for ASCII characters that end a word.
_BREAKS = np.array([not chr(c).isalnum() for c in range(128)])


def characters(text: str) -> np.ndarray:
    """Lower-case code points with a space before, after and in place of every word break."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = _BREAKS[np.minimum(raw, 127)] & (raw < 128) | (raw == 0xA0) | ((raw >= 0x2000) & (raw <= 0x206F))
    return np.where(breaks, _SPACE, raw)


def word_grams(chars: np.ndarray, sizes: tuple[int, ...], bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, position) of every n-gram of the given sizes that lies in one word with its borders.

    n-grams of one size follow each other in text order; those of the first
    size come first.
    """
    space = chars == _SPACE
    upto = np.concatenate(([0], np.cumsum(space)))
    buckets, positions = [], []
    for size in sizes:
        n = len(chars) - size + 1
        if n <= 0:
            continue
        at = np.flatnonzero((upto[size - 1 : size - 1 + n] - upto[1 : 1 + n] == 0) & ~(space[:n] & space[1 : n + 1]))
        mixed = np.full(len(at), size, np.uint32)
        for k in range(size):
            mixed = (mixed ^ (chars[at + k] * _FACTORS[k])) * np.uint32(0x01000193)
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        buckets.append((mixed >> np.uint32(32 - bits)).astype(np.int32))
        positions.append(at)
    if not buckets:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    return np.concatenate(buckets), np.concatenate(positions)


def by_word(grams: np.ndarray, positions: np.ndarray, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams with the number of their word, counting a word or pair said over and over once."""
    first = (chars[1:] != _SPACE) & (chars[:-1] == _SPACE)
    word = np.cumsum(first)[positions] - 1
    if not len(word):
        return grams, word
    total = np.bincount(word, grams.astype(np.float64) ** 2)
    new = np.ones(len(total), bool)
    for back in (1, 2):
        new[back:] &= total[back:] != total[:-back]
    kept = new[word]
    return grams[kept], (np.cumsum(new) - 1)[word[kept]]


def window_means(values: np.ndarray, word: np.ndarray, words: int, least: int = 60) -> np.ndarray:
    """Mean of ``values`` in windows of ``words`` words that overlap by half and cover the whole text.

    A text with fewer words is one window.  Windows with fewer than ``least``
    values count as filled up with zeros, so that a few letters decide little.
    """
    half = word // max(1, words // 2)
    total, number = np.bincount(half, values, 1), np.bincount(half, minlength=1)
    if len(total) > 1:
        total, number = total[:-1] + total[1:], number[:-1] + number[1:]
    return total / np.maximum(number, least)

"""Fingerprints and groups against plain brute force."""

import random

import numpy as np
import pytest
import xxhash

from stillwater.llm import components, simhash


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", words) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, bits, distance):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (bits[i] ^ bits[j]).bit_count() <= distance:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize(
    "text", ["", " \t\n", "One", "Two words", "a b c d", "É x Ü\x1cy z\x0bq", "word " * 3000, "ab cd ef gh " * 70]
)
def test_fingerprint_equals_plain_count(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    rows, number = [(None, "no id"), (900, None), (901, ""), (902, "  ")], 0
    for _ in range(25):  # made-up texts, each followed by copies with a few changed words
        words = rng.choices(vocabulary, k=250)
        for edits in (0, 0, 1, 1, 2, 3, 6):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(words))] = "edited"
            rows.append((number, " ".join(changed)))
            number += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as bits", "2 as component_id")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.fingerprint_groups(docs).collect()}
    bits = {i: plain_fingerprint(t or "") for i, t in rows if i is not None}
    want = groups(sorted(bits), bits, 3)
    assert {i: (f"{bits[i]:016x}", want[i]) for i in bits} == {i: v for i, v in got.items() if i is not None}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *want.values()}


def test_cells_lose_no_close_pair(spark):
    rng = np.random.default_rng(2)
    centres = rng.integers(-(2**63), 2**63, 60, dtype=np.int64)
    bits = set(centres.tolist())
    for c in centres.tolist():
        for _ in range(12):
            value = c % 2**64
            for b in rng.choice(64, rng.integers(1, 5), replace=False):
                value ^= 1 << int(b)
            bits.add(value - 2**64 if value >= 2**63 else value)
    order = sorted(bits)
    frame = spark.createDataFrame([(b,) for b in order], "bits long")
    found = components.connected_components(simhash.links(frame)).collect()
    want = groups(range(len(order)), [b % 2**64 for b in order], 3)
    root = {r.node: r.root for r in found}
    members = {}
    for i, b in enumerate(order):
        members.setdefault(want[i], set()).add(root.get(b, b))
    assert all(len(m) == 1 for m in members.values())
    assert len({next(iter(m)) for m in members.values()}) == len(members)


def test_long_chain_and_empty_table(spark):
    chain = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    assert components.connected_components(chain).select("root").distinct().count() == 1
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.fingerprint_groups(none).count() == 0

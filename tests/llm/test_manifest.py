"""The tree of documents against one that is built in plain loops."""

import hashlib
import random

import pytest

from stillwater.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, leaf int, at string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[3], row[2], row[4], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last node, and for each first node the siblings up to it."""
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for k in run:
                for i in owners[k]:
                    proofs[i] += "".join(nodes[j] for j in run if j != k)
        nodes = [digest(*(nodes[k] for k in run)) for run in runs]
        owners = [[i for k in run for i in owners[k]] for run in runs]
    return nodes[0], proofs


def plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[3], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf(r, r[1]) for r in groups[s]]) for s in names}
    root, tops = climb([trees[s][0] for s in names])
    return {
        row[0]: (leaf(row, row[1]), trees[s][0], root, digest(proof + top))
        for s, top in zip(names, tops)
        for row, proof in zip(groups[s], trees[s][1])
    }


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 1, 2, 40, *[1] * 20]])
def test_equals_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    ids = rng.sample(range(-50, 1000), 400) + [2**40 + 1, 2**62, -(2**62)] + rng.sample(range(2**33, 2**34), 50)
    sources = [None, "", "é", "z", "Z", *(f"s{i}" for i in range(30))]
    rows = []
    for source, n in zip(sources, sizes):
        for _ in range(n):
            i = ids.pop()
            text = rng.choice([None, "", "Some Text", "é" * rng.randrange(9), f"{i}:-"])
            received = text.lower() if text and i % 5 == 0 else text
            rows.append((i, text, rng.choice([None, "en"]), source, rng.choice([None, 3]), received, 1, "x"))
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256) for r in got} == plain(rows)
    changed = {r[0] for r in rows if r[1] != r[5]}
    assert {r.doc_id for r in got if not r.verified} == changed
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_repeated_and_missing_numbers(spark):
    same, other = (7, "a", "en", "s", 1, "a", 0, ""), (7, "b", "en", "s", 1, "b", 0, "")
    rows = [same, same, other, (None, "c", "en", "s", 1, "c", 0, ""), (1, "d", None, "s", 1, "d", 0, "")]
    got = manifest.audit(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    first = min(leaf(same, "a"), leaf(other, "b"))
    assert all(r.verified == (r.doc_id != 7 or r.leaf == first) for r in got)


def test_no_rows(spark):
    got = manifest.audit(spark.createDataFrame([], SCHEMA))
    assert got.collect() == [] and got.columns[-2:] == ["folded_root", "verified"]

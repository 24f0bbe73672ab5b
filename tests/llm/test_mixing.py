"""Order of documents against the target shares of their sources."""

from collections import Counter

import pytest

from stillwater.llm import mixing


def mixed_sources(spark, sizes, weights, block=64):
    """Sources of all documents in mixed order; most partitions hold one source only."""
    starts = [sum(list(sizes.values())[:i]) for i in range(len(sizes))]
    source = "case " + " ".join(f"when id >= {at} then '{s}'" for s, at in reversed(list(zip(sizes, starts)))) + " end"
    docs = spark.range(0, sum(sizes.values()), 1, 7).selectExpr("id as doc_id", "'x' as text", f"{source} as source")
    return [r.source for r in mixing.mix(docs, weights, block).select("source").collect()]


@pytest.mark.parametrize(
    "weights, block",
    [
        ({"a": 5, "b": 3, "c": 0.01}, 8),
        ({"a": 1, "b": 0.0001}, 8),
        ({"large": 9.5, **{str(i): 1 for i in range(19)}}, 20),
    ],
)
def test_less_than_one_block_off_over_thousands_of_blocks(spark, weights, block):
    length, total = 60000, sum(weights.values())
    sizes = {s: int(length * w / total) + 2 * len(weights) for s, w in weights.items()}
    done = Counter()
    for now, source in enumerate(mixed_sources(spark, sizes, weights, block)[:length], 1):
        done[source] += 1
        assert all(abs(done[s] - now * w / total) < block for s, w in weights.items())


def test_others_go_on_in_proportion(spark):
    sizes, weights = {"a": 5000, "b": 40, "c": 1, "d": 900}, {"a": 1, "b": 2, "c": 0.1, "d": 0.5}
    shares, done = dict.fromkeys(sizes, 0.0), Counter()
    for source in mixed_sources(spark, sizes, weights):
        done[source] += 1
        free = 1.0
        while free > 1e-9:  # one document is shared by weight among the sources that have some left
            left = {s: weights[s] for s in sizes if sizes[s] - shares[s] > 1e-9}
            if not left:
                break
            step = min(free, *((sizes[s] - shares[s]) * sum(left.values()) / w for s, w in left.items()))
            for s, w in left.items():
                shares[s] += step * w / sum(left.values())
            free -= step
        assert all(abs(done[s] - shares[s]) < len(sizes) for s in sizes)
    assert done == sizes


def test_every_row_stays(spark):
    rows = [(i, f"text {i}", "big" if i % 3 else f"s{i % 5}", i) for i in range(6000)]
    rows += [(None, None, None, 0), (None, None, None, 0), (7000, "", "big", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot long")
    out = mixing.mix(docs, {"big": 1, "s0": 1}, block=16)
    got = out.collect()
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(map(str, rows))
    assert [r.mix_block for r in got] == sorted(r.mix_block for r in got)
    start = Counter(r.source for r in got if r.mix_block < 60)
    assert abs(start["big"] - start["s0"]) <= 1
    assert mixing.mix(docs.limit(0)).columns == out.columns


def test_repeated_rows_are_spread(spark):
    rows = [(1, "same", "a")] * 3000 + [(i, "other", "b") for i in range(3000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    blocks = Counter((r.mix_block, r.source) for r in got)
    assert set(blocks.values()) <= {32, 3000 % 32}

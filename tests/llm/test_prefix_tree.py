"""The tree of shared beginnings against one built in plain Python. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm import prefix_tree as p


def expected(convs):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    leaves, saved, children = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        children[node[:-1]] += bool(node)
    for node, m in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children or not children[node]
            saved[node[:d]] += (len(m) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends[n]))).encode()).hexdigest()) for n, m in members.items())


@pytest.mark.parametrize(("part", "block", "local", "fragment"), [(1 << 16, 1 << 17, 1 << 17, 1 << 16), (3, 16, 20, 4), (1, 1, 5, 1)])
def test_nodes_are_those_of_a_plain_tree(spark, monkeypatch, part, block, local, fragment):
    monkeypatch.setattr(p, "FRAGMENT", fragment)
    rng = random.Random(part)
    convs = {}
    for c in rng.sample(range(1000), 70):
        turns = list(convs[rng.choice(sorted(convs))]) if convs and rng.random() < 0.7 else []
        del turns[rng.randint(0, len(turns) + 3):]
        convs[c] = turns + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é日", "hi", "1:hi"])) for _ in range(rng.randint(0, 4))]
    convs[2000] = convs[2001] = [("user", "a deep one")] * 25
    rows = [(c, None if t == 0 else t, r or None, x or None, 0) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", 0)], "conv_id long, turn long, role string, text string, key long")
    got = p.prefix_tree(df, spark.createDataFrame([(c,) for c in convs], "conv_id long"), part=part, block=block, local=local).collect()
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:8]) for r in got) == expected(convs)
    assert sorted(r.tour_position for r in got) == list(range(len(got)))
    at = {r.tour_position: r.depth for r in got}
    assert all(at[k + 1] <= at[k] + 1 for k in range(len(got) - 1))  # depth first


def test_no_conversation_gives_no_node(spark):
    assert p.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_arcs_are_followed_out_of_their_block():
    order = np.random.default_rng(0).permutation(50)
    to = np.full(50, -1)
    to[order[:-1]] = order[1:]
    block = np.sort(order[10:40:3])
    out, sums = p.follow(block, to[block], np.ones((len(block), 1), np.int64))
    for arc, end, n in zip(block.tolist(), out.tolist(), sums[:, 0].tolist(), strict=True):
        steps = 0
        while arc in block:
            arc, steps = to[arc], steps + 1
        assert (arc, steps) == (end, n)

"""Exact copies against grouping in plain Python. All texts are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import exact_copies


def expected(rows, largest):
    groups = defaultdict(list)
    for i, text in rows:
        groups[text or ""].append(i)
    best = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return sorted(((i, best[t or ""], len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows), key=str)


@pytest.mark.parametrize("held", [0, 300, 1 << 26])
@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_are_those_of_plain_grouping(spark, keep, held):
    rng = random.Random(1)
    stock = [None, "", " ", "a", "ab", "abc", "é", "日本", "x" * 5000, "x" * 4999 + "y", *("".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(40))]
    rows = [(i, "the hot text" if i % 3 == 0 else rng.choice(stock)) for i in range(400)] + [(7, "ab"), (7, "ab"), (None, "ab"), (None, "alone"), (None, "alone")]
    rng.shuffle(rows)
    # columns named like the operator's own
    df = spark.createDataFrame([(*r, -1, b"z") for r in rows], "doc_id long, text string, row long, hash binary").repartition(5)
    got = exact_copies.exact_copies(df, keep=keep, held=held).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == expected(rows, keep == "largest")
    kept = [r for r in got if r.kept]
    assert len(kept) == len({r.text_sha256 for r in got}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_no_rows_give_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tries_cut_labels_where_texts_part():
    root = exact_copies.Node(b"")
    texts = [b"", b"romane", b"romanus", b"roman", b"rom", b"rubens", b"r"]
    ends = [exact_copies.end_of(root, t) for t in texts]
    assert len(set(map(id, ends))) == len(texts) and ends[0] is root
    assert [exact_copies.end_of(root, t) for t in texts] == ends

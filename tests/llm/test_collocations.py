"""Collocations against counting in plain Python. All texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from marquee.llm import collocations as c


def expected(rows, longest, least, covered, top):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f.update((lang, tuple(words[i:i + k])) for i in range(len(words) - k + 1))
    often = {p: a for p, a in f.items() if a >= least and len(p[1]) > 1}
    out = []
    for (lang, p), a in often.items():
        inside = lambda q, p=p: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
        if any(ol == lang and len(q) > len(p) and inside(q) and 100 * b >= covered * a for (ol, q), b in often.items()):
            continue
        score, _, left, right = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k, f[lang, p[:k]], f[lang, p[k:]]) for k in range(1, len(p)))
        out.append((lang, -score, -a, " ".join(p).encode(), left, right, n[lang]))
    out.sort()
    ranks = Counter()
    for lang, score, a, p, left, right, total in out:
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], p.decode(), -a, left, right, total, -score


def texts(rng, n):
    stock = ["a", "b", "Cé", "日", "d e", "f", "\x01"]
    for i in range(n):
        words = [rng.choice(stock) for _ in range(rng.randint(0, 40))]
        joined = "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\r\n"]) for w in words)
        yield ["en", "en", "xx", None, "und"][i % 5], joined + "New York City is big" * (i % 3 == 0)


@pytest.mark.parametrize(("block", "shard", "bits", "shared"), [(1 << 21, 1 << 21, 27, 100), (300, 50, 7, 3)])
@pytest.mark.parametrize(("least", "covered"), [(6, 100), (4, 60)])
def test_counts_and_scores_are_those_of_plain_counting(spark, monkeypatch, block, shard, bits, shared, least, covered):
    for name, value in (("BLOCK_WORDS", block), ("SHARD_PHRASES", shard), ("TABLE_BITS", bits), ("SHARED_WORDS", shared)):
        monkeypatch.setattr(c, name, value)
    rows = [*texts(random.Random(3), 150), ("en", None), (None, ""), ("en", "a b " * 500), ("en", "a b " * 500)]
    df = spark.createDataFrame([(*r, 1, "w") for r in rows], "lang string, text string, n long, word string").repartition(4)
    got = c.collocations(df, least=least, covered=covered, top=50).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 5, least, covered, 50))
    assert len(got) > 20


@pytest.mark.parametrize("rows", [[], [(None, None)], [("en", "too few words")]])
def test_no_phrase_is_frequent(spark, rows):
    assert c.collocations(spark.createDataFrame(rows, "lang string, text string")).count() == 0


@pytest.mark.parametrize(("bits", "size"), [(3, 5), (16, 4), (21, 5), (32, 5)])
@pytest.mark.parametrize("shard_bits", [0, 4])
def test_filters_lose_nothing(bits, size, shard_bits):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << bits, (3000, size))
    ids[1000:2000] = ids[:1000]
    parts, counts = c.tally(c.pack(ids, bits))
    counts[5] = 70_000
    rows = [c.from_filter(r, shard_bits) for r in c.to_filters(parts, counts, shard_bits)]
    assert len(rows) == 1 if shard_bits == 0 else len(rows) > 8
    back = [np.concatenate(p) for p in zip(*(r[0] for r in rows), strict=True)]
    assert all((a == b).all() for a, b in zip(back, parts, strict=True)) and (np.concatenate([r[1] for r in rows]) == counts).all()
    assert {tuple(r) for r in c.unpack(back, bits, size).tolist()} == {tuple(r) for r in ids.tolist()}
